"""The filter audit against a plain version, on texts made up for the tests."""

import itertools
import random
import re
import tempfile
from collections import Counter

from qcgate.llm.filter_audit import FILTERS, count_failures, order_effects


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_all_orders_equal_a_plain_version(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdeABC" if draw.random() < 0.2 else "abcdefghij", k=5))
    texts = [None, "", "É # é"] + [" ".join(word() for _ in range(draw.choice([20, 150]))) + draw.choice(["", " $5"]) for _ in range(12)] + ["a b " * 80]
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""]), i) for i in range(150)]
    draw.shuffle(rows)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents"
    # Written in many files, so that smaller ids of a text also come in later batches.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int").repartition(8).write.parquet(folder)
    counts = count_failures(spark, folder, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    first = {}
    for doc_id, text, _, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    known = {i: (q == 1, t == 1) for i, q, t in labels}
    expected, shapley = Counter(), Counter()
    for order in map("".join, itertools.permutations(FILTERS)):
        for doc_id, text, lang, _ in rows:
            fails = failures(text or "") | {"E": first[text or ""] < doc_id}
            good, toxic = known.get(doc_id, (False, False))
            gone = False
            for step, name in enumerate(order, 1):
                key = lang or "", order, step
                removed = fails[name] and not gone
                expected[key, "redundant"] += fails[name] and gone
                gone = gone or removed
                expected[key, "kept"] += not gone
                expected[key, "removed"] += removed
                expected[key, "unique_fails"] += fails[name] and sum(fails.values()) == 1
                expected[key, "good_lost"] += removed and good
                expected[key, "toxic_lost"] += removed and toxic
                shapley[lang or "", name] += removed
    found = order_effects(counts).collect()
    assert len(found) == 3 * 120 * 5
    for r in found:
        key = r.part, r.filter_order, r.step
        assert all(r[c] == expected[key, c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), key
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents"
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert order_effects(count_failures(spark, folder, labels)).count() == 0
