"""Near-duplicate groups against a brute-force version, on texts made up for the tests."""

import random
import re

from qcgate.llm.components import connected_components
from qcgate.llm.near_duplicates import JoinSettings, near_duplicate_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def made_up_rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        text = draw.choices(words, k=draw.choice([4, 30, 120]))
        for _ in range(8):
            copy = [draw.choice(words) if draw.random() < 0.02 else w for w in text]
            rows.append((len(rows) + 1, " ".join(copy)))
    odd = [None, "", " \n\t", "One", "one", "a b c d", "A B C D", "ünï cödé ünï cödé ünï"]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keys string")
    assert {tuple(r) for r in near_duplicate_groups(documents).collect()} == brute_force(rows)


def test_large_families_in_blocks_equal_brute_force(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(documents, JoinSettings(block_words=250, pivots=2))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (5, "a b c")], schema)).collect()
    assert {tuple(r) for r in rows} == {(None, 1, None), (5, 1, 5)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {(r.node, r.component) for r in connected_components(edges).distinct().collect()}
    assert found == {(i, 1) for i in range(1, 61)} | {(100, 100), (101, 100)}
