"""Corpus operators against plain Python versions, on random texts, turns and addresses made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from qcgate.llm import chat_format, license_scan, line_quality, personal_data, url_filter
from qcgate.llm.layout import LINE_FEATURES
from qcgate.llm.license_notices import PHRASES, TEMPLATES


def _texts(pieces, n, seed, longest=60):
    """Random texts from the given pieces, with some odd ones among them."""
    draw = random.Random(seed)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(longest))) for _ in range(n)]
    return [None, "", " ", "\n", texts[0], *texts]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_patterns(spark):
    pieces = ["a.b", "@", "x-1", ".", "é", " ", "\n", "10", "255", "256", "+", "4111", "1111", "-", "(", ")", "202 555", "0", "😀", "_%", "7.7.7.7", "me@x.org", "+4930123456"]
    texts = _texts(pieces, 400, 1) + ["4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "a@b.c@d.e"]
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = {r.doc_id: [tuple(s) for s in r.pii_base] for r in personal_data.find_personal_data(_table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert found[i] == sorted(expected), text
    assert {kind for spans in found.values() for _, kind, _ in spans} == {0, 1, 2, 3}


def test_line_figures(spark):
    pieces = ["one ", "two ", "#", "three|", "\n", "\n", "\r\n", "é ", "\t", "one two one two ", "$<b>", "\x1f"]
    texts = _texts(pieces, 300, 2)
    model = line_quality.LineModel(np.eye(LINE_FEATURES)[-1], np.zeros((2, 2)))
    found = {r.doc_id: tuple(r)[1:7] for r in line_quality.judge_lines(_table(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        windows = defaultdict(list)
        for at in range(len(words) - 4):
            windows[tuple(words[at : at + 5])].append(at)
        repeated = len({at + k for own in windows.values() if len(own) > 1 for at in own for k in range(5)})
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert found[i] == (len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), repeated, failed), text


def test_license_phrases(spark):
    pieces = ["GNU General ", "public-license ", "Apache ", "License", " ", "\n", "cc", "_by ", "MIT ", "license ", "é", "gnu general public license "]
    texts = _texts(pieces, 300, 3, 25)
    found = {r.doc_id: tuple(r)[1:6] for r in license_scan.scan_licenses(_table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [(at, label) for phrase, label in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in hits]
        assert found[i] == (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))), text


def test_license_notices_at_every_place(spark):
    """Notices with some words lost, against a comparison at every word of the text."""
    draw = random.Random(4)
    common = " ".join(t[1] for t in TEMPLATES).split() + [f"w{i}" for i in range(200)]
    texts = []
    for i in range(150):
        notice = [w for w in draw.choice(TEMPLATES)[1].split() if draw.random() > (0, 0.02, 0.5)[i % 3]]
        texts.append(" ".join(draw.choices(common, k=draw.randrange(200)) + notice + draw.choices(common, k=draw.randrange(200))))
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(_table(spark, texts)).collect()}
    slack = 4 * license_scan.ScanSettings().slack
    for i, text in enumerate(texts):
        words, labels = text.split(), {label for phrase, label in PHRASES if f" {phrase} " in f" {text} "}
        for label, notice, keys in TEMPLATES:
            wanted = Counter(notice.split())
            for at in range(len(words)):
                part = words[at : at + wanted.total() + slack]
                if all(f" {k} " in f" {' '.join(part)} " for k in keys) and (wanted & Counter(part)).total() >= 0.6 * wanted.total():
                    labels.add(label)
                    break
        assert found[i] == ",".join(sorted(labels)), text


def test_longest_conversations(spark):
    draw = random.Random(5)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("as<|sistant", "<|im_end|>")]
    logs = {c: [draw.choice(turns) for _ in range(draw.randrange(1, 6))] for c in range(300)}
    rows = [(c, t, *turn) for c, own in logs.items() for t, turn in enumerate(own)]
    found = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 2).collect()
    kept = {
        c for c, own in logs.items()
        if not any(other[: len(own)] == own and (len(other) > len(own) or d < c) for d, other in logs.items() if d != c)
    }
    parts = defaultdict(str)
    for r in sorted(found, key=lambda r: (r.conv_id, r.part)):
        parts[r.conv_id] += r.text
    plain = lambda x: x.replace("<|", "< |")
    assert parts == {c: "".join(f"<|im_start|>{plain(role)}\n{plain(text)}<|im_end|>\n" for role, text in logs[c]) for c in kept}


def test_url_weights_equal_the_back_off_model(spark):
    draw = random.Random(6)
    settings = url_filter.UrlModelSettings(order=3)
    address = lambda letters: "\x02" + "".join(draw.choices(letters, k=draw.randrange(1, 9))) + "\x03"
    known = [(address("abc/" if i % 2 else "bcd."), i % 2 == 0, 1 + i % 3) for i in range(60)]
    asked = sorted({address("abcd./x") for _ in range(80)})
    weights, each = url_filter.gram_weights(spark.createDataFrame(known, "address string, rejected boolean, n long"), settings)
    found = url_filter.likelihood_ratios(spark.createDataFrame([(a,) for a in asked], "address string"), weights, each, settings).collect()

    counts = {False: Counter(), True: Counter()}
    for text, rejected, n in known:
        for end in range(2, len(text) + 1):
            for size in range(1, min(end, settings.order + 1) + 1):
                counts[rejected][text[end - size : end]] += n
    follow = {verdict: defaultdict(dict) for verdict in counts}
    for verdict, own in counts.items():
        for gram, n in own.items():
            follow[verdict][gram[:-1]][gram[-1]] = n

    def chance(verdict, context, letter):
        below = chance(verdict, context[1:], letter) if context else 1 / 256
        after = follow[verdict].get(context)
        if not after:
            return below
        return (max(0, after.get(letter, 0) - settings.discount) + settings.discount * len(after) * below) / sum(after.values())

    for r in found:
        a = r.address
        ratio = sum(math.log(chance(False, c, x) / chance(True, c, x)) for c, x in ((a[max(0, i - settings.order) : i], a[i]) for i in range(1, len(a))))
        assert r.d == pytest.approx(ratio / (len(a) - 1), abs=1e-9), a
    assert len(found) == len(asked)
