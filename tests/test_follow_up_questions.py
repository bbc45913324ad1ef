"""Follow-up questions on a study, against plain pandas versions over the export tables."""

import datetime
import itertools
import re
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from qcgate.operators import audit, clipping, sites, stats, versions
from qcgate.sources.reports import new_run_dir, read_report
from qcgate.sources.tables import RESULTS, load_results, table_path
from test_tables import _flag, _visit


def _number(x):
    x = _flag(x)
    return float(x) if x is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", x) else None


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return load_results(spark, small_dir, RESULTS)


@pytest.fixture(scope="module")
def rows(study, small_dir):
    """All rows as dictionaries, with normalised visit, subject and gate."""
    found = pd.read_parquet(table_path(small_dir, RESULTS)).astype(object)
    found = found.where(found.notna(), None).to_dict("records")
    for r in found:
        r.update(v=_visit(r["visit"]), s=_flag(r["subjid"]), g=_flag(r["mrorres_imvolqc"]))
    return found


@pytest.fixture(scope="module")
def values(study, rows):
    """(measure, row, value) of every value that passes its own flag and the gate."""
    return _passing(study, rows)


def _passing(study, rows):
    out = []
    for b, r in itertools.product(study.bound, rows):
        value = _number(r[b["column_name"]])
        if value is not None and r["g"] == "pass" and _flag(r[b["qc_column"]]) == "pass":
            out.append((b["column_name"], r, value))
    return out


def _visits_of_subjects(rows):
    keyed = defaultdict(dict)
    for r in rows:
        if r["s"] is not None and r["v"] not in ("Nan", ""):
            keyed[r["s"], r["v"]][r["recordid"]] = r
    return keyed


def _close(found, expected):
    assert found.keys() == expected.keys()
    for key, want in expected.items():
        assert list(found[key]) == [pytest.approx(w, rel=1e-9, abs=1e-9) if isinstance(w, float) else w for w in want], key


def test_reread_agreement(study, values):
    reads = defaultdict(dict)
    for m, r, value in values:
        if r["s"] is not None and r["v"] not in ("Nan", ""):
            reads[m, r["v"], r["s"]][r["recordid"]] = (r["loaded_at"], r["recordid"], value)
    differences = defaultdict(list)
    for (m, v, _), own in reads.items():
        if len(own) > 1:
            differences[m, v].append(max(own.values())[2] - min(own.values())[2])
    expected = {}
    for key, d in differences.items():
        mean, sd = statistics.fmean(d), statistics.stdev(d) if len(d) > 1 else None
        expected[key] = (len(d), mean, sd, *((mean - 1.96 * sd, mean + 1.96 * sd) if sd is not None else (None, None)))
    found = {(r[0], r[1]): tuple(r)[2:] for r in versions.reread_agreement(study).collect()}
    assert len(found) > 20
    _close(found, expected)
    twice = study.on(study.source.unionByName(study.source))
    _close({(r[0], r[1]): tuple(r)[2:] for r in versions.reread_agreement(twice).collect()}, expected)


def test_paired_visit_change(study, rows):
    current = [max(own.values(), key=lambda r: (r["loaded_at"], r["recordid"])) for own in _visits_of_subjects(rows).values()]
    by_subject = defaultdict(dict)
    for m, r, value in _passing(study, current):
        by_subject[m, r["s"]][r["v"]] = value
    expected = {}
    for b in study.bound:
        pairs = [(x["Week52"], x["Week80"]) for (m, _), x in by_subject.items() if m == b["column_name"] and {"Week52", "Week80"} <= x.keys()]
        changes = [b - a for a, b in pairs]
        means = [statistics.fmean(x) for x in (*zip(*pairs), changes)] if pairs else [None] * 3
        expected[b["column_name"]] = (len(pairs), *means, statistics.stdev(changes) if len(pairs) > 1 else None, sum(c < 0 for c in changes))
    found = {r[0]: tuple(r)[1:] for r in versions.paired_visit_change(study).collect()}
    assert sum(x[0] for x in found.values()) > 100
    _close(found, expected)


def test_month_end_stats(study, rows):
    months = sorted({(r["loaded_at"].year, r["loaded_at"].month) for r in rows})
    (year, month), last = months[0], months[-1]
    expected = {}
    while (year, month) <= last:
        after = (year + month // 12, month % 12 + 1)
        seen = _visits_of_subjects([r for r in rows if (r["loaded_at"].year, r["loaded_at"].month) < after])
        current = [max(own.values(), key=lambda r: (r["loaded_at"], r["recordid"])) for own in seen.values()]
        groups = defaultdict(list)
        for m, r, value in _passing(study, current):
            groups[m, r["v"]].append(value)
        cut = datetime.date(*after, 1) - datetime.timedelta(days=1)
        for key, x in groups.items():
            expected[(cut, *key)] = (len(x), statistics.fmean(x), statistics.stdev(x) if len(x) > 1 else None)
        year, month = after
    found = {tuple(r)[:3]: tuple(r)[3:] for r in versions.month_end_stats(study).collect()}
    assert len(found) > 1000
    _close(found, expected)


def test_site_quality(study, rows):
    expected, totals = {}, Counter()
    for r, f in itertools.product(rows, study.flags):
        word = _flag(r[f])
        if word in ("pass", "fail") and (f == study.gate_name or r["g"] == "pass"):
            for site in (r["siteid"], None):
                totals[site, f, word == "pass"] += 1
    for (site, f) in {(s, f) for s, f, _ in totals if s is not None}:
        passes, fails = totals[site, f, True], totals[site, f, False]
        overall = totals[None, f, True] / (totals[None, f, True] + totals[None, f, False])
        limit = overall - 3 * (overall * (1 - overall) / (passes + fails)) ** 0.5
        expected[site, f] = (passes, passes + fails, passes / (passes + fails), overall, limit, passes / (passes + fails) < limit)
    found = {(r[0], r[1]): tuple(r)[2:] for r in sites.site_quality(study).collect()}
    assert len(found) > 100
    _close(found, expected)


def test_usable_values_add_up(study, rows):
    found = {(r["measure_column"], r["visit"]): r for r in audit.usable_values(study).collect()}
    scans = Counter(r["v"] for r in rows)
    used = {(r["measure_column"], r["visit"]): r["n"] for r in stats.endpoint_stats(study).collect()}
    assert found.keys() == used.keys()
    for key, r in found.items():
        assert r["scans"] == scans[key[1]] == sum(r[o] for o in audit.OUTCOMES)
        assert r["used"] == used[key]
    m, qc = study.bound[0]["column_name"], study.bound[0]["qc_column"]
    failed = sum(r["v"] == "Screening" and r["g"] == "pass" and _flag(r[qc]) == "fail" for r in rows)
    assert found[m, "Screening"]["flag_failed"] == failed > 0


def test_lost_values(study, rows):
    expected = Counter()
    for m in ("mrorres_wllwbv", "mrorres_hllhv"):
        for r in rows:
            if r[m] is not None and _number(r[m]) is None:
                word = _flag(r[m])
                expected[m, r[m], "missing" if word is None else "flag word" if word in ("pass", "fail") else "text"] += 1
    assert {tuple(r)[:3]: r["n"] for r in audit.lost_values(study).collect()} == expected
    assert {reason for _, _, reason in expected} >= {"missing", "text"}


def test_split_visits(study, rows):
    names = Counter(r["v"] for r in rows)
    together = defaultdict(list)
    for name, n in names.items():
        together["".join(c for c in name.lower() if c.isalnum())].append((-n, name))
    expected = {(name, min(own)[1], -n) for letters, own in together.items() if letters and len(own) > 1 for n, name in own}
    assert {tuple(r) for r in audit.split_visits(study).collect()} == expected
    assert expected


def test_clipped_statistics_and_unit_slips(spark, study, values):
    groups = defaultdict(list)
    for m, r, value in values:
        groups[m, r["v"]].append((value, r["recordid"]))
    expected, removed = {}, Counter()
    for key, own in groups.items():
        rounds = 0
        while len(own) > 1:
            mean, sd = statistics.fmean(x for x, _ in own), statistics.stdev(x for x, _ in own)
            out = [x for x in own if abs(x[0] - mean) > 3 * sd]
            if not out or not sd:
                break
            rounds += 1
            removed.update((*key, record, value, rounds) for value, record in out)
            own = [x for x in own if abs(x[0] - mean) <= 3 * sd]
        left = [x for x, _ in own]
        sd = statistics.stdev(left) if len(left) > 1 else None
        expected[key] = (len(left), statistics.fmean(left), sd, min(left), max(left), len(groups[key]) - len(left), rounds)
    out_dir = new_run_dir(spark, "test-clipped")
    found = {(r[0], r[1]): tuple(r)[2:] for r in clipping.clipped_endpoint_stats(study, out_dir).collect()}
    _close(found, expected)
    listed = read_report(spark, out_dir, clipping.REMOVED).select("measure_column", "visit", "recordid", "value", "round")
    assert Counter(map(tuple, listed.collect())) == removed

    slips = {}
    for m, v, record, value, _ in removed:
        low, high = expected[m, v][3:5]
        fits = [x for x in (value / 1000, value * 1000) if low <= x <= high]
        if low > 0 and fits:
            slips[record, m] = (v, value, fits[0])
    found = {(r["recordid"], r["measure_column"]): (r["visit"], r["value"], r["corrected"]) for r in clipping.unit_slips(study, new_run_dir(spark, "test-slips")).collect()}
    _close(found, slips)


def test_only_the_ends_of_large_groups_are_clipped_value_by_value(spark):
    bins = [("large", b, n, float(b)) for b, n in enumerate([100, 800, 1000, 60, 40])] + [("small", b, 10, float(b)) for b in range(9)]
    core = clipping._core_bins(spark.createDataFrame(bins, "g string, bin int, n long, min double"), ["g"])
    assert sorted(map(tuple, core.collect())) == [("large", 800, 1.0), ("large", 1000, 2.0)]
