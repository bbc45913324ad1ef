"""Three-SD limits, quartiles and whiskers on edge cases, and exact ranks against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import groups
from qcgate.operators import distribution, explore, stats
from qcgate.operators.ranking import approx_quantiles, exact_quantiles, global_row_number
from qcgate.study import Study

CASES = {
    "A": [10.0] * 10 + [100.0],
    "B": [10.0] * 9 + [100.0],
    "C": [5.0, 5.0, 5.0],
    "D": [5.0],
    "E": [1.0, 2.0, 3.0, 10.0],
}


@pytest.fixture(scope="module")
def study(spark):
    return Study(groups(spark, CASES), order="_row_id", order_is_data=False)


def test_sigma_limits(study):
    got = {r["VISIT"]: r for r in stats.outlier_summary(study).collect()}
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a["Mean"], a["SD"], a["Lower_Limit"], a["Upper_Limit"], a["Outlier_Count"]) == (18.182, 27.136, -63.226, 99.59, 1)
    assert (b["Mean"], b["SD"], b["Lower_Limit"], b["Upper_Limit"], b["Outlier_Count"]) == (19.0, 28.460, -66.381, 104.381, 0)
    assert (c["SD"], c["Lower_Limit"], c["Outlier_Count"]) == (0.0, None, 0)
    assert (d["SD"], d["Upper_Limit"], d["N"]) == (None, None, 1)
    details = stats.outlier_details(study).collect()
    assert [(r["VISIT"], r["Value"]) for r in details] == [("A", 100.0)]


def test_box_and_whiskers(study):
    got = {r["VISIT"]: r for r in distribution.box_stats(study, visits=list(CASES)).collect()}
    e = got["E"]
    assert (e["q1"], e["median"], e["q3"], e["whisker_low"], e["whisker_high"]) == (1.75, 2.5, 4.75, 1.0, 4.75)
    assert (e["min"], e["max"], e["n"]) == (1.0, 10.0, 4)
    assert [got[v]["position"] for v in CASES] == [1, 2, 3, 4, 5]
    ranges = distribution.measure_ranges(study, visits=["C"]).first()
    assert (ranges["y_min"], ranges["y_max"], ranges["span"]) == (5.0, 5.0, 1.0)


def _brute(values, p):
    s = np.sort(np.asarray(values, dtype=float))
    return float(np.percentile(s, p * 100, method="linear"))


def test_exact_quantiles_match_brute_force_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(4):
        vals = rng.lognormal(size=300 + 97 * g)
        # One group holds a value repeated across a third of its rows.
        if g == 0:
            vals = np.concatenate([vals, np.full(200, 1.5)])
        rows += [(f"g{g}", float(v)) for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["p0", "p25", "p50", "p75", "p100"]
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, names, partitions=7).collect()}
    for g in range(4):
        vals = [v for k, v in rows if k == f"g{g}"]
        assert got[f"g{g}"]["n"] == len(vals)
        for p, nm in zip(probs, names):
            assert got[f"g{g}"][nm] == pytest.approx(_brute(vals, p), rel=1e-12)
    approx = {r["k"]: r for r in approx_quantiles(df, ["k"], "v", probs, names, 10000).collect()}
    for g in range(4):
        s = np.sort([v for k, v in rows if k == f"g{g}"])
        n = len(s)
        for p, nm in zip(probs[1:4], names[1:4]):
            lo = s[max(0, int(np.floor((n - 1) * p - 0.01 * n)))]
            hi = s[min(n - 1, int(np.ceil((n - 1) * p + 0.01 * n)))]
            assert lo <= approx[f"g{g}"][nm] <= hi


def test_global_row_number(spark):
    df = spark.createDataFrame([(i * 7 % 101, f"v{i}") for i in range(101)], "o long, s string")
    ranked = global_row_number(df, ["o"], "r", partitions=5).collect()
    assert sorted((r["o"], r["r"]) for r in ranked) == [(i, i + 1) for i in range(101)]


def test_describe_numeric_against_numpy(spark):
    data = [(i, float(i % 13) if i % 5 else None, float("nan") if i == 3 else float(i)) for i in range(200)]
    df = spark.createDataFrame(data, "id long, a double, b double")
    s = Study(df, order="id")
    got = {r["column_name"]: r for r in explore.describe_numeric(s).collect()}
    a = np.array([x for _, x, _ in data if x is not None])
    assert got["a"]["count"] == len(a)
    assert got["a"]["mean"] == pytest.approx(a.mean())
    assert got["a"]["std"] == pytest.approx(a.std(ddof=1))
    for q, nm in [(25, "q25"), (50, "q50"), (75, "q75")]:
        assert got["a"][nm] == pytest.approx(np.percentile(a, q))
    assert got["b"]["count"] == 199  # NaN counts as missing
    approx = {r["column_name"]: r for r in explore.describe_numeric(s, approx=True).collect()}
    assert approx["a"]["mean"] == pytest.approx(got["a"]["mean"], rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, study):
    a = sorted(map(tuple, stats.endpoint_stats(study).collect()), key=str)
    spread = Study(groups(spark, CASES).repartition(5), order="_row_id", order_is_data=False)
    b = sorted(map(tuple, stats.endpoint_stats(spread).collect()), key=str)
    for x, y in zip(a, b):
        assert x[:4] == y[:4]
        assert x[4:] == pytest.approx(y[4:], rel=1e-12, nan_ok=True) if None not in x[4:] else x == y


def test_sigma_limits_strict_comparison(spark):
    long = spark.createDataFrame(
        [("m", "V", 1.0), ("m", "V", 2.0), ("m", "V", 3.0)], "measure_column string, VISIT string, value double"
    )
    limits = spark.createDataFrame([("m", "V", 1.0, 3.0)], "measure_column string, VISIT string, lower double, upper double")
    inside = long.join(limits, ["measure_column", "VISIT"]).where(stats.outside_limits(F.col("value")))
    assert inside.count() == 0


def test_stable_mean_is_order_free(spark):
    from qcgate.functions.text import stable_mean

    # Twenty two-decimal values whose exact mean lies on a three-decimal tie.
    vals = [-1.21, -1.2, -1.22, -1.19, -1.23] * 4
    vals[-1] = -1.23 + 0.19
    rows = [("g", v) for v in vals]
    means = set()
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "k string, v double").repartition(parts)
        means.add(df.groupBy("k").agg(stable_mean(F.col("v")).alias("m")).first()["m"])
    assert len(means) == 1
    tiny = spark.createDataFrame([("g", 1e-25), ("g", 3e-25)], "k string, v double")
    assert tiny.groupBy("k").agg(stable_mean(F.col("v")).alias("m")).first()["m"] == pytest.approx(2e-25)
