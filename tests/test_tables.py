"""Queries over the shared export tables, checked against brute force in pandas and against plans."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from qcgate.config import DEFAULT as cfg
from qcgate.operators import rates, reshape, stats
from qcgate.sources.tables import RESULTS, load_results, table_path
from qcgate.study import Study


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return load_results(spark, small_dir, RESULTS)


@pytest.fixture(scope="module")
def frame(small_dir):
    return pd.read_parquet(table_path(small_dir, RESULTS))


WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _flag(x):
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    x = str(x).strip(WS).lower()
    if x in cfg.pass_words:
        return "pass"
    if x in cfg.fail_words:
        return "fail"
    if x in cfg.missing_words:
        return None
    return x


def _visit(x):
    import re

    x = "nan" if x is None else str(x)
    x = re.sub(f"[{re.escape(WS)}]+", " ", x.strip(WS))
    return "".join(m.group(0)[:1].upper() + m.group(0)[1:].lower() if m.group(0)[0].isalpha() else m.group(0)
                   for m in re.finditer(r"[^\W\d_]+|(?:[\W\d_])+", x))


def test_gated_pass_rates_brute_force(study, frame):
    df = frame.copy()
    df["v"] = df["visit"].map(_visit)
    got = {(r["qc_column"], r["visit"]): (r["passes"], r["total"]) for r in rates.gated_pass_rates(study).collect()}
    gate = df["mrorres_imvolqc"].map(_flag)
    for flag in study.flags:
        f = df[flag].map(_flag)
        for v in cfg.rate_visits:
            at = df["v"] == v
            scope = at if flag == "mrorres_imvolqc" else at & (gate == "pass")
            want = (int((scope & (f == "pass")).sum()), int((scope & f.isin(["pass", "fail"])).sum()))
            assert got[(flag, v)] == want, (flag, v)


def test_flags_are_pure_pass_fail(study, frame):
    for c in frame.columns:
        if frame[c].dtype != object or c == "visit":
            continue
        vals = set(frame[c].map(_flag).dropna())
        assert (c in study.flags) == (bool(vals) and vals <= {"pass", "fail"}), c


def test_endpoint_n_brute_force(study, frame):
    df = frame.copy()
    df["v"] = df["visit"].map(_visit)
    gate = df["mrorres_imvolqc"].map(_flag) == "pass"
    got = {(r["measure_column"], r["visit"]): r for r in stats.endpoint_stats(study).collect()}
    for b in study.bound[:6]:
        qc = df[b["qc_column"]].map(_flag) == "pass"
        col = df[b["column_name"]]
        if col.dtype == object:
            col = col.map(_flag).map(lambda x: pd.to_numeric(x, errors="coerce") if x is not None and not any(ch in x for ch in ",xXdD") else np.nan)
        vals = pd.to_numeric(col, errors="coerce")
        for v in study.visit_order[:4]:
            sel = vals[(df["v"] == v) & gate & qc].dropna()
            r = got[(b["column_name"], v)]
            assert r["n"] == len(sel)
            if len(sel):
                assert r["mean"] == pytest.approx(sel.mean(), rel=1e-9)
                assert r["max"] == sel.max()


def test_outlier_laws(study):
    summary = stats.outlier_summary(study).collect()
    assert all(r["Outlier_Count"] <= r["N"] for r in summary)
    assert all(r["Outlier_Count"] == 0 for r in summary if r["N"] <= 10)
    assert sum(r["Outlier_Count"] for r in summary) == stats.outlier_details(study).count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(study):
    for df in [rates.gated_pass_rates(study), stats.endpoint_stats(study), stats.outlier_summary(study)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Outlier limits reach the second pass over the long rows as a broadcast.
    assert "BroadcastHashJoin" in _plan(stats.outlier_details(study)) or "BroadcastExchange" in _plan(stats.outlier_details(study))


def test_long_table_scans_once(study):
    plan = _plan(reshape.to_long(study))
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan


def test_jitter_law_and_repeatability(study):
    from qcgate.operators import distribution

    pts = distribution.distribution_points(study)
    rows = pts.collect()
    assert len(rows) >= 1000
    d = np.array([r["x"] - r["position"] for r in rows])
    assert abs(d.mean()) < 0.01
    assert abs(d.std() - 0.08) < 0.008
    # Copies of a record have draws of their own, so whole lists are compared.
    listed = lambda found: sorted((r["recordid"], r["measure_column"], r["x"]) for r in found)
    again = distribution.distribution_points(study.on(study.source.repartition(3))).collect()
    assert listed(again) == listed(rows)


def test_legacy_layout(spark, data_root):
    from qcgate.operators import distribution
    from qcgate.sources.tables import LEGACY_RESULTS

    # At this scale the older export's gate holds 'Pending', so it is no flag.
    legacy = load_results(spark, os.path.join(data_root, "sf0.01"), LEGACY_RESULTS)
    assert legacy.gate_name == "mrorres_imvolqc" and legacy.gate_name not in legacy.flags
    boxes = distribution.box_stats(legacy).collect()
    assert {r["measure_column"] for r in boxes} == {"mrorres_wllwbv"}
    assert [r["visit"] for r in sorted(boxes, key=lambda r: r["position"])] == ["Screening", "Week52", "Week80"][: len(boxes)]


def test_exact_quartiles_never_buffer_a_whole_group(study):
    from qcgate.operators import distribution, explore

    for df in [distribution.box_stats(study), explore.describe_numeric(study)]:
        plan = _plan(df)
        assert "percentile(" not in plan and "percentile_approx" not in plan
        assert "rangepartitioning" in plan.lower()


def test_text_columns_that_are_never_null(spark):
    """Roles are found whether or not Spark knows a text column to hold no nulls."""
    rows = spark.range(1, 3001).selectExpr(
        "id AS _row_id", "'yes' AS CONSENT", "concat('S-', id) AS SUBJID", "'Week52' AS VISIT", "'Pass' AS `MRORRES IMVOLQC`",
        "if(id % 2 = 0, 'ok', null) AS `MRORRES XQC`", "double(id) AS `MRORRES X`",
    )
    study = Study(rows, order="_row_id", order_is_data=False)
    assert study.flags == ["CONSENT", "MRORRES IMVOLQC", "MRORRES XQC"]
    assert [r["n"] for r in stats.endpoint_stats(study).collect()] == [1500]


def test_labels_are_normalised_once_per_spelling(spark):
    """Cells are counted as they are; trimming them all takes longer than the analysis itself."""
    rows = spark.createDataFrame(
        [(1, " Brain", "x"), (2, "brain ", ""), (3, "Skull", " "), (4, "-", None)], "_row_id long, `MRITEST A` string, `MRITEST B` string"
    )
    study = Study(rows, order="_row_id", order_is_data=False)
    assert study.labels == {"A": ("brain", "MRITEST A", 2), "B": ("x", "MRITEST B", 1)}
    plan = study.label_table._jdf.queryExecution().optimizedPlan().toString()
    scan_side = plan[plan.index("Expand"):]
    assert "trim" in plan and "trim" not in scan_side


def test_long_table_is_stacked_without_a_generator(study):
    """Code generated for an array of all measures grows past what the JVM compiles and then runs many times slower."""
    plan = reshape.to_long(study)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan and "Generate" not in plan


def test_statistics_stay_small_enough_to_compile(study):
    """The JVM only interprets methods of more than 8000 bytes, which is many times slower."""
    grouped = stats.group_stats(stats.gated_long(study), study.visit_name)
    sizes = _method_sizes(grouped)
    assert sizes and max(sizes) < 8000


def _method_sizes(df):
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
