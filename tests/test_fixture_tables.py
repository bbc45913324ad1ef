"""Golden results on the small dirty fixture, and refusals on broken variants of it."""

import pytest
from pyspark.sql import functions as F

from fixtures import f1
from qcgate.operators import catalog, distribution, explore, rates, reshape, stats
from qcgate.study import Study, ValidationError


@pytest.fixture(scope="module")
def study(spark):
    return Study(f1(spark), order="_row_id", order_is_data=False)


def test_load_drops_filler_and_empty(study):
    assert study.columns == [
        "SUBJID", "VISIT", "CONSENT", "MRORRES IMVOLQC", "MRORRES WLWBVQC", "MRORRES HLHQCC",
        "MRORRES WLLWBV", "MRORRES HLLHV", "MRORRES ORPHAN", "MRITEST WLLWBV",
    ]
    assert study.cleaned.count() == 9


def test_roles(study):
    assert study.flags == ["CONSENT", "MRORRES IMVOLQC", "MRORRES WLWBVQC", "MRORRES HLHQCC"]
    bound = {b["column_name"]: b["qc_column"] for b in study.bindings}
    assert bound == {
        "MRORRES WLLWBV": "MRORRES WLWBVQC",
        "MRORRES HLLHV": "MRORRES HLHQCC",
        "MRORRES ORPHAN": None,
    }
    # A 2-2 tie between labels goes to the smaller one.
    assert study.label_of("MRORRES WLLWBV") == "brain volume"
    assert study.label_of("MRORRES HLLHV") == "MRORRES HLLHV"


def test_visit_order(study):
    assert study.visit_order == ["Screening", "Week52", "Week 52", "Sfu1", "Nan"]
    assert study.distribution_visits == ["Screening", "Week52"]


def test_filter_and_count(study):
    assert explore.filter_equals(study, "MRORRES ORPHAN", 0).count() == 1
    assert explore.count_matches(study, "VISIT", "Screening").first()["n_rows"] == 2


def test_pass_rate_report(study):
    rows = [tuple(r) for r in rates.pass_rate_report(study).collect()]
    assert rows == [
        ("Volumetric Suitability", 75.0, "3/4", 100.0, "1/1", 0.0, "0/0"),
        ("CONSENT", 66.7, "2/3", 100.0, "1/1", 0.0, "0/0"),
        ("LEAP Whole Brain", 66.7, "2/3", 100.0, "1/1", 0.0, "0/0"),
        ("LEAP Hippocampus", 66.7, "2/3", 0.0, "0/0", 0.0, "0/0"),
    ]


def test_endpoint_stats(study):
    got = {(r["measure_column"], r["VISIT"]): r for r in stats.endpoint_stats(study).collect()}
    wb = got[("MRORRES WLLWBV", "Screening")]
    assert (wb["mean"], wb["min"], wb["max"], wb["n"]) == (1050.0, 1000.0, 1100.0, 2)
    assert wb["sd"] == pytest.approx(70.7107, abs=1e-4)
    assert got[("MRORRES WLLWBV", "Week52")]["sd"] is None
    for visit, n in [("Screening", 1), ("Week52", 0), ("Sfu1", 0), ("Week 52", 0), ("Nan", 1)]:
        assert got[("MRORRES HLLHV", visit)]["n"] == n
    assert len(got) == 10


def test_outlier_groups(study):
    summary = {(r["measure_column"], r["VISIT"]): r for r in stats.outlier_summary(study).collect()}
    # Groups without a gated row are absent; an all-null gated group stays with N = 0.
    assert ("MRORRES HLLHV", "Week52") not in summary
    assert ("MRORRES HLLHV", "Sfu1") not in summary
    assert summary[("MRORRES HLLHV", "Week 52")]["N"] == 0
    assert sum(r["Outlier_Count"] for r in summary.values()) == 0
    assert stats.outlier_details(study).count() == 0


def test_box_counts_ignore_gate(study):
    boxes = distribution.box_stats(study, visits=study.visit_order)
    got = {(r["measure_column"], r["VISIT"]): r["n"] for r in boxes.collect()}
    assert got == {
        ("MRORRES WLLWBV", "Screening"): 3,
        ("MRORRES WLLWBV", "Week52"): 2,
        ("MRORRES WLLWBV", "Sfu1"): 1,
        ("MRORRES WLLWBV", "Week 52"): 1,
        ("MRORRES WLLWBV", "Nan"): 1,
        ("MRORRES HLLHV", "Screening"): 2,
        ("MRORRES HLLHV", "Week52"): 1,
        ("MRORRES HLLHV", "Nan"): 1,
    }


def test_to_long_keeps_nulls_and_repeats(spark, study):
    doubled = Study(f1(spark).unionAll(f1(spark)), order="_row_id", order_is_data=False)
    long = reshape.to_long(doubled)
    assert long.count() == 2 * 9 * 2
    assert long.where(F.col("value").isNull()).count() == 2 * 2


def test_refusals(spark):
    base = f1(spark)
    with pytest.raises(ValidationError):
        rates.pass_rate_report(Study(base.drop("VISIT"), order="_row_id", order_is_data=False))
    with pytest.raises(ValidationError):
        stats.outlier_details(Study(base.drop("SUBJID"), order="_row_id", order_is_data=False))
    no_gate = Study(base.drop("MRORRES IMVOLQC"), order="_row_id", order_is_data=False)
    with pytest.raises(ValidationError):
        rates.gated_pass_rates(no_gate)
    assert distribution.box_stats(no_gate).count() > 0
    pending = base.withColumn("MRORRES IMVOLQC", F.when(F.col("_row_id") == 1, "Pending").otherwise(F.col("MRORRES IMVOLQC")))
    pending_study = Study(pending, order="_row_id", order_is_data=False)
    with pytest.raises(ValidationError):
        stats.endpoint_stats(pending_study)
    # Pass rates still rate the gate, ignoring the pending cell.
    gate = [
        r
        for r in rates.gated_pass_rates(pending_study).collect()
        if r["qc_column"] == "MRORRES IMVOLQC" and r["VISIT"] == "Screening"
    ]
    assert (gate[0]["passes"], gate[0]["total"]) == (2, 3)


def test_no_bound_measure_gives_empty_results(spark):
    df = f1(spark).drop("MRORRES WLLWBV", "MRORRES HLLHV")
    s = Study(df, order="_row_id", order_is_data=False)
    assert stats.endpoint_stats(s).count() == 0
    assert stats.outlier_summary(s).columns[-1] == "Outlier_Count"
    assert reshape.to_long(s).columns == ["_row_id", "SUBJID", "VISIT", "measure_column", "value", "qc", "gate"]
    assert catalog.unbound_measures(s).count() == 1
