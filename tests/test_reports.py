"""Report tables written and read back: names, columns, empty tables, paths in use."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from fixtures import f1
from qcgate.operators import distribution, stats
from qcgate.plans import analyses
from qcgate.study import Study


def test_write_reports_round_trip(spark):
    study = Study(f1(spark), order="_row_id", order_is_data=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["report"]: r["row_count"] for r in analyses.write_reports(study, out).collect()}
    assert counts == {"QC_PassRate": 4, "MRORRES_Stats_QC_Pass": 2, "Outlier_Summary_Stats": 8, "Outlier_Details": 0}
    wide = spark.read.parquet(f"{out}/MRORRES_Stats_QC_Pass")
    assert wide.columns[:6] == ["Measure", "Screening Mean", "Screening SD", "Screening Min", "Screening Max", "Screening N"]
    assert len(wide.columns) == 1 + 5 * 5
    details = spark.read.parquet(f"{out}/Outlier_Details")
    assert details.columns == ["VISIT", "measure_column", "Measure", "SUBJID", "Value", "Mean", "SD", "Lower_Limit", "Upper_Limit"]
    rates = spark.read.parquet(f"{out}/QC_PassRate")
    assert rates.columns[0] == "QC Column" and "_row_id" not in rates.columns
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        analyses.write_reports(study, out)
    assert spark.read.parquet(f"{out}/QC_PassRate").count() == 4


def test_outlier_job_returns_what_it_wrote(spark):
    study = Study(f1(spark), order="_row_id", order_is_data=False)
    computed = analyses.outlier_analysis(study)
    returned = analyses.outlier_analysis(study, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert returned.columns == computed.columns
    assert sorted(returned.collect(), key=str) == sorted(computed.collect(), key=str)
    assert returned.inputFiles()[0].split("/")[-2] == "Outlier_Summary_Stats"


def test_explore_views_are_written(spark):
    study = Study(f1(spark), order="_row_id", order_is_data=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    views = analyses.explore_analysis(study, "VISIT", "Screening", out)
    assert len(views.preview) == 5 and views.match_count == 2
    assert spark.read.parquet(f"{out}/distinct_values").count() == 7
    assert views.summary.count() == 2


def _counting(monkeypatch, module, name):
    """Count the calls of a function that reads all values of a study."""
    calls, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *a, **k: calls.append(name) or real(*a, **k))
    return calls


def _outlying(spark):
    """A made-up table with one value far outside the limits of its group."""
    rows = spark.range(1, 41).selectExpr(
        "id AS _row_id", "concat('S-', id) AS SUBJID", "if(id % 2 = 0, 'Week52', 'Screening') AS VISIT", "'Pass' AS `MRORRES IMVOLQC`",
        "'ok' AS `MRORRES XQC`", "if(id = 40, 9000, double(id)) AS `MRORRES X`",
    )
    return Study(rows, order="_row_id", order_is_data=False)


def test_outlier_job_reads_values_once_for_limits_and_once_for_details(spark, monkeypatch):
    study = _outlying(spark)
    want = sorted(map(tuple, stats.outlier_summary(study).collect()))
    calls = _counting(monkeypatch, stats, "gated_long")
    got = analyses.outlier_analysis(study, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert sorted(map(tuple, got.collect())) == want and [r[-1] for r in want] == [0, 1]
    assert len(calls) == 2


def test_reports_share_the_group_statistics(spark, monkeypatch):
    study, out = _outlying(spark), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wide = stats.endpoint_wide(study).collect()
    calls = _counting(monkeypatch, stats, "gated_long")
    analyses.write_reports(study, out)
    assert spark.read.parquet(f"{out}/{analyses.ENDPOINT_SHEET}").collect() == wide
    assert len(calls) == 2


def test_distribution_job_stacks_the_values_once(spark, monkeypatch):
    study = _outlying(spark)
    for visits in (None, ["Week52", "Screening"]):
        want = sorted(map(tuple, distribution.box_stats(study, visits).collect()))
        ranges = distribution.measure_ranges(study, visits).collect()
        with monkeypatch.context() as patch:
            calls = _counting(patch, distribution, "to_long")
            out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            assert sorted(map(tuple, analyses.distribution_analysis(study, out, visits=visits).collect())) == want
            assert spark.read.parquet(f"{out}/{analyses.RANGES_TABLE}").collect() == ranges
            assert len(calls) == 1
