"""The five analyses of a results table as whole jobs, each with its checks and outputs.

Every job starts from a ``Study`` (clean and profile once), refuses with a
``ValidationError`` when the table cannot support it, and writes its named
tables under an output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from qcgate.operators import distribution, explore, rates, stats
from qcgate.sources.reports import new_run_dir, read_report, write_report
from qcgate.study import Study

PASS_RATE_SHEET = "QC_PassRate"
ENDPOINT_SHEET = "MRORRES_Stats_QC_Pass"
OUTLIER_SUMMARY_SHEET = "Outlier_Summary_Stats"
OUTLIER_DETAILS_SHEET = "Outlier_Details"
ENDPOINT_TABLE = "endpoint_report"
GROUPS_TABLE = "group_stats"
POINTS_TABLE = "distribution_points"
RANGES_TABLE = "measure_ranges"


@dataclass
class ExploreViews:
    preview: list[Row]
    distinct: DataFrame
    matches: DataFrame
    match_count: int
    summary: DataFrame


def explore_analysis(study: Study, column: str, value, out_dir: str | None = None) -> ExploreViews:
    """Preview, distinct values of a column, rows equal to a value with their count, numeric summary.

    All on raw values. With ``out_dir``, the preview, the distinct values, the
    matching rows and their count are written as tables there.
    """
    preview = explore.preview(study).collect()
    distinct = explore.distinct_values(study, column)
    matches = explore.filter_equals(study, column, value)
    if out_dir:
        write_report(distinct, out_dir, "distinct_values")
        count = write_report(matches, out_dir, "matching_rows")
        write_report(explore.preview(study), out_dir, "preview")
        write_report(study.source.sparkSession.createDataFrame([(count,)], "n_rows bigint"), out_dir, "match_count")
    else:
        count = explore.count_matches(study, column, value).first()["n_rows"]
    return ExploreViews(preview, distinct, matches, count, explore.describe_numeric(study))


def pass_rate_analysis(study: Study, out_dir: str | None = None) -> DataFrame:
    """Gated pass-rate report; written as QC_PassRate."""
    report = rates.pass_rate_report(study)
    if out_dir:
        write_report(report, out_dir, PASS_RATE_SHEET)
    return report


def endpoint_statistics_analysis(study: Study, out_dir: str | None = None) -> DataFrame:
    """Endpoint statistics over values passing their flag and the gate; also written, in long and wide form."""
    study.require_visit()
    study.require_gate_flag()
    report = stats.endpoint_report(study)
    if out_dir:
        write_report(report, out_dir, ENDPOINT_TABLE)
        report = read_report(report.sparkSession, out_dir, ENDPOINT_TABLE)
        write_report(stats.endpoint_wide(study, report), out_dir, ENDPOINT_SHEET)
    return report


def _stored_groups(study: Study) -> DataFrame:
    """Statistics per measure and visit, worked out once for all reports that start from them."""
    spark = study.source.sparkSession
    out = new_run_dir(spark, "groups")
    write_report(stats.group_stats(stats.gated_long(study), study.visit_name), out, GROUPS_TABLE)
    return read_report(spark, out, GROUPS_TABLE)


def _write_outliers(study: Study, groups: DataFrame, out_dir: str) -> dict[str, int]:
    """Write details and summary; the summary counts the rows of the written details. Rows per report."""
    details = write_report(stats.outlier_details(study, groups=groups).drop(study.order), out_dir, OUTLIER_DETAILS_SHEET)
    found = read_report(groups.sparkSession, out_dir, OUTLIER_DETAILS_SHEET)
    summary = write_report(stats.outlier_summary(study, groups=groups, details=found), out_dir, OUTLIER_SUMMARY_SHEET)
    return {OUTLIER_SUMMARY_SHEET: summary, OUTLIER_DETAILS_SHEET: details}


def outlier_analysis(study: Study, out_dir: str | None = None) -> DataFrame:
    """Three-SD outliers among gated values: summary returned, summary and details written."""
    study.require_visit()
    study.require_subject()
    study.require_gate_flag()
    if not out_dir:
        return stats.outlier_summary(study)
    _write_outliers(study, _stored_groups(study), out_dir)
    return read_report(study.source.sparkSession, out_dir, OUTLIER_SUMMARY_SHEET)


def distribution_analysis(
    study: Study,
    out_dir: str | None = None,
    approx: bool = False,
    visits: list[str] | None = None,
    measures: list[str] | None = None,
) -> DataFrame:
    """Box numbers per measure and visit; dot positions and measure ranges written beside them.

    ``visits`` (in the order of the boxes) and ``measures`` replace the defaults.
    """
    study.require_visit()
    points = None
    if out_dir:
        # The written dots hold every selected value, so ranges and boxes start from them.
        write_report(distribution.distribution_points(study, visits, measures), out_dir, POINTS_TABLE)
        points = read_report(study.source.sparkSession, out_dir, POINTS_TABLE)
        write_report(distribution.measure_ranges(study, visits, measures, points), out_dir, RANGES_TABLE)
    return distribution.box_stats(study, visits, approx, measures, points)


def write_reports(study: Study, out_dir: str) -> DataFrame:
    """Write the four named reports (empty ones with their full schema); one row per report."""
    counts = {PASS_RATE_SHEET: write_report(rates.pass_rate_report(study), out_dir, PASS_RATE_SHEET)}
    groups = _stored_groups(study)
    wide = stats.endpoint_wide(study, stats.endpoint_report(study, groups))
    counts[ENDPOINT_SHEET] = write_report(wide, out_dir, ENDPOINT_SHEET)
    counts |= _write_outliers(study, groups, out_dir)
    spark = study.source.sparkSession
    return spark.createDataFrame(list(counts.items()), "report string, row_count bigint").select(
        "report", F.col("row_count").cast("bigint")
    )
