"""Ready-to-run jobs over a results folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the export tables as Parquet (``mri_results.parquet``,
``mri_results_v1.parquet``, ``upload_files.parquet``). Jobs that write tables
put them in a fresh folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qcgate.operators import audit, catalog, clipping, distribution, explore, rates, reshape, sites, stats, versions, visits
from qcgate.plans import analyses
from qcgate.sources.reports import new_run_dir
from qcgate.sources.tables import LEGACY_RESULTS, RESULTS, load_csv, load_results
from qcgate.study import Study

# The explore view's default row filter: raw visit equal to this value.
EXPLORE_COLUMN = "visit"
EXPLORE_VALUE = "Screening"
# Measures and visits of the job on a chosen selection, in the order of its boxes.
CHOSEN_MEASURES = ["mrorres_wllwbv", "mrorres_hlrhv"]
CHOSEN_VISITS = ["Week80", "Week52", "Sfu1"]


def _study(spark: SparkSession, data_dir: str) -> Study:
    return load_results(spark, data_dir, RESULTS)


# ------------------------------------------------------------------ explore
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_numeric(_study(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_numeric(_study(spark, data_dir), approx=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_categorical(_study(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distinct_values(_study(spark, data_dir), EXPLORE_COLUMN)


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.count_matches(_study(spark, data_dir), EXPLORE_COLUMN, EXPLORE_VALUE)


def explore_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "explore")
    views = analyses.explore_analysis(_study(spark, data_dir), EXPLORE_COLUMN, EXPLORE_VALUE, out)
    return views.summary


# ------------------------------------------------------------------ catalogue
def normalize_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.normalize_visit(_study(spark, data_dir))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.coerce_measures(_study(spark, data_dir))


def detect_qc_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.detect_qc_columns(_study(spark, data_dir))


def detect_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.detect_measures(_study(spark, data_dir))


def measure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.measure_labels(_study(spark, data_dir))


def bind_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.bind_measures(_study(spark, data_dir))


def unbound_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unbound_measures(_study(spark, data_dir))


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.validate_table(
        {
            RESULTS: _study(spark, data_dir),
            LEGACY_RESULTS: load_results(spark, data_dir, LEGACY_RESULTS, order=None),
        }
    )


def visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_order(_study(spark, data_dir))


def distribution_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.distribution_visits(_study(spark, data_dir))


# ------------------------------------------------------------------ pass rates
def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.pass_rates(_study(spark, data_dir))


def gated_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.gated_pass_rates(_study(spark, data_dir))


def pass_rates_all_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.pass_rates_all_visits(_study(spark, data_dir))


def pass_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.pass_rate_report(_study(spark, data_dir))


# ------------------------------------------------------------------ long table and statistics
def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.to_long(_study(spark, data_dir))


def filter_qc_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.filter_qc_pass(reshape.to_long(_study(spark, data_dir)))


def long_qc_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.long_qc_pass(_study(spark, data_dir))


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.endpoint_stats(_study(spark, data_dir))


def endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.endpoint_report(_study(spark, data_dir))


def endpoint_statistics_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.endpoint_statistics_analysis(_study(spark, data_dir), new_run_dir(spark, "endpoint"))


def sigma_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.sigma_limits(_study(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.outlier_summary(_study(spark, data_dir))


def outlier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.outlier_details(_study(spark, data_dir))


def outlier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.outlier_analysis(_study(spark, data_dir), new_run_dir(spark, "outliers"))


# ------------------------------------------------------------------ distributions
def available_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.available_measures(_study(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_stats(_study(spark, data_dir))


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.box_stats(_study(spark, data_dir), approx=True)


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.measure_ranges(_study(spark, data_dir))


def distribution_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.distribution_points(_study(spark, data_dir))


def distribution_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.distribution_analysis(_study(spark, data_dir), new_run_dir(spark, "distribution"))


def legacy_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box numbers on the older export layout, which has no record number."""
    return distribution.box_stats(load_results(spark, data_dir, LEGACY_RESULTS, order=None))


# ------------------------------------------------------------------ reports
def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.write_reports(_study(spark, data_dir), new_run_dir(spark, "reports"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose raw visit equals the explore view's default value."""
    return explore.filter_equals(_study(spark, data_dir), EXPLORE_COLUMN, EXPLORE_VALUE)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned rows in record order."""
    return explore.preview(_study(spark, data_dir))


def endpoint_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The endpoint report pivoted wide, one row per measure, as saved under MRORRES_Stats_QC_Pass."""
    return stats.endpoint_wide(_study(spark, data_dir))


def selected_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution job for chosen measures and visits."""
    out = new_run_dir(spark, "selected")
    return analyses.distribution_analysis(_study(spark, data_dir), out, visits=CHOSEN_VISITS, measures=CHOSEN_MEASURES)


def csv_export_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Endpoint statistics of a CSV export, given by the path of its file or folder."""
    study = load_csv(spark, path)
    study.require_visit()
    study.require_gate_flag()
    return stats.endpoint_stats(study)


# ------------------------------------------------------------------ follow-up questions
def reread_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well repeat reads of a subject visit agree with the first one."""
    return versions.reread_agreement(_study(spark, data_dir))


def paired_visit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change within subjects between the two follow-up visits."""
    return versions.paired_visit_change(_study(spark, data_dir))


def data_cut_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint statistics as they stood at the end of every month, before later reads replaced values."""
    return versions.month_end_stats(_study(spark, data_dir))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that pass a quality check less often than chance explains."""
    return sites.site_quality(_study(spark, data_dir))


def usable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every scan, per measure and visit."""
    return audit.usable_values(_study(spark, data_dir))


def lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cells that are no numbers, with the reason."""
    return audit.lost_values(_study(spark, data_dir))


def split_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that go by several names."""
    return audit.split_visits(_study(spark, data_dir))


def clipped_endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint statistics after removing values beyond three SDs until none is left; removed values are written."""
    return clipping.clipped_endpoint_stats(_study(spark, data_dir), new_run_dir(spark, "clipped"))


def unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes that were entered a thousand times too large or small, with the corrected value."""
    return clipping.unit_slips(_study(spark, data_dir), new_run_dir(spark, "slips"))
