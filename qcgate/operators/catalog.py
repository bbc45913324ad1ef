"""Column catalogue of a results table: flags, measures, labels and bindings.

The roles are those that ``Study`` found. The results are small tables with one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from qcgate.functions import headers as H
from qcgate.study import Study

FLAG_SCHEMA = "column_name string, position int, mrorres boolean"
MEASURE_SCHEMA = "column_name string, position int, code string, numbers bigint"
BIND_SCHEMA = (
    "column_name string, code string, position int, label string, qc_column string, stem string"
)
UNBOUND_SCHEMA = "column_name string, code string, numbers bigint"
CHECK_SCHEMA = "table_name string, check string, ok boolean"


def measure_labels(study: Study) -> DataFrame:
    """Display label of each measure code: the most frequent value of its label column.

    Values are normalised (trimmed, lower-cased); empty ones are dropped; ties
    go to the smallest value; when two label columns share a code the later
    column wins.
    """
    return study.label_table


def detect_qc_columns(study: Study) -> DataFrame:
    """Pass/fail flag columns: non-empty text columns holding only pass or fail."""
    spark = study.source.sparkSession
    info = study.info
    rows = [(c, info[c].position, H.has_prefix(c, study.config.measure_prefix)) for c in study.flags]
    return spark.createDataFrame(rows, FLAG_SCHEMA)


def detect_measures(study: Study) -> DataFrame:
    """Measure-prefixed columns holding at least one number, with code and count."""
    spark = study.source.sparkSession
    info = study.info
    counts = study.number_counts
    rows = [(m, info[m].position, H.measure_code(m, study.config), counts[m]) for m in study.measures]
    return spark.createDataFrame(rows, MEASURE_SCHEMA)


def bind_measures(study: Study) -> DataFrame:
    """Each measure with its label and the flag whose stem matches its code best."""
    spark = study.source.sparkSession
    rows = [
        (b["column_name"], b["code"], b["position"], study.labels.get(b["code"], (None,))[0], b["qc_column"], b["stem"])
        for b in study.bindings
    ]
    return spark.createDataFrame(rows, BIND_SCHEMA)


def unbound_measures(study: Study) -> DataFrame:
    """Measures that no flag governs; every analysis leaves them out."""
    spark = study.source.sparkSession
    counts = study.number_counts
    rows = [(b["column_name"], b["code"], counts[b["column_name"]]) for b in study.bindings if b["qc_column"] is None]
    return spark.createDataFrame(rows, UNBOUND_SCHEMA)


def table_checks(study: Study) -> list[tuple[str, bool]]:
    """Which analyses the table supports, as (check, ok) pairs.

    Pass rates need visit_present, flags_found and gate_present; endpoint
    statistics also gate_pass_fail; outliers also subject_present;
    distributions only visit_present.
    """
    gate = study.gate_name
    return [
        ("visit_present", study.visit_name is not None),
        ("subject_present", study.subject_name is not None),
        ("flags_found", len(study.flags) > 0),
        ("gate_present", gate is not None),
        ("gate_pass_fail", gate is not None and gate in study.flags),
    ]


def validate_table(studies: dict[str, Study]) -> DataFrame:
    """One row per table and check."""
    spark = next(iter(studies.values())).source.sparkSession
    rows = [(name, check, ok) for name, s in studies.items() for check, ok in table_checks(s)]
    return spark.createDataFrame(rows, CHECK_SCHEMA)
