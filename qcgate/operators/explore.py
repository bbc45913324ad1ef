"""Table exploration on raw (unnormalised) values: summaries, distinct values, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcgate.functions.text import no_nan
from qcgate.operators.ranking import approx_quantiles, exact_quantiles, global_row_number
from qcgate.study import NUMERIC_TYPES, Study, qcol

NUMERIC_SUMMARY = (
    "column_name string, position int, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)
QUARTILES = ([0.25, 0.5, 0.75], ["q25", "q50", "q75"])

# DuckDB statements (over a view named mri_results) for the explore
# row filter on visit = 'Screening'.
COUNT_MATCHES_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM mri_results WHERE visit = 'Screening'"
DISTINCT_VALUES_SQL = """
SELECT visit, CAST(row_number() OVER (ORDER BY min(recordid), visit) AS INTEGER) AS first_seen
FROM mri_results WHERE visit IS NOT NULL GROUP BY visit
"""


def _data_columns(study: Study, types) -> list[tuple[str, int]]:
    info = study.info
    return [
        (c, info[c].position)
        for c in study.columns
        if isinstance(info[c].dtype, types) and (study.order_is_data or c != study.order)
    ]


def _stack(study: Study, cols: list[tuple[str, int]], value) -> DataFrame:
    items = F.array(
        *[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c, _ in cols]
    )
    return study.cleaned.select(F.inline(items))


def _positions(study: Study, cols: list[tuple[str, int]]) -> DataFrame:
    return study.source.sparkSession.createDataFrame(cols, "column_name string, position int")


def describe_numeric(study: Study, approx: bool = False) -> DataFrame:
    """Count, mean, sample SD, min, quartiles (linear interpolation) and max per numeric column.

    NaN counts as missing. ``approx`` takes quartiles from a sketch instead of
    the exact distributed rank; everything else stays exact.
    """
    cols = _data_columns(study, NUMERIC_TYPES)
    if not cols:
        return study.source.sparkSession.createDataFrame([], NUMERIC_SUMMARY)
    values = _stack(study, cols, lambda c: no_nan(qcol(c).cast("double"))).where(F.col("value").isNotNull())
    moments = values.groupBy("column_name").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    probs, names = QUARTILES
    if approx:
        quart = approx_quantiles(values, ["column_name"], "value", probs, names, study.config.approx_accuracy)
    else:
        quart = exact_quantiles(values, ["column_name"], "value", probs, names)
    out = _positions(study, cols).join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name", "position", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def describe_categorical(study: Study) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency per text column."""
    cols = _data_columns(study, (T.StringType,))
    schema = "column_name string, position int, count bigint, unique bigint, top string, freq bigint"
    if not cols:
        return study.source.sparkSession.createDataFrame([], schema)
    values = _stack(study, cols, lambda c: qcol(c)).where(F.col("value").isNotNull())
    freq = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"),
    )
    out = _positions(study, cols).join(summary, "column_name", "left")
    return out.select(
        "column_name",
        "position",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.col("freq").cast("bigint").alias("freq"),
    )


def distinct_values(study: Study, column: str) -> DataFrame:
    """Distinct non-null raw values of a column with their 1-based first-seen rank."""
    first = (
        study.named.where(qcol(column).isNotNull())
        .groupBy(qcol(column).alias(column))
        .agg(F.min(qcol(study.order)).alias("_first"))
    )
    ranked = global_row_number(first, ["_first", column], "first_seen")
    return ranked.select(column, "first_seen")


def filter_equals(study: Study, column: str, value) -> DataFrame:
    """Rows whose raw value in the column equals the given value (any non-null value filters)."""
    return study.cleaned.where(qcol(column) == F.lit(value))


def count_matches(study: Study, column: str, value) -> DataFrame:
    """Number of rows the equality filter keeps, as one row."""
    return study.named.where(qcol(column) == F.lit(value)).agg(F.count(F.lit(1)).alias("n_rows"))


def preview(study: Study, n: int = 5) -> DataFrame:
    """The first n rows in input order (a top-n per task, then a merge)."""
    rows = study.cleaned.orderBy(qcol(study.order)).limit(n)
    if not study.order_is_data:
        rows = rows.drop(study.order)
    return rows
