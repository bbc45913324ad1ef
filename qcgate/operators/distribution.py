"""Distribution of QC-passing values per measure and visit: box numbers, ranges, dots.

These are the numbers behind a box plot with a dot overlay, one plot per
measure and one box per visit. Values passing their own flag count; the gate is
ignored. Quartiles are exact by default (distributed rank, see ``ranking``) or
approximate from a mergeable sketch for very large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qcgate.functions.text import title_case
from qcgate.operators.ranking import approx_quantiles, value_weights, weighted_quantiles
from qcgate.operators.reshape import long_qc_pass, to_long
from qcgate.operators.stats import lookup_map
from qcgate.study import Study

BOX_QUANTILES = ([0.25, 0.5, 0.75], ["q1", "median", "q3"])


def _selected(
    study: Study, visits: list[str] | None, measures: list[str] | None, points: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Values of the selected measures and visits, from the stored ``distribution_points`` of that selection if given."""
    v = study.require_visit()
    visits = list(visits or study.distribution_visits)
    if points is not None:
        return points.select(study.order, "measure_column", v, "value"), visits
    return long_qc_pass(study, to_long(study, measures)).where(F.col(v).isin(*visits)), visits


def _positions(groups: DataFrame, study: Study, visits: list[str]) -> DataFrame:
    """1-based place of each non-empty visit among its measure's boxes (one row per group)."""
    v = study.visit_name
    rank = lookup_map([(x, i) for i, x in enumerate(visits, start=1)], "int")
    w = Window.partitionBy("measure_column").orderBy(rank[F.col(v)])
    return groups.withColumn("position", F.row_number().over(w).cast("int"))


def _uniform(seed: int, cols: list[str]):
    """A value in (0, 1) hashed from the seed and the given columns."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(2**31))
    return (h + F.lit(1.0)) / F.lit(2.0**31 + 1)


def _normal(seed: int, cols: list[str]):
    u1, u2 = _uniform(seed, cols), _uniform(seed + 1, cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)


def _group_count(study: Study) -> int:
    return max(1, len(study.bound) * max(1, len(study.present_visits)))


def box_stats(
    study: Study,
    visits: list[str] | None = None,
    approx: bool = False,
    measures: list[str] | None = None,
    points: DataFrame | None = None,
) -> DataFrame:
    """N, quartiles, whiskers, min and max of QC-passing values per measure and visit.

    Whiskers reach the furthest value within 1.5 IQR of the box and never end
    inside it. Groups without values are absent.
    """
    v = study.require_visit()
    values, visits = _selected(study, visits, measures, points)
    keys = ["measure_column", v]
    probs, names = BOX_QUANTILES
    if approx:
        quart = approx_quantiles(values, keys, "value", probs, names, study.config.approx_accuracy)
        points = values
    else:
        # Exact: every number comes from the distinct values and their counts,
        # so the table is scanned once and a repeated value costs one row.
        points = value_weights(values, keys, "value")
        quart = weighted_quantiles(points, keys, "value", probs, names)
    fence = study.config.whisker
    iqr = F.col("q3") - F.col("q1")
    small = _group_count(study) <= study.config.broadcast_groups
    quart_b = F.broadcast(quart) if small else quart
    reach = points.join(quart_b.select(*keys, "q1", "q3"), keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("q1") - F.lit(fence) * iqr, F.col("value"))).alias("lo_in"),
        F.max(F.when(F.col("value") <= F.col("q3") + F.lit(fence) * iqr, F.col("value"))).alias("hi_in"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    out = _positions(quart.join(reach, keys), study, visits)
    return out.select(
        "measure_column",
        v,
        "position",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("lo_in")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("hi_in")).alias("whisker_high"),
        "min",
        "max",
    )


def available_measures(study: Study) -> DataFrame:
    """The first measures (by raw header, code-point order) with a QC-passing value."""
    n = study.config.default_measures
    present = long_qc_pass(study).select("measure_column").distinct()
    top = present.orderBy("measure_column").limit(n)
    labels = lookup_map([(b["column_name"], study.label_of(b["column_name"])) for b in study.bound])
    return top.select(
        "measure_column",
        F.row_number().over(Window.orderBy("measure_column")).cast("int").alias("rank"),
        labels[F.col("measure_column")].alias("label"),
    )


def measure_ranges(
    study: Study, visits: list[str] | None = None, measures: list[str] | None = None, points: DataFrame | None = None
) -> DataFrame:
    """Per measure over the selected visits: value range, plot span, title and unit label."""
    cfg = study.config
    v = study.require_visit()
    values, visits = _selected(study, visits, measures, points)
    labels = lookup_map([(b["column_name"], study.label_of(b["column_name"])) for b in study.bound])
    agg = values.groupBy("measure_column").agg(
        F.min("value").alias("y_min"),
        F.max("value").alias("y_max"),
        F.bool_or(F.col(v).contains(cfg.baseline_word)).alias("has_base"),
        F.bool_or(F.col(v).isin(*cfg.followup_visits)).alias("has_follow"),
    )
    label = labels[F.col("measure_column")]
    span = F.col("y_max") - F.col("y_min")
    unit = (
        F.when(F.col("has_base"), F.lit(cfg.baseline_unit))
        .when(F.col("has_follow"), F.lit(cfg.followup_unit))
        .otherwise(title_case(label))
    )
    return agg.select(
        "measure_column",
        "y_min",
        "y_max",
        F.when(span == 0, F.lit(1.0)).otherwise(span).alias("span"),
        title_case(F.concat(label, F.lit(" "))).alias("title"),
        unit.alias("unit"),
    )


def distribution_points(study: Study, visits: list[str] | None = None, measures: list[str] | None = None) -> DataFrame:
    """Every QC-passing value with its box position and x = position + Gaussian jitter.

    Jitter is a standard normal draw per point (Box-Muller over two uniforms
    hashed from the seed, the point's measure, visit, order key and value, and its
    number among points equal in these), scaled by the jitter SD: the same input and seed give the same x on any
    partitioning, and no Python runs per row.
    """
    cfg = study.config
    v = study.require_visit()
    values, visits = _selected(study, visits, measures)
    groups = _positions(values.groupBy("measure_column", v).agg(F.count(F.lit(1)).alias("n")), study, visits)
    small = _group_count(study) <= cfg.broadcast_groups
    pos = groups.select("measure_column", v, "position")
    joined = values.join(F.broadcast(pos) if small else pos, ["measure_column", v])
    point = ["measure_column", v, study.order, "value"]
    joined = joined.withColumn("_copy", F.row_number().over(Window.partitionBy(*point).orderBy(F.lit(1))))
    return joined.select(
        study.order,
        "measure_column",
        v,
        "value",
        "position",
        (F.col("position") + _normal(cfg.seed, [*point, "_copy"]) * F.lit(cfg.jitter_sd)).alias("x"),
    )
