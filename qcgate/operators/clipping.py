"""Endpoint statistics without entry errors, and the volumes that were entered in the wrong unit.

Values beyond three SDs are removed and the limits computed anew, until nothing is left to remove.
Limits hardly ever reach the middle of a group (measure and visit). Its values are therefore summed up
once, as its *core*, and the rounds only go over the values outside. Where limits do cut into a
core, its values join the others, so that the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qcgate.operators.reshape import filter_qc_pass, to_long
from qcgate.operators.stats import joined_stats, limits_for_join, moments
from qcgate.sources.reports import read_report, write_report
from qcgate.study import Study, qcol

REMOVED = "removed_values"
# Share of a group's values left outside its core at either end.
OUTSIDE_CORE = 0.04
# Smaller groups have no core, since their limits still move a lot.
SMALL_GROUP = 1000


def _bin() -> Column:
    """Ascending number of a narrow range of values, each about 3 % wide."""
    size = F.floor(F.log(F.abs("value")) * 32).cast("int") + 30_000
    return F.when(F.col("value") == 0, 0).when(F.col("value") > 0, size).otherwise(-size)


def _core_bins(bins: DataFrame, keys: list[str]) -> DataFrame:
    """The bins in the middle of each group."""
    group = Window.partitionBy(*keys)
    until, n = F.sum("n").over(group.orderBy("bin")), F.sum("n").over(group)
    placed = bins.withColumn("_until", until).withColumn("_all", n)
    inner = (F.col("_until") - F.col("n") >= OUTSIDE_CORE * F.col("_all")) & (F.col("_until") <= (1 - OUTSIDE_CORE) * F.col("_all"))
    return placed.where(inner & (F.col("_all") >= SMALL_GROUP)).drop("_until", "_all", "bin")


def _moving(groups: DataFrame, keys: list[str], sigma: float) -> DataFrame:
    """Limits of every group with a value beyond them; the other groups are settled."""
    spread = groups.where((F.col("sd") > 0) & (F.col("sd") < float("inf")))
    limits = spread.select(*keys, (F.col("mean") - sigma * F.col("sd")).alias("low"), (F.col("mean") + sigma * F.col("sd")).alias("high"), "min", "max")
    return limits.where("min < low or max > high").select(*keys, "low", "high")


def clipped_endpoint_stats(study: Study, out_dir: str) -> DataFrame:
    """Endpoint statistics per measure and visit after removing all values beyond the limits, round by round.

    Writes the removed values with their round as a table under ``out_dir``, which must be new.
    """
    study.require_gate_flag()
    v, sigma = study.require_visit(), study.config.sigma
    spark, keys = study.source.sparkSession, ["measure_column", v]
    carried = tuple(c for c in ("siteid",) if c in study.columns)
    values = filter_qc_pass(to_long(study, keep=carried)).where(F.col("value").isNotNull()).drop("qc", "gate")

    write_report(values.groupBy(*keys, _bin().alias("bin")).agg(*moments(F.col("value"))), out_dir, "bins")
    write_report(_core_bins(read_report(spark, out_dir, "bins"), keys), out_dir, "cores")
    core = read_report(spark, out_dir, "cores")
    write_report(core.groupBy(*keys).agg(F.min("min").alias("least"), F.max("max").alias("most")), out_dir, "middle")
    middle = read_report(spark, out_dir, "middle")
    in_core = F.col("value").between(F.col("least"), F.col("most"))
    placed = values.join(limits_for_join(study, middle), keys, "left")
    write_report(placed.where(~F.coalesce(in_core, F.lit(False))).select(*values.columns), out_dir, "outer/round=0")

    def outer() -> DataFrame:
        return read_report(spark, out_dir, "outer").drop("round")

    def statistics(rest: DataFrame) -> DataFrame:
        return joined_stats(core.unionByName(rest.groupBy(*keys).agg(*moments(F.col("value")))), keys)

    inside, number, groups = outer(), 0, None
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    while groups is None or groups:
        number += 1
        groups = write_report(_moving(statistics(inside), keys, sigma), out_dir, f"limits/round={number}")
        if groups:
            newest = read_report(spark, out_dir, f"limits/round={number}")
            cut = middle.join(newest, keys).where("least < low or most > high").select(*keys, "least", "most")
            if not cut.isEmpty():
                write_report(cut, out_dir, f"cut/round={number}")
                opened = read_report(spark, out_dir, f"cut/round={number}")
                more = values.join(limits_for_join(study, opened), keys).where(in_core)
                write_report(more.select(*values.columns), out_dir, f"outer/round={number}")
                core, middle = core.join(opened, keys, "left_anti"), middle.join(opened, keys, "left_anti")
            # Limits shrink, so each group's last ones alone tell what is left of it.
            last = read_report(spark, out_dir, "limits").groupBy(*keys).agg(F.max_by(F.struct("low", "high"), "round").alias("l")).select(*keys, "l.*")
            inside = outer().join(limits_for_join(study, last), keys, "left").where(~F.coalesce(outside, F.lit(False))).select(*values.columns)
    limits = read_report(spark, out_dir, "limits").groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("round", "low", "high"))).alias("limits"))
    # Each group's limits shrink, so the first ones that leave a value out name its round.
    beyond = lambda x: (F.col("value") < x["low"]) | (F.col("value") > x["high"])
    left_out = F.try_element_at(F.filter("limits", beyond), F.lit(1))["round"]
    judged = outer().join(limits_for_join(study, limits), keys).withColumn("round", left_out)
    write_report(judged.where("round is not null").select(*values.columns, "round"), out_dir, REMOVED)
    removed = read_report(spark, out_dir, REMOVED).groupBy(*keys).agg(F.count(F.lit(1)).alias("removed"))
    found = statistics(inside).join(removed, keys, "left").join(limits.select(*keys, F.size("limits").alias("rounds")), keys, "left")
    return found.select(
        *keys, "n", "mean", "sd", "min", "max", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"), F.coalesce("rounds", F.lit(0)).alias("rounds")
    )


def unit_slips(study: Study, out_dir: str, factor: float = 1000.0) -> DataFrame:
    """Removed values that fit their group once divided, or else multiplied, by ``factor``.

    Only groups whose remaining values are all above 0 take part, as volumes are. Copies of a record
    count once.
    """
    v, subject, order = study.require_visit(), study.require_subject(), study.order
    groups = clipped_endpoint_stats(study, out_dir).where("min > 0").select("measure_column", v, "min", "max")
    removed = read_report(study.source.sparkSession, out_dir, REMOVED).join(groups, ["measure_column", v])
    smaller, larger = F.col("value") / factor, F.col("value") * factor
    fits = lambda x: F.when(x.between(F.col("min"), F.col("max")), x)
    found = removed.withColumn("corrected", F.coalesce(fits(smaller), fits(larger))).where("corrected is not null")
    return found.select(order, "measure_column", v, "siteid", qcol(subject), "value", "corrected").dropDuplicates([order, "measure_column"])
