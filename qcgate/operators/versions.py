"""Repeated reads of one subject visit: which record counts, and how well the reads agree.

A scan can be read again later. The new read comes as a record of its own, with its own load time,
and copies of a record that was sent twice share its record number. A *subject visit* is a
normalised subject at a normalised visit; rows that lack either belong to none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qcgate.functions.text import normalize_flag, normalize_visit, stable_mean
from qcgate.operators.reshape import filter_qc_pass, to_long
from qcgate.study import Study, qcol

LOADED = "loaded_at"
KEY = ("_subject", "_visit")
# Half the width of the limits of agreement, in standard deviations of the differences.
AGREEMENT = 1.96


def _keyed(study: Study) -> DataFrame:
    """Named columns of the rows that belong to a subject visit, with its key."""
    cfg = study.config
    visit = normalize_visit(qcol(study.require_visit()), cfg)
    subject = normalize_flag(qcol(study.require_subject()), cfg)
    rows = study.named.select("*", subject.alias(KEY[0]), visit.alias(KEY[1]))
    missing = normalize_visit(F.lit(None).cast("string"), cfg)
    return rows.where(F.col(KEY[0]).isNotNull() & (F.col(KEY[1]) != "") & (F.col(KEY[1]) != missing))


def current_results(study: Study, visits: list[str] | None = None) -> Study:
    """The study with one record per subject visit: the one loaded last, ties going to the larger record number.

    Roles and bindings stay those of the whole table. ``visits`` keeps only some normalised visits.
    """
    rows = _keyed(study)
    if visits is not None:
        rows = rows.where(F.col(KEY[1]).isin(*visits))
    # Spark keeps the first row of each key before it shuffles, so copies and earlier reads mostly stay where they are.
    latest = Window.partitionBy(*KEY).orderBy(F.col(LOADED).desc(), qcol(study.order).desc())
    rows = rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    return study.on(rows.drop("_place", *KEY))


def reread_agreement(study: Study) -> DataFrame:
    """Difference between the last and the first read of the same subject visit, per measure and visit.

    Only values that pass their own flag and the gate count. The limits of agreement enclose 95 % of
    normally distributed differences; they and the SD are null when there is one pair.
    """
    study.require_gate_flag()
    v, subject, order = study.require_visit(), study.require_subject(), study.order
    rows = _keyed(study)
    # Few visits are read again. They are found by record numbers alone, and only their rows are stacked.
    again = rows.groupBy(*KEY).agg(F.min(qcol(order)).alias("_low"), F.max(qcol(order)).alias("_high")).where("_low < _high")
    reread = study.on(rows.join(again.select(*KEY), list(KEY), "left_semi").drop(*KEY))
    values = filter_qc_pass(to_long(reread, keep=(LOADED,))).where(F.col("value").isNotNull())
    read = F.struct(F.col(LOADED), qcol(order).alias("record"), F.col("value"))
    pairs = values.groupBy("measure_column", qcol(v).alias(v), qcol(subject)).agg(F.min(read).alias("first"), F.max(read).alias("last"))
    pairs = pairs.where("first.record != last.record").withColumn("difference", F.col("last.value") - F.col("first.value"))
    found = pairs.groupBy("measure_column", v).agg(
        F.count(F.lit(1)).alias("pairs"), stable_mean(F.col("difference")).alias("mean_difference"), F.stddev_samp("difference").alias("sd_difference")
    )
    half = F.lit(AGREEMENT) * F.col("sd_difference")
    return found.select("*", (F.col("mean_difference") - half).alias("lower"), (F.col("mean_difference") + half).alias("upper"))


def paired_visit_change(study: Study, before: str = "Week52", after: str = "Week80") -> DataFrame:
    """Change of each bound measure between two visits, over subjects with a passing value at both.

    Each subject counts with its current record. Measures without a pair have n = 0 and null means.
    """
    study.require_gate_flag()
    v, subject = study.require_visit(), study.require_subject()
    values = filter_qc_pass(to_long(current_results(study, [before, after]))).where(F.col("value").isNotNull())

    def at(visit: str) -> Column:
        return F.max(F.when(qcol(v) == visit, F.col("value")))

    pairs = values.groupBy("measure_column", qcol(subject)).agg(at(before).alias("was"), at(after).alias("became"))
    pairs = pairs.where("was is not null and became is not null")
    found = pairs.groupBy("measure_column").agg(
        F.count(F.lit(1)).alias("n"), stable_mean(F.col("was")).alias("mean_from"), stable_mean(F.col("became")).alias("mean_to"),
        F.stddev_samp(F.col("became") - F.col("was")).alias("sd_change"), F.count_if(F.col("became") < F.col("was")).alias("decreased"),
    )
    measures = study.source.sparkSession.createDataFrame([(b["column_name"],) for b in study.bound], "measure_column string")
    return measures.join(found, "measure_column", "left").select(
        "measure_column", F.coalesce("n", F.lit(0)).alias("n"), "mean_from", "mean_to", (F.col("mean_to") - F.col("mean_from")).alias("mean_change"),
        "sd_change", F.coalesce("decreased", F.lit(0)).alias("decreased"),
    )


def month_end_stats(study: Study) -> DataFrame:
    """What the endpoint statistics said at the end of every month: cut, measure, visit, n, mean, sample SD.

    A cut sees the rows loaded before the next month begins, and each subject visit counts with the
    record that was current then. A group without a passing value at a cut has no row for it. Rows without
    a load time belong to no cut. Flags, measures and bindings are those of the whole table.

    A record is current for a span of months. Values are aggregated once per span, and only these few
    rows per group are repeated for the months of their span.
    """
    study.require_gate_flag()
    v = study.require_visit()
    after_last = study.source.agg(F.add_months(F.trunc(F.max(LOADED), "month"), 1)).first()[0]
    rows = _keyed(study).where(F.col(LOADED).isNotNull()).withColumn("_month", F.trunc(LOADED, "month"))
    latest = Window.partitionBy(*KEY, "_month").orderBy(F.col(LOADED).desc(), qcol(study.order).desc())
    reads = rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    until = F.coalesce(F.lead("_month").over(Window.partitionBy(*KEY).orderBy("_month")), F.lit(after_last))
    # The span takes the place of the load time, which it was found from.
    reads = reads.withColumn(LOADED, F.struct(F.col("_month").alias("since"), until.alias("until")))
    values = filter_qc_pass(to_long(study.on(reads.drop("_place", "_month", *KEY)), keep=(LOADED,))).where(F.col("value").isNotNull())
    spans = values.groupBy("measure_column", v, LOADED).agg(
        F.count(F.lit(1)).alias("n"), stable_mean(F.col("value")).alias("mean"), F.var_pop("value").alias("variance")
    )
    months = F.sequence(F.col(LOADED).since, F.add_months(F.col(LOADED).until, -1), F.expr("interval 1 month"))
    seen = spans.select("measure_column", v, "n", "mean", "variance", F.explode(months).alias("month"))
    # Squares are taken around the joint mean, so nothing cancels out.
    group = Window.partitionBy("measure_column", v, "month")
    seen = seen.withColumn("joint", F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group))
    squares = F.sum(F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("joint"), 2)))
    found = seen.groupBy("month", "measure_column", v).agg(F.sum("n").alias("n"), F.first("joint").alias("mean"), squares.alias("squares"))
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))
    return found.select(F.last_day("month").alias("cut"), "measure_column", v, "n", "mean", sd.alias("sd"))
