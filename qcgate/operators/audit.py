"""Where scans and values get lost between the export and the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qcgate.functions.text import normalize_flag, normalize_visit
from qcgate.operators.reshape import to_long
from qcgate.study import Study, qcol

OUTCOMES = ("gate_failed", "gate_missing", "flag_failed", "flag_missing", "value_missing", "used")


def usable_values(study: Study) -> DataFrame:
    """Scans per bound measure and visit by what became of them; the outcomes add up to the scans.

    The first reason that applies counts: the gate failed or is missing, the measure's own flag failed
    or is missing, the value is missing. All other scans are used by the endpoint statistics.
    """
    v = study.require_visit()
    outcome = (
        F.when(F.col("gate") == "fail", "gate_failed")
        .when(F.col("gate").isNull() | (F.col("gate") != "pass"), "gate_missing")
        .when(F.col("qc") == "fail", "flag_failed")
        .when(F.col("qc").isNull(), "flag_missing")
        .when(F.col("value").isNull(), "value_missing")
        .otherwise("used")
    )
    rows = to_long(study).select("measure_column", v, outcome.alias("outcome"))
    return rows.groupBy("measure_column", v).agg(
        F.count(F.lit(1)).alias("scans"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )


def lost_values(study: Study) -> DataFrame:
    """Cells of measure columns that are no numbers, so that every statistic passes over them, with the reason.

    'missing' for words such as '-' or 'NA', 'flag word' for cells that read as pass or fail (a
    measured '1' or '0' is lost in this way), 'text' for all others, '1,102.4' and '<LLOQ' among them.
    """
    texts = [m for m in study.measures if study.info[m].is_text]
    if not texts:
        return study.source.sparkSession.createDataFrame([], "measure_column string, cell string, reason string, n bigint")
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure_column"), F.when(study.value_expr(m).isNull(), qcol(m)).alias("cell")) for m in texts
    ])
    lost = study.cleaned.select(F.inline(cells)).where(F.col("cell").isNotNull())
    counts = lost.groupBy("measure_column", "cell").agg(F.count(F.lit(1)).alias("n"))
    word = normalize_flag(F.col("cell"), study.config)
    reason = F.when(word.isNull(), "missing").when(word.isin("pass", "fail"), "flag word").otherwise("text")
    return counts.select("measure_column", "cell", reason.alias("reason"), "n")


def split_visits(study: Study) -> DataFrame:
    """Visits that go by several names, such as 'Week52' and 'Week 52', with the name that most rows use.

    Names belong together when they have the same letters and digits, whatever their case.
    """
    v = study.require_visit()
    name = normalize_visit(qcol(v), study.config)
    names = study.named.groupBy(name.alias(v)).agg(F.count(F.lit(1)).alias("n"))
    letters = names.withColumn("_letters", F.lower(F.regexp_replace(v, r"[^\p{L}\p{N}]", ""))).where("_letters != ''")
    # One row per spelling: windows never see the table's rows.
    same = Window.partitionBy("_letters")
    main = F.first(v).over(same.orderBy(F.col("n").desc(), v))
    found = letters.withColumn("main_visit", main).withColumn("_names", F.count(F.lit(1)).over(same))
    return found.where("_names > 1").select(v, "main_visit", "n")
