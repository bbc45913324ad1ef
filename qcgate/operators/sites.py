"""Sites whose scans pass a quality check less often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcgate.operators.rates import rate_rows, stack_counts
from qcgate.study import Study, qcol


def site_quality(study: Study, site: str = "siteid") -> DataFrame:
    """Pass rate of every site and flag, against the rate over all sites and its lower control limit.

    The limit lies ``config.sigma`` standard errors below the overall rate, so it is wider for small
    sites. The gate is rated over all rows, every other flag over rows that pass the gate. Rows come
    down to one per site before anything is shuffled, and overall totals are added up from these.
    """
    gate = study.require_gate_flag()
    flags = rate_rows(study, gated=True)
    cells = study.two_step(flags, (site,)).select(F.col("_raw0"), *[study.recoded_expr(f).alias(f) for f in flags])
    counts = []
    for i, f in enumerate(flags):
        scope = F.lit(True) if f == gate else qcol(gate) == "pass"
        counts += [F.count_if(scope & (qcol(f) == "pass")).alias(f"p{i}"), F.count_if(scope & qcol(f).isin("pass", "fail")).alias(f"t{i}")]
    sites = stack_counts(cells.groupBy(F.col("_raw0").alias(site)).agg(*counts), flags, site).where("total > 0")
    overall = sites.groupBy("qc_column").agg((F.sum("passes") / F.sum("total")).alias("overall_rate"))
    # One row per flag, a number of columns.
    rated = sites.join(F.broadcast(overall), "qc_column").withColumn("rate", F.col("passes") / F.col("total"))
    p = F.col("overall_rate")
    rated = rated.withColumn("lower_limit", p - F.lit(study.config.sigma) * F.sqrt(p * (1 - p) / F.col("total")))
    return rated.select(
        qcol(site), "qc_column", "passes", "total", "rate", "overall_rate", "lower_limit", (F.col("rate") < F.col("lower_limit")).alias("low")
    )
