"""Pass rates of QC flags per visit.

All flags are counted in one aggregate grouped by visit (two conditional counts
per flag, combined map-side), so the cost is one scan whatever the number of
flags. The small result is then stacked to one row per flag and visit and
completed with zero rows for visits without data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcgate.functions.sql_text import norm_flag, norm_visit, pct
from qcgate.functions.text import round_half_even
from qcgate.study import Study, qcol

# DuckDB statements (over a view named mri_results) of the pass rates
# of its flags - consent and the six QC columns, listed by hand - at the three
# reported visits.
_FLAGS = ["consent", "mrorres_imvolqc", "mrorres_wlwbvqc", "mrorres_vllvqc", "mrorres_hlhqcc", "mrorres_mtllqc", "mrorres_ptivqc"]


def _rates_sql(gated: bool) -> str:
    norm = ", ".join(f"{norm_flag(f)} AS {f}" for f in _FLAGS)
    scope = "(qc_column = 'mrorres_imvolqc' OR g = 'pass')" if gated else "TRUE"
    return f"""
WITH n AS (
  SELECT * FROM (SELECT {norm_visit('visit')} AS v, {norm_flag('mrorres_imvolqc')} AS g, {norm} FROM mri_results)
  WHERE v IN ('Screening', 'Week52', 'Week80')),
u AS (UNPIVOT n ON {', '.join(_FLAGS)} INTO NAME qc_column VALUE val),
c AS (SELECT qc_column, v AS visit, count_if(val = 'pass' AND {scope}) AS passes,
             count_if(val IN ('pass', 'fail') AND {scope}) AS total FROM u GROUP BY ALL),
grid AS (SELECT * FROM (VALUES {', '.join(f"('{f}')" for f in _FLAGS)}) f(qc_column),
                       (VALUES ('Screening'), ('Week52'), ('Week80')) w(visit))
SELECT grid.qc_column, grid.visit, CAST(coalesce(passes, 0) AS BIGINT) AS passes,
       CAST(coalesce(total, 0) AS BIGINT) AS total, {pct('coalesce(passes, 0)', 'coalesce(total, 0)')} AS pct
FROM grid LEFT JOIN c USING (qc_column, visit)
"""


PASS_RATES_SQL = _rates_sql(gated=False)
GATED_PASS_RATES_SQL = _rates_sql(gated=True)


def rate_rows(study: Study, gated: bool) -> list[str]:
    """Flags to rate: all flags, or with the gate the gate first and then the others."""
    if not gated:
        return list(study.flags)
    gate = study.gate_name
    if gate is None:
        from qcgate.study import ValidationError

        raise ValidationError(f"table has no QC gate column '{study.config.gate}'")
    return [gate] + [f for f in study.flags if f != gate]


def wide_counts(study: Study, rows: list[str], visits: list[str] | None, gated: bool) -> DataFrame:
    """One aggregate keyed by visit: passes p<i> and totals t<i> of every rated flag."""
    v = study.require_visit()
    nf = study.normalized
    if visits is not None:
        nf = nf.where(qcol(v).isin(*visits))
    gate_pass = qcol(study.gate_name) == "pass" if gated else F.lit(True)
    aggs = []
    for i, f in enumerate(rows):
        c = qcol(f)
        scope = F.lit(True) if (not gated or f == study.gate_name) else gate_pass
        aggs.append(F.count_if(scope & (c == "pass")).alias(f"p{i}"))
        aggs.append(F.count_if(scope & c.isin("pass", "fail")).alias(f"t{i}"))
    return nf.groupBy(qcol(v).alias("visit")).agg(*aggs)


def stack_counts(wide: DataFrame, rows: list[str], key: str = "visit") -> DataFrame:
    """The counts of each visit, or of another ``key``, as (visit, qc_column, row_rank, passes, total) rows."""
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("qc_column"),
                    F.lit(i).alias("row_rank"),
                    F.col(f"p{i}").alias("passes"),
                    F.col(f"t{i}").alias("total"),
                )
                for i, f in enumerate(rows)
            ]
        )
    )
    return wide.select(qcol(key), stacked)


def _counts(study: Study, rows: list[str], visits: list[str] | None, gated: bool) -> DataFrame:
    """Stacked (visit, qc_column, row_rank, passes, total) over the normalised table."""
    return stack_counts(wide_counts(study, rows, visits, gated), rows)


def complete_rates(study: Study, counts: DataFrame, rows: list[str], visits: list[str]) -> DataFrame:
    """Counts on the full flag x visit grid with zeros where nothing counted, plus the percentage."""
    spark = study.source.sparkSession
    grid = spark.createDataFrame(
        [(f, i, v, r) for i, f in enumerate(rows) for r, v in enumerate(visits, start=1)],
        "qc_column string, row_rank int, visit string, visit_rank int",
    )
    joined = grid.join(counts.drop("row_rank"), ["qc_column", "visit"], "left")
    passes = F.coalesce(F.col("passes"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    pct = F.when(total > 0, round_half_even(passes * F.lit(100.0) / total, 1)).otherwise(F.lit(0.0))
    return joined.select(
        "qc_column", "row_rank", "visit", "visit_rank",
        passes.alias("passes"), total.alias("total"), pct.alias("pct"),
    )


def finish_rates(study: Study, df: DataFrame, with_rank: bool) -> DataFrame:
    """Output columns of the rate queries, the visit named as in the table."""
    v = study.visit_name
    cols = ["qc_column", F.col("visit").alias(v)]
    if with_rank:
        cols.append("visit_rank")
    return df.select(*cols, "passes", "total", "pct")


def pass_rates(study: Study, visits: list[str] | None = None) -> DataFrame:
    """Per flag and visit: passes, pass-or-fail total and percent passing, ungated.

    Every flag counts, whatever its prefix; nulls are outside the total; a
    visit with no counted row gives 0/0 and 0.0.
    """
    visits = list(visits or study.config.rate_visits)
    rows = rate_rows(study, gated=False)
    counts = _counts(study, rows, visits, gated=False)
    return finish_rates(study, complete_rates(study, counts, rows, visits), with_rank=False)


def gated_rate_table(study: Study, visits: list[str] | None = None) -> DataFrame:
    """Gated rates with their report ranks (row_rank, visit_rank) kept."""
    visits = list(visits or study.config.rate_visits)
    rows = rate_rows(study, gated=True)
    counts = _counts(study, rows, visits, gated=True)
    return complete_rates(study, counts, rows, visits)


def gated_pass_rates(study: Study, visits: list[str] | None = None) -> DataFrame:
    """Pass rates with the gate rated over all rows and other flags over gate-passing rows."""
    return finish_rates(study, gated_rate_table(study, visits), with_rank=False)


def pass_rates_all_visits(study: Study) -> DataFrame:
    """Gated pass rates for every visit present, ranked as in the visit order."""
    visits = study.visit_order
    rows = rate_rows(study, gated=True)
    counts = _counts(study, rows, None, gated=True)
    return finish_rates(study, complete_rates(study, counts, rows, visits), with_rank=True)


def pass_rate_report(study: Study, visits: list[str] | None = None) -> DataFrame:
    """Wide labelled report: 'QC Column', then '<v> %' and '<v> (pass/total)' per visit.

    Rows run gate first, then the other flags in column order.
    """
    visits = list(visits or study.config.rate_visits)
    rates = gated_rate_table(study, visits)
    cfg = study.config
    names = F.create_map(*[x for f in rate_rows(study, True) for x in (F.lit(f), F.lit(cfg.flag_label(f)))])
    ratio = F.format_string("%d/%d", F.col("passes"), F.col("total"))
    wide = (
        rates.groupBy("qc_column", "row_rank")
        .pivot("visit", visits)
        .agg(F.first("pct").alias("pct"), F.first(ratio).alias("ratio"))
    )
    out = [names[F.col("qc_column")].alias("QC Column")]
    for v in visits:
        out.append(F.col(f"`{v}_pct`").alias(f"{v} %"))
        out.append(F.col(f"`{v}_ratio`").alias(f"{v} (pass/total)"))
    return wide.orderBy("row_rank").select(*out)
