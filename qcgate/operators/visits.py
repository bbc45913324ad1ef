"""Visit labels: normalisation per row, and the visit orders the analyses use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcgate.functions.sql_text import norm_visit
from qcgate.functions.text import normalize_visit as normalize_visit_expr
from qcgate.operators.ranking import global_row_number
from qcgate.study import Study, qcol

# DuckDB statements (over a view named mri_results).
NORMALIZE_VISIT_SQL = f"SELECT recordid, visit AS VISIT_RAW, {norm_visit('visit')} AS visit FROM mri_results"
_PRESENT_SQL = f"SELECT {norm_visit('visit')} AS visit, min(recordid) AS first FROM mri_results GROUP BY 1"
VISIT_ORDER_SQL = f"""
WITH v AS ({_PRESENT_SQL})
SELECT visit, CAST(row_number() OVER (ORDER BY CASE visit WHEN 'Screening' THEN 0 WHEN 'Week52' THEN 1
  WHEN 'Week80' THEN 2 WHEN 'SFU1' THEN 3 ELSE 4 END, first) AS INTEGER) AS visit_rank
FROM v
"""
DISTRIBUTION_VISITS_SQL = f"""
WITH v AS ({_PRESENT_SQL}),
pref AS (SELECT visit, CASE visit WHEN 'Screening' THEN 0 WHEN 'Week52' THEN 1 ELSE 2 END AS r
         FROM v WHERE visit IN ('Screening', 'Week52', 'Week80'))
SELECT visit, CAST(row_number() OVER (ORDER BY r) AS INTEGER) AS visit_rank FROM pref
UNION ALL
SELECT visit, CAST(row_number() OVER (ORDER BY first) AS INTEGER) FROM v WHERE NOT EXISTS (SELECT 1 FROM pref)
"""


def normalize_visit(study: Study) -> DataFrame:
    """Each row's order key, raw visit (VISIT_RAW) and normalised visit."""
    v = study._raw_visit_name()
    if v is None:
        from qcgate.study import ValidationError

        raise ValidationError(f"table has no visit column '{study.config.visit}'")
    return study.named.select(
        qcol(study.order),
        qcol(v).alias("VISIT_RAW"),
        normalize_visit_expr(qcol(v), study.config).alias(v),
    )


def _ranked(study: Study, visits: list[str]) -> DataFrame:
    v = study.visit_name
    return study.source.sparkSession.createDataFrame(
        [(x, i) for i, x in enumerate(visits, start=1)], f"`{v}` string, visit_rank int"
    )


def visit_order(study: Study) -> DataFrame:
    """Preferred visits present, then every other normalised visit in first-seen order.

    Ranks are worked out as a distributed sort; no visit reaches the driver.
    """
    v, preferred = study.require_visit(), study.config.preferred_visits
    place = F.coalesce(*[F.when(F.col("visit") == x, F.lit(i)) for i, x in enumerate(preferred)], F.lit(len(preferred)))
    seen = study.first_seen.select(F.col("visit").alias(v), place.alias("_place"), F.col("first").isNull().alias("_late"), F.col("first").alias("_first"))
    return global_row_number(seen, ["_place", "_late", "_first", v], "visit_rank").select(v, "visit_rank")


def distribution_visits(study: Study) -> DataFrame:
    """Default visits of the distribution analysis (all visits if none of them occurs)."""
    study.require_visit()
    return _ranked(study, study.distribution_visits)
