"""Long form of the measurements: one row per scan and bound measure.

Stacking uses ``UNPIVOT``, so the wide table is scanned once however many measures
there are, and the long rows feed the next aggregate without being materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qcgate.study import Study, qcol


def long_schema(study: Study) -> str:
    v = study.visit_name or study.config.visit
    s = study.subject_name or "subjid"
    return (
        f"`{study.order}` bigint, `{s}` string, `{v}` string, measure_column string, "
        "value double, qc string, gate string"
    )


def coerce_measures(study: Study) -> DataFrame:
    """Every measure column parsed as a double (unparsable cells null), keyed by the order column."""
    cols = [qcol(study.order)] + [study.value_expr(m).alias(m) for m in study.measures]
    return study.cleaned.select(*cols)


def to_long(study: Study, measures: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stack each bound measure beside its own normalised flag and the gate.

    Columns: order column, subject, visit, measure_column (raw header), value,
    qc, gate. Null values are kept and nothing is filtered. Columns named in
    ``keep`` follow with their raw values.
    """
    bound = [b for b in study.bound if measures is None or b["column_name"] in measures]
    v = study.require_visit()
    subj = study.subject_name
    if not bound:
        kept = "".join(f", `{c}` {study.source.schema[c].dataType.simpleString()}" for c in keep)
        return study.source.sparkSession.createDataFrame([], long_schema(study) + kept)
    gate = study.gate_name
    flags = sorted({b["qc_column"] for b in bound}, key=study.columns.index)
    flag_slot = {f: f"_q{i}" for i, f in enumerate(flags)}
    # Clean each needed cell once, recode and parse in the next projection; the
    # generator then only references columns.
    names = list(dict.fromkeys(n for n in [subj, v, gate, *flags, *[b["column_name"] for b in bound]] if n))
    lowered = study.two_step(names, keep)
    base = lowered.select(
        qcol(study.order).cast("bigint").alias("_o"),
        (study.recoded_expr(subj).cast("string") if subj else F.lit(None).cast("string")).alias("_s"),
        qcol(v).alias("_v"),
        (study.recoded_expr(gate) if gate else F.lit(None).cast("string")).alias("_g"),
        *[study.recoded_expr(f).cast("string").alias(flag_slot[f]) for f in flags],
        *[study.recoded_value_expr(b["column_name"]).alias(f"_m{j}") for j, b in enumerate(bound)],
        *[F.col(f"_raw{k}") for k in range(len(keep))],
    )
    quoted = [b["column_name"].replace("`", "``").replace("{", "{{").replace("}", "}}") for b in bound]
    pairs = ", ".join(f"(_m{j}, {flag_slot[b['qc_column']]}) AS `{name}`" for j, (b, name) in enumerate(zip(bound, quoted)))
    stacked = study.source.sparkSession.sql(
        f"SELECT * FROM {{base}} UNPIVOT INCLUDE NULLS ((value, qc) FOR measure_column IN ({pairs}))", base=base
    )
    return stacked.select(
        F.col("_o").alias(study.order),
        F.col("_s").alias(subj or "subjid"),
        F.col("_v").alias(v),
        "measure_column",
        "value",
        "qc",
        F.col("_g").alias("gate"),
        *[F.col(f"_raw{k}").alias(c) for k, c in enumerate(keep)],
    )


def filter_qc_pass(long: DataFrame, use_gate: bool = True) -> DataFrame:
    """Keep rows whose own flag passes and, with use_gate, whose gate passes too."""
    cond = F.col("qc") == "pass"
    if use_gate:
        cond = cond & (F.col("gate") == "pass")
    return long.where(cond)


def long_qc_pass(study: Study, long: DataFrame | None = None) -> DataFrame:
    """Values passing their own flag, gate ignored, non-null: the distribution input."""
    long = to_long(study) if long is None else long
    v = study.require_visit()
    return long.where((F.col("qc") == "pass") & F.col("value").isNotNull()).select(
        study.order, "measure_column", v, "value"
    )
