"""Endpoint statistics and three-SD outliers over QC-passing values.

Group statistics are one partial/final hash aggregate keyed by (measure, visit).
Outliers need each group's mean and SD before a value can be judged, so the
limits (one row per group, a number known on the driver before the join) are
broadcast into a second pass over the long rows. No group is ever gathered into
one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qcgate.functions.sql_text import norm_flag, norm_visit
from qcgate.functions.text import NUMBER_PATTERN, add_mean_parts, mean_of, mean_parts, round_half_even, stable_mean
from qcgate.operators.reshape import filter_qc_pass, to_long
from qcgate.study import Study

INF = float("inf")

# DuckDB statements of endpoint_stats and outlier_summary over a view named mri_results. The bindings
# of this export (measure -> governing flag) and its label columns are listed by
# hand, so it checks cleaning, gating, grouping and labels independently.
RESULTS_BINDINGS = [
    ("wllwbv", "wlwbvqc"), ("hllhv", "hlhqcc"), ("vllvl", "vllvqc"), ("vllvr", "vllvqc"), ("hlrhv", "hlhqcc"),
    ("mtllv", "mtllqc"), ("ptiv", "ptivqc"), ("wllwbvn", "wlwbvqc"), ("imvolgm", "imvolqc"), ("imvolwm", "imvolqc"),
    ("imvolcsf", "imvolqc"), ("vllvthl", "vllvqc"), ("vllvthr", "vllvqc"), ("vllvtot", "vllvqc"),
    ("hllhhead", "hlhqcc"), ("hllhbody", "hlhqcc"), ("hllhtail", "hlhqcc"), ("hlrhhead", "hlhqcc"),
    ("hlrhbody", "hlhqcc"), ("hlrhtail", "hlhqcc"), ("mtllerc", "mtllqc"), ("mtllphg", "mtllqc"),
    ("mtllamy", "mtllqc"), ("ptivadj", "ptivqc"),
]
RESULTS_TEXT_MEASURES = ("wllwbv", "hllhv")
RESULTS_LABEL_CODES = [
    "wllwbv", "vllvl", "vllvr", "hllhv", "hlrhv", "mtllv", "ptiv", "snridx", "wllwbvn", "imvolgm", "imvolwm",
    "imvolcsf", "vllvthl", "vllvthr", "vllvtot", "hllhhead", "hllhbody", "hlrhhead", "mtllerc", "mtllphg",
    "mtllamy", "mtlrv", "ptivadj", "ctlmean", "ctrmean", "wmhv", "cblv", "bsv", "thllv", "caudlv", "putlv",
]


def _results_sql_base() -> str:
    def value(code):
        col = f"mrorres_{code}"
        if code in RESULTS_TEXT_MEASURES:
            cleaned = norm_flag(col)
            return f"CASE WHEN regexp_matches({cleaned}, '{NUMBER_PATTERN}') THEN TRY_CAST({cleaned} AS DOUBLE) END"
        return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"

    flags = sorted({f for _, f in RESULTS_BINDINGS})
    cols = ", ".join(
        [f"{norm_flag('mrorres_' + f)} AS q_{f}" for f in flags] + [f"{value(c)} AS m_{c}" for c, _ in RESULTS_BINDINGS]
    )
    long = "\n  UNION ALL ".join(
        f"SELECT visit, g, 'mrorres_{c}' AS measure_column, m_{c} AS value, q_{f} AS qc FROM n" for c, f in RESULTS_BINDINGS
    )
    labels = ", ".join(f"{norm_flag('mritest_' + c)} AS {c.upper()}" for c in RESULTS_LABEL_CODES)
    return f"""
WITH n AS (SELECT recordid, {norm_visit('visit')} AS visit, {norm_flag('mrorres_imvolqc')} AS g, {cols} FROM mri_results),
long AS ({long}),
gated AS (SELECT * FROM long WHERE qc = 'pass' AND g = 'pass'),
st AS (SELECT measure_column, visit, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS mn,
              max(value) AS mx, count(value) AS n FROM gated GROUP BY ALL),
present AS (SELECT visit, min(recordid) AS first FROM n GROUP BY 1),
vo AS (SELECT visit, row_number() OVER (ORDER BY CASE visit WHEN 'Screening' THEN 0 WHEN 'Week52' THEN 1
         WHEN 'Week80' THEN 2 WHEN 'SFU1' THEN 3 ELSE 4 END, first) AS visit_rank FROM present),
lab_cells AS (UNPIVOT (SELECT {labels} FROM mri_results) ON COLUMNS(*) INTO NAME code VALUE label),
lab_counts AS (SELECT code, label, count(*) AS c FROM lab_cells WHERE label <> '' GROUP BY ALL),
lab AS (SELECT code, label FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY c DESC, label) AS r
        FROM lab_counts) WHERE r = 1),
meas AS (SELECT * FROM (VALUES {', '.join(f"('mrorres_{c}', '{c.upper()}')" for c, _ in RESULTS_BINDINGS)}) t(measure_column, code))
"""


def _r3(x: str) -> str:
    return f"round_even({x} * 1000, 0) / 1000"


ENDPOINT_STATS_SQL = _results_sql_base() + """
SELECT meas.measure_column, vo.visit, CAST(vo.visit_rank AS INTEGER) AS visit_rank,
       coalesce(lab.label, meas.measure_column) AS label, st.mean, st.sd, st.mn AS min, st.mx AS max,
       CAST(coalesce(st.n, 0) AS BIGINT) AS n
FROM meas CROSS JOIN vo LEFT JOIN lab USING (code) LEFT JOIN st USING (measure_column, visit)
"""

OUTLIER_SUMMARY_SQL = _results_sql_base() + f"""
, lim AS (SELECT *, CASE WHEN sd > 0 AND isfinite(sd) THEN mean - 3 * sd END AS lo,
                    CASE WHEN sd > 0 AND isfinite(sd) THEN mean + 3 * sd END AS hi FROM st),
cnt AS (SELECT g.measure_column, g.visit, count_if(g.value < l.lo OR g.value > l.hi) AS oc
        FROM gated g JOIN lim l USING (measure_column, visit) GROUP BY ALL)
SELECT lim.visit, lim.measure_column, coalesce(lab.label, lim.measure_column) AS Measure,
       {_r3('mean')} AS Mean, {_r3('sd')} AS SD, {_r3('lo')} AS Lower_Limit, {_r3('hi')} AS Upper_Limit,
       CAST(lim.n AS BIGINT) AS N, CAST(coalesce(cnt.oc, 0) AS BIGINT) AS Outlier_Count
FROM lim JOIN meas USING (measure_column) LEFT JOIN lab USING (code) LEFT JOIN cnt USING (measure_column, visit)
"""


def lookup_map(pairs, value_type: str = "string") -> Column:
    """Small driver-side lookup (per measure or per visit) as a map literal."""
    flat = [x for k, v in pairs for x in (F.lit(k), F.lit(v))]
    return F.create_map(*flat) if flat else F.lit(None).cast(f"map<string,{value_type}>")


def _labels(study: Study) -> Column:
    return lookup_map([(b["column_name"], study.label_of(b["column_name"])) for b in study.bound])


def gated_long(study: Study) -> DataFrame:
    """Long rows whose own flag and the gate both pass (null values kept)."""
    study.require_gate_flag()
    return filter_qc_pass(to_long(study))


def group_stats(long_pass: DataFrame, visit: str, keys: list[str] = ()) -> DataFrame:
    """Mean, sample SD, min, max and non-null N per (keys, measure, visit); rows = group size."""
    return long_pass.groupBy(*keys, "measure_column", visit).agg(
        stable_mean(F.col("value")).alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.count("value").alias("n"),
    )


def moments(value: Column) -> list[Column]:
    """Aggregates of some values of a group, from which ``joined_stats`` finds the statistics of all."""
    parts = [c.alias(name) for name, c in mean_parts(value).items()]
    return [*parts, (F.var_pop(value) * F.count(value)).alias("squares"), F.min(value).alias("min"), F.max(value).alias("max")]


def joined_stats(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, sample SD, N, min and max per group from the ``moments`` of its parts."""
    of_group = Window.partitionBy(*keys)
    centre = F.sum("total").over(of_group) / F.nullif(F.sum("n").over(of_group), F.lit(0))
    shift = F.when(F.col("n") > 0, F.col("total") / F.col("n") - F.col("_centre"))
    added = moments.withColumn("_centre", centre).groupBy(*keys).agg(
        *[c.alias(name) for name, c in add_mean_parts().items()],
        F.sum(F.col("squares") + F.col("n") * shift * shift).alias("squares"),
        F.min("min").alias("min"), F.max("max").alias("max"),
    )
    # Equal values have no spread, whatever their parts' means are rounded to.
    equal = (F.col("min") == F.col("max")) & (F.abs("min") < INF)
    sd = F.when(F.col("n") > 1, F.when(equal, 0.0).otherwise(F.sqrt(F.col("squares") / (F.col("n") - 1))))
    mean = mean_of({name: F.col(name) for name in add_mean_parts()})
    return added.select(*keys, mean.alias("mean"), sd.alias("sd"), "n", "min", "max")


def endpoint_grid(study: Study) -> DataFrame:
    """Every bound measure at every visit of the visit order, with ranks and labels."""
    v = study.visit_name
    return study.source.sparkSession.createDataFrame(
        [
            (b["column_name"], b["position"], visit, rank, study.label_of(b["column_name"]))
            for b in study.bound
            for rank, visit in enumerate(study.visit_order, start=1)
        ],
        f"measure_column string, position int, `{v}` string, visit_rank int, label string",
    )


def complete_grid(grid: DataFrame, group: DataFrame, visit: str) -> DataFrame:
    """Group statistics on the full grid: empty groups get N = 0 and null statistics."""
    out = grid.join(group, ["measure_column", visit], "left")
    return out.select(
        "measure_column", visit, "visit_rank", "label", "mean", "sd", "min", "max",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def endpoint_stats(study: Study, groups: DataFrame | None = None) -> DataFrame:
    """Per bound measure and every visit of the visit order (complete grid), unrounded.

    Here and below, ``groups`` are the ``group_stats`` of the gated values, where they are known already.
    """
    v = study.visit_name
    groups = group_stats(gated_long(study), v) if groups is None else groups
    return complete_grid(endpoint_grid(study), groups, v)


def endpoint_report(study: Study, groups: DataFrame | None = None) -> DataFrame:
    """Labelled endpoint statistics rounded to three decimals (half to even)."""
    v = study.visit_name
    return endpoint_stats(study, groups).select(
        "measure_column",
        F.col("label").alias("Measure"),
        v,
        "visit_rank",
        round_half_even(F.col("mean"), 3).alias("Mean"),
        round_half_even(F.col("sd"), 3).alias("SD"),
        round_half_even(F.col("min"), 3).alias("Min"),
        round_half_even(F.col("max"), 3).alias("Max"),
        F.col("n").alias("N"),
    )


def endpoint_wide(study: Study, report: DataFrame | None = None) -> DataFrame:
    """Wide endpoint report: Measure, then '<v> Mean', '<v> SD', '<v> Min', '<v> Max', '<v> N'."""
    v = study.visit_name
    report = endpoint_report(study) if report is None else report
    visits = study.visit_order
    positions = lookup_map([(b["column_name"], b["position"]) for b in study.bound], "int")
    wide = (
        report.groupBy("measure_column", "Measure")
        .pivot(v, visits)
        .agg(*[F.first(s).alias(s) for s in ("Mean", "SD", "Min", "Max", "N")])
    )
    out = [F.col("Measure")]
    for visit in visits:
        for s in ("Mean", "SD", "Min", "Max", "N"):
            out.append(F.col(f"`{visit}_{s}`").alias(f"{visit} {s}"))
    return wide.orderBy(positions[F.col("measure_column")]).select(*out)


def sigma_limits(
    study: Study, k: float | None = None, long_pass: DataFrame | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """Mean -/+ k sample SDs per group with a gated row; null limits when SD is 0 or undefined."""
    k = study.config.sigma if k is None else k
    v = study.visit_name
    if groups is None:
        groups = group_stats(gated_long(study) if long_pass is None else long_pass, v)
    ok = F.col("sd").isNotNull() & (F.col("sd") > 0) & (F.col("sd") < F.lit(INF))
    return groups.select(
        "measure_column", v, "mean", "sd", "n",
        F.when(ok, F.col("mean") - F.lit(k) * F.col("sd")).alias("lower"),
        F.when(ok, F.col("mean") + F.lit(k) * F.col("sd")).alias("upper"),
    )


def limits_for_join(study: Study, limits: DataFrame) -> DataFrame:
    """Broadcast the limits when the number of groups is small enough to be sure of."""
    groups = len(study.bound) * max(1, len(study.visit_order))
    return F.broadcast(limits) if groups <= study.config.broadcast_groups else limits


def outside_limits(value: Column) -> Column:
    """Strictly below the lower or strictly above the upper limit (false when limits are null)."""
    return (value < F.col("lower")) | (value > F.col("upper"))


def outlier_summary(
    study: Study, k: float | None = None, groups: DataFrame | None = None, details: DataFrame | None = None
) -> DataFrame:
    """Per gated group: rounded mean, SD and limits, N, and values strictly outside the limits.

    With ``groups`` and the ``outlier_details`` of the same limits, the values aren't read again.
    """
    if groups is None or details is None:
        return outlier_summary_of(study, gated_long(study), k)
    counts = details.groupBy("measure_column", study.visit_name).agg(F.count(F.lit(1)).alias("Outlier_Count"))
    return summary_of(study, sigma_limits(study, k, groups=groups), counts)


def outlier_summary_of(study: Study, long_pass: DataFrame, k: float | None = None) -> DataFrame:
    """Outlier summary of given gated rows (measure_column, visit, value)."""
    v = study.visit_name
    limits = sigma_limits(study, k, long_pass)
    counts = (
        long_pass.join(limits_for_join(study, limits).select("measure_column", v, "lower", "upper"),
                       ["measure_column", v])
        .groupBy("measure_column", v)
        .agg(F.count_if(outside_limits(F.col("value"))).alias("Outlier_Count"))
    )
    return summary_of(study, limits, counts)


def summary_of(study: Study, limits: DataFrame, counts: DataFrame) -> DataFrame:
    """Outlier summary from the ``sigma_limits`` and the number of outliers per group (``Outlier_Count``)."""
    v = study.visit_name
    out = limits.join(counts, ["measure_column", v], "left")
    return out.select(
        v,
        "measure_column",
        _labels(study)[F.col("measure_column")].alias("Measure"),
        round_half_even(F.col("mean"), 3).alias("Mean"),
        round_half_even(F.col("sd"), 3).alias("SD"),
        round_half_even(F.col("lower"), 3).alias("Lower_Limit"),
        round_half_even(F.col("upper"), 3).alias("Upper_Limit"),
        F.col("n").cast("bigint").alias("N"),
        F.coalesce(F.col("Outlier_Count"), F.lit(0)).cast("bigint").alias("Outlier_Count"),
    )


def outlier_details(study: Study, k: float | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Subject-level rows for every gated value strictly outside its group's limits."""
    v = study.visit_name
    subj = study.require_subject()
    long_pass = gated_long(study)
    limits = sigma_limits(study, k, long_pass, groups).where(F.col("lower").isNotNull())
    hits = long_pass.join(limits_for_join(study, limits), ["measure_column", v]).where(
        outside_limits(F.col("value"))
    )
    return hits.select(
        v,
        "measure_column",
        _labels(study)[F.col("measure_column")].alias("Measure"),
        F.col(f"`{subj}`").alias(subj),
        study.order,
        round_half_even(F.col("value"), 3).alias("Value"),
        round_half_even(F.col("mean"), 3).alias("Mean"),
        round_half_even(F.col("sd"), 3).alias("SD"),
        round_half_even(F.col("lower"), 3).alias("Lower_Limit"),
        round_half_even(F.col("upper"), 3).alias("Upper_Limit"),
    )
