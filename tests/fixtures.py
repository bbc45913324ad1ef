"""Small made-up tables for the tests, typed the way a spreadsheet reader would type them."""

from pyspark.sql import DataFrame, SparkSession

F1_SCHEMA = (
    "_row_id long, SUBJID string, VISIT string, CONSENT string, `MRORRES IMVOLQC` string, "
    "`MRORRES WLWBVQC` string, `MRORRES HLHQCC` string, `MRORRES WLLWBV` double, "
    "`MRORRES HLLHV` string, `MRORRES ORPHAN` long, `MRITEST WLLWBV` string, EMPTY string, "
    "`Unnamed: 11` string"
)

# Made-up scans: dirty visit spellings, flag words in many forms, a text-typed
# measure, an unbound measure, an all-empty column and a filler column.
F1_ROWS = [
    (1, "S-01", " screening ", "Y", "Pass", "ok", "yes", 1000.0, "3.5", 7, "Whole Brain", None, "x"),
    (2, "S-02", "SCREENING", "Y", "PASSED", "1", "no", 1100.0, "3.1", 7, "Whole Brain", None, None),
    (3, "S-03", "Screening", "N", "y", "Failed", "true", 1200.0, "-", 0, "Brain Volume", None, None),
    (4, "S-04", "Screening", "Y", "fail", "pass", "pass", 1300.0, "3.9", 7, "Brain Volume", None, None),
    (5, "S-01", "week52", "Y", "ok", "pass", "--", -1.5, "2.5", 7, None, None, None),
    (6, "S-02", "Week52", "Y", None, "pass", "pass", -2.5, "2.0", 7, None, None, None),
    (7, "S-03", "Week  52", "Y", "pass", "pass", "pass", -3.5, "1", 7, None, None, None),
    (8, "S-01", "SFU1", "Y", "pass", "pass", "fail", -4.0, "2.2", 7, None, None, None),
    (9, "S-05", None, "Y", "pass", "pass", "pass", 900.0, "3.0", 7, None, None, None),
]


def f1(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(F1_ROWS, F1_SCHEMA)


def groups(spark: SparkSession, cases: dict[str, list[float]]) -> DataFrame:
    """A wide table with one visit per case, every flag passing, value in MRORRES X."""
    rows, i = [], 0
    for visit, values in cases.items():
        for v in values:
            i += 1
            rows.append((i, f"S-{i:03d}", visit, "Pass", "Pass", v))
    return spark.createDataFrame(
        rows, "_row_id long, SUBJID string, VISIT string, `MRORRES IMVOLQC` string, `MRORRES XQC` string, `MRORRES X` double"
    )
