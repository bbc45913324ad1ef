"""Loading results tables into a ``Study``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.config import DEFAULT, StudyConfig
from qcgate.sources.reports import new_run_dir
from qcgate.sources.uploads import MISSING_TOKENS, column_facts, header_names, inferred_type
from qcgate.study import Study

# Tables of a results folder, each one Parquet file or folder named <table>.parquet.
RESULTS = "mri_results"
LEGACY_RESULTS = "mri_results_v1"
UPLOADS = "upload_files"
ROW_ID = "_row_id"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, row_id: str | None = None) -> DataFrame:
    """One table of a results folder; Parquet scans prune columns and push filters down.

    ``row_id`` adds a column numbering rows in file order. The session setting
    ``spark.qcgate.minPartitions`` spreads tables stored in fewer splits over that
    many tasks, at the price of a shuffle; by default tables stay as they are.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    if row_id is not None:
        # File order is taken at the scan, before rows are spread.
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    wanted = int(spark.conf.get("spark.qcgate.minPartitions", "0"))
    if wanted and df.rdd.getNumPartitions() < wanted:
        df = df.repartition(wanted)
    return df


def load_results(
    spark: SparkSession,
    data_dir: str,
    table: str = RESULTS,
    config: StudyConfig = DEFAULT,
    order: str | None = "recordid",
) -> Study:
    """A results table as a Study: filler and all-null columns dropped, roles profiled.

    ``order`` is the column giving input order; None takes file order at the scan
    (for exports without a record number). Column roles are profiled when an
    analysis first asks for them; callers with several analyses keep the Study.
    """
    stored = spark.read.parquet(table_path(data_dir, table))
    if order is None or order not in stored.columns:
        return Study(read_table(spark, data_dir, table, row_id=ROW_ID), config=config, order=ROW_ID, order_is_data=False, first_rows=stored)
    return Study(read_table(spark, data_dir, table), config=config, order=order, first_rows=stored)


def load_csv(
    spark: SparkSession, path: str, config: StudyConfig = DEFAULT, order: str | None = "recordid", line_breaks: bool = True
) -> Study:
    """A CSV export as a Study; ``path`` names one file or a folder of files with the same header.

    Quoted fields of any length may hold commas, doubled quotes and line breaks.
    Blank headers become 'Unnamed: i', and repeated ones get '.1', '.2', ...
    Words for missing values become null, and each column gets the type that all
    its values allow: bigint without gaps, double, boolean without gaps, or text.

    The export is parsed once, into Parquet in the shared folder. With ``line_breaks``
    a file is parsed by one task, since any line feed may belong to a field. Where no field
    holds one, False lets large files be split over many tasks.
    """
    options = {"multiLine": line_breaks, "quote": '"', "escape": '"', "maxColumns": 100_000}
    header = spark.read.csv(path, **options).first()
    if header is None:
        raise ValueError(f"no header line in {path}")
    names = header_names([field or "" for field in header])
    # Columns go by their place, as headers may differ in case only.
    places = [f"c{i}" for i in range(len(names))]
    parsed = spark.read.csv(path, schema=", ".join(f"{c} string" for c in places), header=True, **options)
    text = parsed.select(F.monotonically_increasing_id().alias(ROW_ID), *[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in places])
    out = new_run_dir(spark, "csv")
    text.write.parquet(out)
    text = spark.read.parquet(out)
    facts = text.agg(*[F.struct(*column_facts(F.col(c))).alias(c) for c in places])
    types = facts.select(*[inferred_type(lambda f, c=c: F.col(f"{c}.{f}")).alias(c) for c in places]).first()
    typed = [(F.col(c) if t == "string" else F.trim(c).cast(t)).alias(name) for c, t, name in zip(places, types, names)]
    if order is None or order not in names:
        return Study(text.select(*typed, ROW_ID), config=config, order=ROW_ID, order_is_data=False)
    return Study(text.select(*typed), config=config, order=order)
