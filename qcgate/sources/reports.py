"""Sink for named result tables: one folder per report name, no index column."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reports, stream progress and lineage cuts go under it, so they survive the
    loss of any executor. A session on one machine may do without the setting
    and then uses its warehouse folder.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir") + "/qcgate"
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_report(df: DataFrame, out_dir: str, name: str, fmt: str = "parquet") -> int:
    """Write one result table under ``out_dir/name`` and return its number of rows.

    A path that exists is never replaced: Spark refuses the write. Header text is kept as column names (spaces and symbols included). The row
    count is read back from the written files, not recomputed.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).count()


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A result table written as Parquet by ``write_report``, so that it isn't computed again."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
