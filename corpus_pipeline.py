"""The corpus pipeline: from raw documents to a clean, mixed training set.

Stages run in order; each reads the table that the one before wrote. All stages but the last
return the columns of `documents`, the last adds the place of each document in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.decontamination import remove_contaminated
from qcgate.llm.mixing import interleave
from qcgate.llm.near_duplicates import near_duplicate_groups
from qcgate.llm.personal_data import sanitise
from qcgate.llm.quality_classifier import keep_good, train_quality_model
from qcgate.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_good(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a key of their own, so that missing and repeated ids cost no document.
    """
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = groups.groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").drop("row_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kind; `n_chars` follows the new text.

    Null and empty texts stay as they are.
    """
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size."""
    return interleave(docs, F.length("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
