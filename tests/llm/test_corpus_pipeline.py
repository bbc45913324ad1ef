"""Stages of the corpus pipeline on rows made up for the tests."""

import corpus_pipeline
from qcgate.llm import quality_classifier


def test_rows_with_missing_and_repeated_ids_are_kept(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(6)]
    rows = list(zip([None, None, 5, 5, 1, 1], [*texts[:5], texts[4]], strict=True)) + [(7, " ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    good = quality_classifier.keep_good(documents, None)
    assert good.columns == documents.columns and sorted(r.text for r in good.collect()) == sorted([*texts[:5], texts[4]])
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, good, "")
    assert sorted(r.text for r in single.collect()) == texts[:5]
