"""Laws that hold on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from qcgate.operators import rates, reshape, stats
from qcgate.sources.tables import RESULTS, load_results


@pytest.fixture(scope="module")
def study(spark, data_root):
    return load_results(spark, os.path.join(data_root, "odd"), RESULTS)


def test_rate_laws(study):
    rows = rates.gated_pass_rates(study).collect()
    assert all(r["passes"] <= r["total"] for r in rows)
    gate = {r["visit"]: r["passes"] for r in rows if r["qc_column"] == study.gate_name}
    assert all(r["total"] <= gate[r["visit"]] for r in rows if r["qc_column"] != study.gate_name)


def test_long_table_laws(study):
    long = reshape.to_long(study)
    assert long.count() == study.cleaned.count() * len(study.bound)
    passing = reshape.long_qc_pass(study, long)
    assert passing.where(F.col("value").isNull()).count() == 0
    gated = reshape.filter_qc_pass(long)
    assert gated.count() <= long.count()


def test_outlier_laws(study):
    summary = stats.outlier_summary(study).collect()
    assert all(r["Outlier_Count"] <= r["N"] for r in summary)
    assert all(r["Outlier_Count"] == 0 for r in summary if r["N"] <= 10)
    assert sum(r["Outlier_Count"] for r in summary) == stats.outlier_details(study).count()
