"""Queries against their DuckDB reference statements over the same Parquet tables."""

import math

import duckdb
import pytest

from qcgate.operators import explore, rates, stats, visits
from qcgate.sources.tables import RESULTS, load_results, table_path

# Rounded means of two-decimal values often sit exactly on a three-decimal tie,
# which summation order settles either way: one unit in the last place.
ROUNDED_TIE = 0.0010001

CASES = [
    ("count_matches", explore.COUNT_MATCHES_SQL, lambda s: explore.count_matches(s, "visit", "Screening")),
    ("distinct_values", explore.DISTINCT_VALUES_SQL, lambda s: explore.distinct_values(s, "visit")),
    ("normalize_visit", visits.NORMALIZE_VISIT_SQL, visits.normalize_visit),
    ("visit_order", visits.VISIT_ORDER_SQL, visits.visit_order),
    ("distribution_visits", visits.DISTRIBUTION_VISITS_SQL, visits.distribution_visits),
    ("pass_rates", rates.PASS_RATES_SQL, rates.pass_rates),
    ("gated_pass_rates", rates.GATED_PASS_RATES_SQL, rates.gated_pass_rates),
    ("endpoint_stats", stats.ENDPOINT_STATS_SQL, stats.endpoint_stats),
    ("outlier_summary", stats.OUTLIER_SUMMARY_SQL, stats.outlier_summary),
]
TOLERANCE = {"outlier_summary": ROUNDED_TIE}


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW mri_results AS SELECT * FROM read_parquet('{table_path(small_dir, RESULTS)}')")
    return c


def _same(a, b, abs_tol=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
    return a == b


@pytest.mark.parametrize("name,sql,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, con, name, sql, query):
    study = load_results(spark, small_dir, RESULTS)
    got = sorted(map(tuple, query(study).collect()), key=repr)
    want = sorted(map(tuple, con.execute(sql).fetchall()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y, TOLERANCE.get(name, 1e-12)) for x, y in zip(g, w)), (g, w)
