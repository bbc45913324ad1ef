"""Loading by path, replaced files, percentages on ties, and chosen distributions, on rows made up for the tests."""

import uuid

from qcgate.operators import distribution, rates, stats, visits
from qcgate.sources.tables import load_csv, load_results
from qcgate.study import Study

SCHEMA = "recordid bigint, subjid string, visit string, mrorres_imvolqc string, mrorres_hllhqc string, mrorres_hllhv double"


def _rows(gate_passes=23, visit="Screening"):
    return [(i, f"S{i}", visit, "Pass" if i < gate_passes else "Fail", "Pass", float(i)) for i in range(80)]


def test_replaced_file_is_read_anew(spark, tmp_path):
    path = f"{tmp_path}/mri_results.parquet"
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(path)
    assert load_results(spark, str(tmp_path)).visit_order == ["Screening"]
    spark.createDataFrame(_rows(visit="Week104"), SCHEMA).write.mode("overwrite").parquet(path)
    assert load_results(spark, str(tmp_path)).visit_order == ["Week104"]


def test_percentage_on_a_tie(spark):
    study = Study(spark.createDataFrame(_rows(), SCHEMA))
    found = {r["qc_column"]: r["pct"] for r in rates.gated_pass_rates(study).collect() if r["visit"] == "Screening"}
    assert found["mrorres_imvolqc"] == 28.8


def test_csv_export_gives_the_same_statistics(spark, tmp_path):
    table = spark.createDataFrame(_rows(), SCHEMA)
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    table.write.csv(path, header=True)
    got = stats.endpoint_stats(load_csv(spark, path)).collect()
    assert got == stats.endpoint_stats(Study(table)).collect() and got[0]["n"] == 23


def test_csv_headers_and_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('X,X,,_c9,note,x y\n1,2,3,4,"a, ""b""\nc",NA\n5,6,,7,"",2.5\n')
    (tmp_path / "b.csv").write_text("X,X,,_c9,note,x y\n8,9,,10\n")
    table = load_csv(spark, str(tmp_path)).source.drop("_row_id")
    assert table.columns[2] == "Unnamed: 2"
    table = table.drop("Unnamed: 2")
    assert table.dtypes == [("X", "bigint"), ("X.1", "bigint"), ("_c9", "bigint"), ("note", "string"), ("x y", "double")]
    rows = [(1, 2, 4, 'a, "b"\nc', None), (5, 6, 7, None, 2.5), (8, 9, 10, None, None)]
    assert sorted(tuple(r) for r in table.collect()) == rows


def test_csv_without_line_breaks_is_split(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("A,B\n" + "".join(f"{i},t{i}\n" for i in range(20_000)))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        table = load_csv(spark, str(path), line_breaks=False).source
        assert table.selectExpr("count(B)", "sum(A)").first()[:] == (20_000, 199_990_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_copies_get_their_own_jitter_and_choice_limits_measures(spark):
    study = Study(spark.createDataFrame(_rows() + _rows(), SCHEMA))
    points = distribution.distribution_points(study)
    xs = [r["x"] for r in points.collect()]
    assert len(xs) == 160 and len(set(xs)) == 160
    assert sorted(xs) == sorted(r["x"] for r in points.collect())
    assert distribution.box_stats(study, ["Screening"], measures=["mrorres_hlrhv"]).count() == 0


def test_visits_need_no_profile(spark):
    study = Study(spark.createDataFrame(_rows(), SCHEMA))
    visits.normalize_visit(study).count()
    assert "_scan_profile" not in study.__dict__
