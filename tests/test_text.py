"""Scalar cleaning rules: visits, pass/fail vocabulary, numbers, rounding, headers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qcgate.functions import headers as H
from qcgate.functions.text import normalize_flag, normalize_visit, parse_number, round_half_even, strip_ws, title_case


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


VISITS = [
    (" screening ", "Screening"),
    ("Screening\t", "Screening"),
    ("Screening ", "Screening"),
    ("Week  52", "Week 52"),
    ("WEEK52", "Week52"),
    ("sfu1", "Sfu1"),
    ("SFU1", "Sfu1"),
    ("week52b", "Week52B"),
    ("early_term", "Early_Term"),
    ("EARLY   TERMINATION", "Early Termination"),
    ("follow-up", "Follow-Up"),
    (None, "Nan"),
]


def test_normalize_visit(spark):
    got = _one(spark, normalize_visit, [v for v, _ in VISITS])
    assert got == [w for _, w in VISITS]


def test_tidy_visits_skip_the_cleaning(spark):
    """Labels that normalising would leave alone are taken as they are; near misses are still cleaned."""
    labels = [("Week52", "Week52"), ("Week52\n", "Week52"), ("A1b", "A1B"), ("V 2 3", "V 2 3"), ("Week 52 ", "Week 52"), ("\u00c9t\u00c9", "\u00c9t\u00e9")]
    assert _one(spark, normalize_visit, [v for v, _ in labels]) == [w for _, w in labels]
    plan = spark.createDataFrame([("x",)], "x string").select(normalize_visit(F.col("x")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN RLIKE") < plan.index("regexp_replace")


FLAGS = [
    (" OK ", "pass"), ("PASSED", "pass"), ("Y", "pass"), ("1", "pass"), ("true", "pass"), ("yes", "pass"),
    ("0", "fail"), ("Failed", "fail"), ("N", "fail"), ("no", "fail"), ("false", "fail"),
    ("--", None), ("", None), ("  ", None), ("N/A", None), (".", None), ("nan", None), ("-", None),
    ("Pending", "pending"), ("1.0", "1.0"), (None, None), (" Pass\t", "pass"),
]


def test_normalize_flag(spark):
    got = _one(spark, normalize_flag, [v for v, _ in FLAGS])
    assert got == [w for _, w in FLAGS]


def test_parse_number(spark):
    cells = ["1e3", "1102.37", "-1.5", "1.102e+03", ".5", "pass", "1,000", "1d", "0x1p3", "3.412 ml", "<lloq", "nd", None, "nan"]
    got = _one(spark, parse_number, cells)
    assert got == [1000.0, 1102.37, -1.5, 1102.0, 0.5] + [None] * 9


def test_round_half_even(spark):
    df = spark.createDataFrame([(1, 16), (17, 2000), (0, 1)], "p long, t long")
    got = [r[0] for r in df.select(round_half_even(F.col("p") / F.col("t") * 100.0, 1)).collect()]
    assert got == [6.2, 0.8, 0.0]


def test_title_case_runs(spark):
    got = _one(spark, title_case, ["whole brain volume ", "o'neil", "ÉCOLE élève"])
    assert got == ["Whole Brain Volume ", "O'Neil", "École Élève"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t aBcDé-_1x", max_size=12), min_size=1, max_size=20))
def test_normalize_visit_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(normalize_visit(F.col("x")).alias("x"))
    twice = once.select(normalize_visit(F.col("x")).alias("y"), F.col("x"))
    assert all(r["x"] == r["y"] for r in twice.collect())


@pytest.mark.parametrize(
    "header,stem",
    [("MRORRES HLHQCC", "HLH"), ("MRORRES HLHQQC", "HLH"), ("mrorres_imvolqc", "IMVOL"), ("MRORRES QC", "")],
)
def test_flag_stem(header, stem):
    assert H.flag_stem(header) == stem


def test_binding_rules():
    assert H.measure_code("mrorres_hlrhv") == "HLRHV"
    assert H.measure_code("MRORRES PTIV") == "PTIV"
    assert H.stem_matches("WLWBV", "WLLWBV")
    assert H.stem_matches("HLH", "HLRHV")
    assert H.stem_matches("", "ANY")
    assert not H.stem_matches("PTIV", "SNRIDX")


def test_plain_visits_are_not_taken_apart(spark):
    """Plain words in any case take the short way, all others the long one, with equal results."""
    labels = [
        (" SCREENING　", "Screening"), ("week 52\n", "Week 52"), ("eARLY term 2", "Early Term 2"), ("52week", "52Week"),
        ("a  b", "A B"), ("\x1cweek52\x1f", "Week52"), (" étÉ ", "Été"), ("", ""), ("  ", ""),
    ]
    assert _one(spark, normalize_visit, [v for v, _ in labels]) == [w for _, w in labels]
    plan = spark.createDataFrame([("x",)], "x string").select(normalize_visit(F.col("x")))._jdf.queryExecution().toString()
    assert "initcap" in plan


def test_white_space_is_stripped_at_either_end(spark):
    """Cells with visible characters at both ends are left alone, without a search for white space."""
    cells = ["a", " a", "a ", "　a b\x85", "", " ", "\t\n", "é", "é ", "aé", "!~", "\x7f", None]
    assert _one(spark, strip_ws, cells) == ["a", "a", "a", "a b", "", "", "", "é", "é", "aé", "!~", "\x7f", None]
    plan = spark.createDataFrame([("x",)], "x string").select(strip_ws(F.col("x")))._jdf.queryExecution().toString()
    assert "CASE WHEN" in plan
