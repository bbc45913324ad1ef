"""The cleaning rules written as DuckDB SQL text, for statements that restate some queries.

Each function returns an SQL expression over the given SQL expression.
"""

from __future__ import annotations

from qcgate.config import DEFAULT

# White space removed by strip and collapsed inside visits (RE2 class).
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _words(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm_visit(x: str) -> str:
    text = f"regexp_replace({strip(f'coalesce(CAST({x} AS VARCHAR), {chr(39)}nan{chr(39)})')}, '{WS}+', ' ', 'g')"
    runs = f"regexp_extract_all({text}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = "list_transform(" + runs + ", lambda t: CASE WHEN regexp_matches(t, '^\\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END)"
    return f"array_to_string({cased}, '')"


def norm_flag(x: str) -> str:
    low = f"lower({strip(x)})"
    return (
        f"CASE WHEN {low} IN ({_words(DEFAULT.pass_words)}) THEN 'pass' "
        f"WHEN {low} IN ({_words(DEFAULT.fail_words)}) THEN 'fail' "
        f"WHEN {low} IN ({_words(DEFAULT.missing_words)}) THEN NULL ELSE {low} END"
    )


def pct(passes: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN round_even({passes} * CAST(100 AS DOUBLE) / {total} * 10, 0) / 10 ELSE 0.0 END"
