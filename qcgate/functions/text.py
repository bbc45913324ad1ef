"""Scalar Column expressions for cleaning cells, all built from Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qcgate.config import DEFAULT, StudyConfig

# Every character that counts as white space when stripping text (Unicode white
# space plus the ASCII information separators), listed so no regex is needed.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
    "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number with optional sign, fraction and exponent, as a whole cell.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs, no-break spaces too), without a regex.

    Most cells begin and end with a visible ASCII character. Two comparisons show that, and
    are much cheaper than looking for each kind of white space.
    """
    visible = [(end >= "!") & (end < "\x7f") for end in (c, F.substring(c, -1, 1))]
    return F.when(visible[0] & visible[1], c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


WHITESPACE_RUN = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "]+"


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space (the characters strip_ws removes) by one space."""
    return F.regexp_replace(c, WHITESPACE_RUN, " ")


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Any non-letter ends a run, so 'week52b' gives 'Week52B' and 'follow-up'
    gives 'Follow-Up' (Spark's ``initcap`` would give 'Follow-up').
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


# Title-cased words with digits at their ends, one space apart: normalising leaves such a label as it is.
TIDY_VISIT = r"^[A-Z][a-z]*+[0-9]*+( [A-Z][a-z]*+[0-9]*+| [0-9]++)*+\z"
# The same in any case, with white space around it.
PLAIN_VISIT = rf"^{WHITESPACE_RUN[:-1]}*+[A-Za-z]++[0-9]*+( [A-Za-z]++[0-9]*+| [0-9]++)*+{WHITESPACE_RUN[:-1]}*+\z"


def normalize_visit(c: Column, config: StudyConfig = DEFAULT) -> Column:
    """Visit label as text, stripped, white space collapsed, title-cased; null reads 'Nan'.

    Most labels of a table are tidy already, and one match is much cheaper than cleaning them.
    Plain words in another case are cleaned without taking them apart.
    """
    text = F.coalesce(c.cast("string"), F.lit(config.missing_visit))
    plain = F.initcap(strip_ws(text))
    return F.when(text.rlike(TIDY_VISIT), text).when(text.rlike(PLAIN_VISIT), plain).otherwise(title_case(collapse_ws(strip_ws(text))))


def normalize_flag(c: Column, config: StudyConfig = DEFAULT) -> Column:
    """Trim and lower-case a text cell, then map the pass/fail vocabulary.

    Pass words become 'pass', fail words 'fail', missing tokens null; any other
    text passes through trimmed and lower-cased.
    """
    return recode_flag(F.lower(strip_ws(c.cast("string"))), config)


def recode_flag(x: Column, config: StudyConfig = DEFAULT) -> Column:
    """The pass/fail vocabulary applied to an already trimmed, lower-cased cell.

    Words are looked up in a map: a chain of comparisons for each flag of a table would make
    generated methods too large for the JVM to compile.
    """
    meanings = [(config.pass_words, "pass"), (config.fail_words, "fail"), (config.missing_words, None)]
    words = {word: meaning for found, meaning in reversed(meanings) for word in found}
    known = F.create_map(*[c for w, m in words.items() for c in (F.lit(w), F.lit(m).cast("string"))])
    return F.when(x.isin(*words), known[x]).otherwise(x)


def parse_number(c: Column) -> Column:
    """Parse a text cell as a double; anything but a plain decimal number is null."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def no_nan(c: Column) -> Column:
    """Turn a floating-point NaN into null, so aggregates skip it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, and scale back.

    This reproduces spreadsheet-library rounding: 1/16 as a percentage gives 6.2
    and 17/2000 gives 0.8 to one decimal. Null stays null.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def mean_parts(value: Column) -> dict[str, Column]:
    """Aggregates that ``mean_of`` turns into a stable mean; those of several batches add up (``add_mean_parts``)."""
    millionths = F.rint(value * F.lit(1e6))
    short = (F.abs(millionths) < F.lit(float(1 << 49))) & (millionths / F.lit(1e6) == value)
    whole = F.when(short, millionths.cast("bigint"))
    exact = F.when(~short, value.try_cast("decimal(38,18)"))
    return {
        "upper": F.sum(F.shiftright(whole, 24)), "lower": F.sum(whole.bitwiseAND(F.lit((1 << 24) - 1))),
        "of_long": F.try_sum(exact), "n_exact": F.count(exact), "n_long": F.count(F.when(~short, value)),
        "n": F.count(value), "total": F.sum(value),
    }


def add_mean_parts() -> dict[str, Column]:
    """Aggregates adding up stored ``mean_parts``, held in columns of their names."""
    parts = {name: F.sum(name) for name in ("upper", "lower", "n_long", "n", "total")}
    # An exact sum that overflowed in one batch is unavailable for all.
    held = F.when(F.col("of_long").isNotNull(), F.col("n_exact")).otherwise(0)
    return parts | {"of_long": F.try_sum("of_long"), "n_exact": F.sum(held)}


def mean_of(parts: dict[str, Column]) -> Column:
    """The stable mean from its parts."""
    upper, lower, of_long, n_long, n = (parts[k] for k in ("upper", "lower", "of_long", "n_long", "n"))
    big = upper.cast("decimal(20,0)") * F.lit(1 << 24).cast("decimal(8,0)") + lower.cast("decimal(20,0)")
    of_short = (big.cast("decimal(31,0)") * F.lit("0.000001").cast("decimal(6,6)")).try_cast("decimal(38,18)")
    total = F.when(n_long == 0, of_short).when(upper.isNull(), of_long).otherwise(F.try_add(of_short, of_long))
    plain = F.when(n > 0, parts["total"] / n)
    mean = F.when(n > 0, total.cast("double") / n)
    ok = total.isNotNull() & (parts["n_exact"] == n_long) & (F.abs(mean - plain) <= F.abs(plain) * F.lit(1e-9))
    return F.when(ok, mean).otherwise(plain)


def stable_mean(value: Column) -> Column:
    """Aggregate mean that does not depend on the order rows are summed in.

    The values are summed exactly as decimals and divided once, so a group
    gives the same mean on any partitioning (a mean on a rounding tie rounds
    the same way every run). If the exact sum is unavailable (overflow) or
    disagrees with the plain average beyond 1e-9 relative (values too small for
    the decimal scale), the plain average is used.

    Values of at most six decimals are summed as whole millionths, whose upper and lower
    bits have sums of their own that can't overflow; only the others need slow decimals.
    """
    return mean_of(mean_parts(value))
