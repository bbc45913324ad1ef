"""Rules on column headers: measure codes and flag stems.

Headers are table metadata, so these run on the Spark driver over column names,
never over rows. ``code_expr`` and ``stem_expr`` are the same rules as Column
expressions, for catalogues held as DataFrames (one row per file and column).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from qcgate.config import DEFAULT, StudyConfig


def has_prefix(header: str, prefix: str) -> bool:
    """True when the header starts with the prefix, ignoring case."""
    return str(header).upper().startswith(prefix.upper())


def is_unnamed(header: str, config: StudyConfig = DEFAULT) -> bool:
    """Spreadsheet filler columns such as 'Unnamed: 87' or 'unnamed_87'."""
    return has_prefix(header, config.unnamed_prefix)


def measure_code(header: str, config: StudyConfig = DEFAULT) -> str:
    """Code linking a measure to its label: 'mrorres_hlrhv' -> 'HLRHV'."""
    prefixes = f"{re.escape(config.measure_prefix)}|{re.escape(config.label_prefix)}"
    rest = re.sub(rf"^[\s_]*({prefixes})[\s_]*", "", str(header), flags=re.I)
    return rest.strip().strip("_").strip().upper()


def flag_stem(header: str, config: StudyConfig = DEFAULT) -> str:
    """Stem of a flag: 'mrorres_hlhqcc' -> 'HLH', 'MRORRES IMVOLQC' -> 'IMVOL'."""
    pos = str(header).upper().find(config.measure_prefix.upper())
    rest = str(header)[pos + len(config.measure_prefix):] if pos >= 0 else str(header)
    rest = re.sub(r"^[\s_]+|[\s_]+$", "", rest)
    stem = re.sub(r"QCC?$", "", rest, flags=re.I).upper()
    for old, new in config.stem_renames:
        if stem == old:
            stem = new
    return stem


def stem_matches(stem: str, code: str, config: StudyConfig = DEFAULT) -> bool:
    """A stem governs a code when the code contains it, or through an alias."""
    if stem in code:
        return True
    for alias_stem, contains, starts in config.stem_aliases:
        if stem == alias_stem and (
            any(x in code for x in contains) or any(code.startswith(x) for x in starts)
        ):
            return True
    return False


def code_expr(header: Column, config: StudyConfig = DEFAULT) -> Column:
    """Column form of measure_code."""
    prefixes = f"{re.escape(config.measure_prefix)}|{re.escape(config.label_prefix)}"
    rest = F.regexp_replace(header, rf"(?i)^[\s_]*({prefixes})[\s_]*", "")
    return F.upper(F.regexp_replace(rest, r"^[\s_]+|[\s_]+$", ""))


def stem_expr(header: Column, config: StudyConfig = DEFAULT) -> Column:
    """Column form of flag_stem."""
    prefix = config.measure_prefix.upper()
    pos = F.instr(F.upper(header), prefix)
    rest = F.when(pos > 0, header.substr(pos + F.lit(len(prefix)), F.lit(1 << 30))).otherwise(header)
    rest = F.regexp_replace(rest, r"^[\s_]+|[\s_]+$", "")
    stem = F.upper(F.regexp_replace(rest, r"(?i)QCC?$", ""))
    for old, new in config.stem_renames:
        stem = F.when(stem == F.lit(old), F.lit(new)).otherwise(stem)
    return stem


def stem_matches_expr(stem: Column, code: Column, config: StudyConfig = DEFAULT) -> Column:
    """Column form of stem_matches."""
    cond = code.contains(stem)
    for alias_stem, contains, starts in config.stem_aliases:
        extra = F.lit(False)
        for x in contains:
            extra = extra | code.contains(x)
        for x in starts:
            extra = extra | code.startswith(x)
        cond = cond | ((stem == F.lit(alias_stem)) & extra)
    return cond


def name_key_expr(header: Column) -> Column:
    """Column form of config.name_key: upper case, white space and underscores as one space."""
    trimmed = F.regexp_replace(header, r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)[\s_]+", " "))
