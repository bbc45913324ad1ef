"""A wide results table together with the column roles found in it.

The roles of a column (flag, measure, label, visit, subject, gate) depend on its
name *and its values*. ``Study`` finds them on demand. The first rows settle most
columns for good: one value that is no pass or fail word rules a flag out, one number
makes a measure. Only columns that are still open are then read in full. Labels and visits
are looked up when an analysis asks for them. Only facts on columns reach the driver;
every analysis is built from the normalised DataFrame that ``Study`` exposes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qcgate.config import DEFAULT, StudyConfig, name_key
from qcgate.functions import headers as H
from qcgate.functions.text import no_nan, normalize_flag, normalize_visit, parse_number, recode_flag, strip_ws

LABEL_SCHEMA = "code string, label string, source_column string, freq bigint"
# Rows that settle the roles of most columns.
FIRST_ROWS = 1000
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def qcol(name: str) -> Column:
    """Column by exact header, whatever characters the header holds."""
    return F.col("`" + name.replace("`", "``") + "`")


class ValidationError(ValueError):
    """The table lacks what an analysis needs (a column, or a pure pass/fail gate)."""


@dataclass(frozen=True)
class Facts:
    """What some rows of a column hold: any value, flag words, other text, numbers (measure columns only)."""

    present: bool = False
    flag_words: bool = False
    other_words: bool = False
    numbers: bool = False

    def __or__(self, more: "Facts") -> "Facts":
        return Facts(*(a or b for a, b in zip(self.__dict__.values(), more.__dict__.values())))


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    position: int
    dtype: T.DataType
    facts: Facts

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.dtype, NUMERIC_TYPES)


class Study:
    """Wide table of results plus the roles of its columns.

    ``first_rows`` are some rows of the table that are cheap to read, by default the first thousand
    that Spark finds. ``order`` names the column giving input order (first-seen rules use it); when
    it is None, file order is taken at the scan. ``order_is_data`` says whether
    that column is itself a data column (profiled and reported) or only a row id.
    """

    def __init__(
        self,
        df: DataFrame,
        config: StudyConfig = DEFAULT,
        order: str | None = "recordid",
        order_is_data: bool = True,
        first_rows: DataFrame | None = None,
    ):
        self.config = config
        self.base: Study | None = None
        if order is None:
            order, order_is_data = "_row_id", False
            df = df.withColumn(order, F.monotonically_increasing_id())
        self.order = order
        self.order_is_data = order_is_data
        self.source = df
        # Filler columns go by name alone, before any scan.
        kept = [c for c in df.columns if c == order or not H.is_unnamed(c, config)]
        self.named = df.select(*[qcol(c) for c in kept])
        self.first_rows = (self.named if first_rows is None else first_rows).limit(FIRST_ROWS)

    def on(self, df: DataFrame) -> "Study":
        """The same roles over other rows of the same layout, such as a stream of new rows.

        Nothing is looked up in the new rows: roles, labels and visit order stay those
        found over this table.
        """
        other = Study(df, self.config, self.order, self.order_is_data, self.first_rows)
        other.base = self.base or self
        return other

    # ----------------------------------------------------------------- names
    def _find(self, wanted: str) -> str | None:
        """The first column of that name that holds a value."""
        key = name_key(wanted)
        return next((c for c in self.named.columns if name_key(c) == key and self._is_present(c)), None)

    @cached_property
    def visit_name(self) -> str | None:
        return self._find(self.config.visit)

    @cached_property
    def subject_name(self) -> str | None:
        return self._find(self.config.subject)

    @cached_property
    def gate_name(self) -> str | None:
        return self._find(self.config.gate)

    def require_visit(self) -> str:
        if self.visit_name is None:
            raise ValidationError(f"table has no visit column '{self.config.visit}'")
        return self.visit_name

    def require_subject(self) -> str:
        if self.subject_name is None:
            raise ValidationError(f"table has no subject column '{self.config.subject}'")
        return self.subject_name

    def require_gate_flag(self) -> str:
        gate = self.gate_name
        if gate is None or gate not in self.flags:
            raise ValidationError(
                f"QC gate '{self.config.gate}' is missing or holds values other than pass/fail"
            )
        return gate

    # --------------------------------------------------------------- profile
    def _data_fields(self, df: DataFrame):
        return [f for f in df.schema.fields if self.order_is_data or f.name != self.order]

    def _is_measure_name(self, name: str) -> bool:
        return H.has_prefix(name, self.config.measure_prefix)

    def _raw_visit_name(self) -> str | None:
        key = name_key(self.config.visit)
        return next((c for c in self.named.columns if name_key(c) == key), None)

    def _facts(self, rows: DataFrame, fields: list[T.StructField]) -> dict[str, Facts]:
        """Facts on some columns over the given rows, from one scan of these columns alone.

        Text cells are stacked, so that each is cleaned once by one small expression; other
        columns only set bits of a mask. One row per column is left.
        """
        if not fields:
            return {}
        visit = self._raw_visit_name()
        stacked, masks = [], []
        for i, f in enumerate(fields):
            c = qcol(f.name)
            if isinstance(f.dataType, T.StringType):
                cell = F.struct(
                    F.lit(i).alias("i"), c.alias("s"), F.lit(f.name != visit).alias("flaggable"),
                    F.lit(self._is_measure_name(f.name)).alias("measure"), F.lit(0).cast("bigint").alias("bits"),
                )
                stacked.append(cell)
                continue
            is_float = isinstance(f.dataType, (T.FloatType, T.DoubleType))
            value = self._value_expr(f) if self._is_measure_name(f.name) else no_nan(c) if is_float else c
            masks.append((f.name, value.isNotNull()))
        # A mask leads the stack: Spark takes the first cell's type for all, and only a mask surely allows null text.
        for m in range(0, max(1, len(masks)), 62):
            bits = sum((F.when(p, F.lit(1 << j)).otherwise(F.lit(0)) for j, (_, p) in enumerate(masks[m:m + 62])), F.lit(0))
            none = F.lit(None).cast("string")
            stacked.insert(0, F.struct(
                F.lit(-1 - m // 62).alias("i"), none.alias("s"), F.lit(False).alias("flaggable"), F.lit(False).alias("measure"),
                bits.cast("bigint").alias("bits"),
            ))
        names = [f"c{k}" for k in range(len(stacked))]
        cells = rows.select(*[x.alias(n) for x, n in zip(stacked, names)]).unpivot([], names, "_col", "_cell").select("_cell.*")
        cells = cells.where(F.col("s").isNotNull() | (F.col("bits") != 0))
        # Trimmed and lower-cased in a projection of their own, so that no cell is cleaned twice.
        cells = cells.select("*", F.when(F.col("flaggable"), F.lower(strip_ws(F.col("s")))).alias("x"))
        cells = cells.select("i", "s", "bits", "measure", recode_flag(F.col("x"), self.config).alias("n"))
        word, yes = F.col("n"), lambda c: F.coalesce(F.bool_or(c), F.lit(False))
        found = cells.groupBy("i").agg(
            yes(F.col("s").isNotNull()).alias("present"), yes(word.isin("pass", "fail")).alias("flag_words"),
            yes(~word.isin("pass", "fail")).alias("other_words"), yes(F.col("measure") & parse_number(word).isNotNull()).alias("numbers"),
            F.bit_or("bits").alias("bits"),
        )
        by_number = {r["i"]: r for r in found.collect()}
        out = {f.name: Facts(*by_number[i][1:5]) for i, f in enumerate(fields) if i in by_number}
        for j, (name, _) in enumerate(masks):
            word = by_number.get(-1 - j // 62)
            holds = bool(word and word["bits"] >> (j % 62) & 1)
            out[name] = Facts(present=holds, numbers=holds and self._is_measure_name(name))
        return {f.name: out.get(f.name, Facts()) for f in fields}

    @cached_property
    def _first_facts(self) -> dict[str, Facts]:
        if self.base:
            return self.base._first_facts
        return self._facts(self.first_rows, self._data_fields(self.named))

    def _is_present(self, name: str) -> bool:
        """Whether a column holds a value; the first rows mostly show it."""
        known = self._first_facts.get(name)
        return known is not None and (known.present or name in self.columns)

    def _is_open(self, f: T.StructField) -> bool:
        """Whether more rows could change the role of a column."""
        known = self._first_facts[f.name]
        if not known.present:
            return True
        if not isinstance(f.dataType, T.StringType) or f.name == self._raw_visit_name():
            return False
        return not known.other_words or (self._is_measure_name(f.name) and not known.numbers)

    @cached_property
    def _scan_profile(self) -> list[ColumnInfo]:
        """Every column that holds a value, with its facts. Columns that the first rows settle are not read again."""
        if self.base:
            return self.base._scan_profile
        fields = self._data_fields(self.named)
        more = self._facts(self.named, [f for f in fields if self._is_open(f)])
        facts = {f.name: self._first_facts[f.name] | more.get(f.name, Facts()) for f in fields}
        kept = [f for f in fields if facts[f.name].present]
        return [ColumnInfo(f.name, p, f.dataType, facts[f.name]) for p, f in enumerate(kept)]

    @cached_property
    def number_counts(self) -> dict[str, int]:
        """Parsable numbers per measure column; one aggregate over the measure columns."""
        measures = self.measures
        if not measures:
            return {}
        row = self.named.agg(*[F.count(self.value_expr(m)).alias(f"n{i}") for i, m in enumerate(measures)]).first()
        return {m: int(row[f"n{i}"]) for i, m in enumerate(measures)}

    @property
    def _profile(self) -> list[ColumnInfo]:
        return self._scan_profile

    def _value_expr(self, f: T.StructField) -> Column:
        """A measure column as a double: text is normalised, then parsed."""
        c = qcol(f.name)
        if isinstance(f.dataType, T.StringType):
            return parse_number(normalize_flag(c, self.config))
        if isinstance(f.dataType, T.BooleanType):
            return c.cast("double")
        if isinstance(f.dataType, NUMERIC_TYPES):
            return no_nan(c.cast("double"))
        return F.lit(None).cast("double")

    @property
    def columns(self) -> list[str]:
        """Headers of the cleaned table: filler and all-null columns dropped."""
        return [i.name for i in self._profile]

    @property
    def info(self) -> dict[str, ColumnInfo]:
        return {i.name: i for i in self._profile}

    @cached_property
    def cleaned(self) -> DataFrame:
        """The table without filler and all-null columns; raw values (plus the row id)."""
        cols = list(self.columns)
        if self.order not in cols:
            cols = [self.order] + cols
        return self.named.select(*[qcol(c) for c in cols])

    # ----------------------------------------------------------------- roles
    @property
    def flags(self) -> list[str]:
        """Text columns (other than visit) holding only pass/fail after normalisation."""
        return [
            i.name
            for i in self._profile
            if i.is_text and i.name != self.visit_name and i.facts.flag_words and not i.facts.other_words
        ]

    @property
    def measure_flags(self) -> list[str]:
        return [f for f in self.flags if self._is_measure_name(f)]

    @property
    def measures(self) -> list[str]:
        """Measure-prefixed columns holding at least one number; flags never qualify."""
        flags = set(self.flags)
        return [
            i.name
            for i in self._profile
            if self._is_measure_name(i.name) and i.facts.numbers and i.name not in flags
        ]

    @property
    def label_columns(self) -> list[str]:
        return [c for c in self.columns if H.has_prefix(c, self.config.label_prefix)]

    # ------------------------------------------------------------ normalised
    def norm_expr(self, name: str) -> Column:
        """Normalised form of a cleaned column (visit, flag vocabulary, or as is)."""
        c = qcol(name)
        if name == self.visit_name:
            return normalize_visit(c, self.config)
        if isinstance(self.info[name].dtype, T.StringType):
            return normalize_flag(c, self.config)
        return c

    def value_expr(self, name: str) -> Column:
        return self._value_expr(T.StructField(name, self.info[name].dtype))

    def lowered_expr(self, name: str) -> Column:
        """First step of normalisation: text trimmed and lower-cased (visit fully normalised)."""
        c = qcol(name)
        if name == self.visit_name:
            return normalize_visit(c, self.config)
        if isinstance(self.info[name].dtype, T.StringType):
            return F.lower(strip_ws(c))
        return c

    def recoded_expr(self, name: str) -> Column:
        """Second step, over the output of lowered_expr: the pass/fail vocabulary."""
        c = qcol(name)
        if name != self.visit_name and isinstance(self.info[name].dtype, T.StringType):
            return recode_flag(c, self.config)
        return c

    def recoded_value_expr(self, name: str) -> Column:
        """A measure as a double, over the output of lowered_expr."""
        if isinstance(self.info[name].dtype, T.StringType):
            return parse_number(recode_flag(qcol(name), self.config))
        return self.value_expr(name)

    def two_step(self, names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
        """Order column plus the named columns, trimmed and lower-cased once (a projection of its own).

        Columns in ``keep`` follow unchanged as _raw0, _raw1 and so on.
        """
        first = [qcol(self.order)] if self.order not in names else []
        raw = [qcol(c).alias(f"_raw{k}") for k, c in enumerate(keep)]
        return self.cleaned.select(*first, *[self.lowered_expr(c).alias(c) for c in names], *raw)

    @cached_property
    def normalized(self) -> DataFrame:
        """Cleaned table with visit normalised and every other text column recoded.

        Each cell is trimmed and lower-cased once in one projection; the
        vocabulary is applied in the next, so no cell is cleaned twice.
        """
        out = [qcol(self.order)] if self.order not in self.columns else []
        out += [self.recoded_expr(c).alias(c) for c in self.columns]
        return self.two_step(self.columns).select(*out)

    # ------------------------------------------------------------ catalogue
    @property
    def label_table(self) -> DataFrame:
        """Code, label, source column and frequency: the most frequent value of each label column; the later column wins."""
        cols, cfg = self.label_columns, self.config
        if not cols:
            return self.source.sparkSession.createDataFrame([], LABEL_SCHEMA)
        # Raw cells are stacked and counted first, so that only distinct spellings are normalised.
        names = [f"c{i}" for i in range(len(cols))]
        raw = self.cleaned.select(*[qcol(c).cast("string").alias(n) for c, n in zip(cols, names)])
        spellings = raw.unpivot([], names, "_name", "raw").where(F.col("raw").isNotNull()).groupBy("_name", "raw").agg(F.count(F.lit(1)).alias("n"))
        about = [F.struct(F.lit(c), F.lit(self.info[c].position), F.lit(self.info[c].is_text)) for c in cols]
        facts = F.create_map(*[x for n, a in zip(names, about) for x in (F.lit(n), a)])[F.col("_name")]
        spellings = spellings.select(facts.alias("_about"), "raw", "n").select("_about.*", "raw", "n").toDF("source_column", "position", "is_text", "raw", "n")
        label = F.when(F.col("is_text"), normalize_flag(F.col("raw"), cfg)).otherwise(strip_ws(F.col("raw")))
        counts = spellings.select("source_column", "position", label.alias("label"), "n").groupBy("source_column", "position", "label").agg(F.sum("n").alias("n"))
        # Empty labels have no rank and lose here. Spark would move a filter on them down to the single cells.
        named = F.col("label").isNotNull() & (F.col("label") != "")
        top = counts.groupBy("source_column", "position").agg(
            F.min_by("label", F.when(named, F.struct((-F.col("n")).alias("neg"), F.col("label").alias("v")))).alias("label"),
            F.max(F.when(named, F.col("n"))).alias("freq"),
        ).where(F.col("freq").isNotNull())
        latest = top.withColumn("code", H.code_expr(F.col("source_column"), cfg)).groupBy("code").agg(
            F.max_by(F.struct("label", "source_column", "freq"), F.col("position")).alias("w")
        )
        return latest.select("code", "w.label", "w.source_column", F.col("w.freq").cast("bigint").alias("freq"))

    @cached_property
    def labels(self) -> dict[str, tuple[str, str, int]]:
        """code -> (label, source column, frequency), see ``label_table``; one row per label column reaches the driver."""
        if self.base:
            return self.base.labels
        return {r["code"]: (r["label"], r["source_column"], r["freq"]) for r in self.label_table.collect()}

    def label_of(self, measure: str) -> str:
        """Display name of a measure: its label, else the raw header."""
        hit = self.labels.get(H.measure_code(measure, self.config))
        return hit[0] if hit else measure

    @cached_property
    def bindings(self) -> list[dict]:
        """One entry per measure: code, position, governing flag and its stem."""
        cfg = self.config
        stems: dict[str, tuple[int, str]] = {}
        order = 0
        for q in self.measure_flags:
            stem = H.flag_stem(q, cfg)
            if stem in stems:  # a later flag with the same stem takes the earlier one's place
                stems[stem] = (stems[stem][0], q)
            else:
                stems[stem] = (order, q)
                order += 1
        out = []
        for m in self.measures:
            code = H.measure_code(m, cfg)
            best = None
            for stem, (rank, q) in stems.items():
                if H.stem_matches(stem, code, cfg):
                    key = (-len(stem), rank)
                    if best is None or key < best[0]:
                        best = (key, q, stem)
            out.append(
                {
                    "column_name": m,
                    "code": code,
                    "position": self.info[m].position,
                    "qc_column": best[1] if best else None,
                    "stem": best[2] if best else None,
                }
            )
        return out

    @property
    def bound(self) -> list[dict]:
        return [b for b in self.bindings if b["qc_column"] is not None]

    # ---------------------------------------------------------------- visits
    @property
    def first_seen(self) -> DataFrame:
        """Every normalised visit with the first order value of its rows (``visit``, ``first``).

        Only this column and the order column are read, and only distinct spellings are normalised.
        """
        spellings = self.named.groupBy(qcol(self.require_visit()).alias("raw")).agg(F.min(qcol(self.order)).alias("first"))
        return spellings.groupBy(normalize_visit(F.col("raw"), self.config).alias("visit")).agg(F.min("first").alias("first"))

    @cached_property
    def present_visits(self) -> list[str]:
        """Distinct normalised visits in first-seen order."""
        if self.base:
            return self.base.present_visits
        found = [tuple(r) for r in self.first_seen.collect()]
        return [v for v, _ in sorted(found, key=lambda x: (x[1] is None, x[1], x[0]))]

    @property
    def visit_order(self) -> list[str]:
        """Preferred visits that occur, then every other visit as first seen."""
        present = self.present_visits
        pref = [v for v in self.config.preferred_visits if v in present]
        return pref + [v for v in present if v not in self.config.preferred_visits]

    @property
    def distribution_visits(self) -> list[str]:
        """Default visits of the distribution analysis, or every visit if none occurs."""
        present = self.present_visits
        chosen = [v for v in self.config.distribution_visits if v in present]
        return chosen or present
