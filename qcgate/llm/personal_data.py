"""Find personal data, and terms that give it away, and replace both.

Patterns find emails, IP addresses, card and phone numbers. What stands near them can still
name the person. For every term near such an entity, the corpus tells how much the term reveals:
the pointwise mutual information of term and entity, as a share of the entity's own information.
Terms above a threshold are treated like personal data wherever they occur.

Everything runs as DataFrame and SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.storage import stored

#: Kinds in output order. Look-behinds and possessive repeats change no match; they keep long runs of characters linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of these has none of the kind either.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_OCTETS = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"
FOUND = "struct<start:int,kind:int,end:int,value:string,near:string>"
WORD = r"[\p{L}\p{N}]{3,}"
#: Array elements that are folded, and characters that are cut, at a time; this keeps the work in proportion to the text.
BLOCK = 256


@dataclass(frozen=True)
class DisclosureSettings:
    """A term counts as revealing when it gives away the share `reveals` of an entity's information.

    It must stand within `near` characters of the entity in `mentions` different texts, on any line.
    Exact copies of a text count once, edited copies each.
    """

    reveals: float = 0.8
    mentions: int = 5
    near: int = 100


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(_OCTETS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _running(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The values that `step` gives when it goes from 0 through an array; blocks keep appending cheap."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))

    def fold(done: Column, block: Column) -> Column:
        start = F.struct(F.coalesce(F.try_element_at(done, F.lit(-1))["last"], F.lit(0)).alias("last"), F.array().cast("array<int>").alias("own"))
        add = lambda acc, x: F.struct(step(acc["last"], x).alias("last"), F.array_append(acc["own"], step(acc["last"], x)).alias("own"))
        return F.array_append(done, F.aggregate(block, start, add))

    folded = F.aggregate(blocks, F.array().cast("array<struct<last:int,own:array<int>>>"), fold, lambda done: F.flatten(F.transform(done, lambda b: b["own"])))
    return F.when(F.size(items) > 0, folded).otherwise(F.array().cast("array<int>"))


def _places(text: Column, pattern: Column, kind: int, name: str, near: int = 0) -> Column:
    """Valid matches as an array of spans in code points, with the match and the `near` characters on both sides.

    The pieces between matches and the matches themselves add up to the positions.
    """
    matches, pieces = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    sides = F.transform(pieces, lambda p: F.struct(F.length(p).alias("skip"), F.right(p, F.lit(near)).alias("before"), F.left(p, F.lit(near)).alias("after")))
    pairs = F.zip_with(matches, sides, lambda m, p: F.struct(m.alias("m"), p.alias("p"), F.length(m).alias("n")))
    pairs = F.filter(pairs, lambda x: x["m"].isNotNull())
    ends = _running(pairs, lambda at, x: at + x["p"]["skip"] + x["n"])
    following = F.slice(sides, 2, F.greatest(F.size(matches), F.lit(0)))
    pairs = F.zip_with(F.zip_with(pairs, ends, lambda x, e: F.struct(x.alias("x"), e.alias("e"))), following, lambda x, f: F.struct(x["x"].alias("x"), x["e"].alias("e"), f["after"].alias("after")))
    valid = F.filter(pairs, lambda x: _valid(name, x["x"]["m"]))
    around = lambda x: F.concat_ws("\n", x["x"]["p"]["before"], x["after"])
    return F.transform(valid, lambda x: F.struct(
        (x["e"] - x["x"]["n"]).alias("start"), F.lit(kind).alias("kind"), x["e"].alias("end"), x["x"]["m"].alias("value"), around(x).alias("near")
    ))


def base_spans(text: Column, near: int = 0) -> Column:
    """Spans of all kinds in one text, by start and then kind."""
    none = F.array().cast(f"array<{FOUND}>")
    found = []
    for number, (name, pattern) in enumerate(PATTERNS.items()):
        hint = text.contains(_HINTS[name]) if _HINTS[name] else text.rlike("[0-9](?:[ -]?[0-9]){11}")
        found.append(F.when(hint, _places(text, F.lit(pattern), number, name, near)).otherwise(none))
    return F.sort_array(F.concat(*found))


def revealing_terms(found: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Terms per row that disclose an entity: (row_key, terms).

    `found` has row_key, text and spans. Terms are runs of at least three letters and digits in lower
    case. How common each one is gets counted over all texts first, and joined to the few that
    stand near an entity often enough; only those that reveal it are then looked up in the texts.
    """
    mentions = found.select(F.xxhash64("text").alias("copy"), F.explode("spans").alias("span"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("span.near"), F.lit(WORD), F.lit(0)))
    joint = mentions.select("copy", F.col("span.value").alias("entity"), F.explode(words).alias("term"))
    joint = joint.groupBy("term", "entity").agg(F.count_distinct("copy").alias("together")).where(F.col("together") >= settings.mentions)
    entities = mentions.groupBy(F.col("span.value").alias("entity")).agg(F.count_distinct("copy").alias("n_entity"))

    terms = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term")
    common = found.select(terms).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= settings.mentions)
    total = F.lit(float(max(1, found.count())))
    known = F.log(total / F.col("n_entity"))
    gain = F.log(F.least(F.col("together") / F.col("n_term"), F.lit(1.0)) * total / F.col("n_entity"))
    scored = joint.join(entities, "entity").join(common, "term").where((known > 0) & (gain >= settings.reveals * known))
    # Written first, so that Spark knows the sizes and joins small tables without shuffling the texts.
    revealing = stored(scored.select("term").distinct())
    hits = found.select("row_key", terms).join(revealing, "term").groupBy("row_key")
    return stored(hits.agg(F.sort_array(F.collect_set("term")).alias("terms")))


def _search(documents: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Every row as `document`, with its text (null as empty), the spans found by patterns, and all spans.

    Patterns run once: their matches are written with the rows.
    """
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"))
    found = stored(rows.select(F.monotonically_increasing_id().alias("row_key"), "document", base_spans(text, settings.near).alias("spans")))
    found = found.withColumn("text", text)
    terms = revealing_terms(found.select("row_key", "text", "spans"), settings)
    found = found.join(terms, "row_key", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    places = F.when(F.col("terms").isNotNull(), _places(F.col("text"), pattern, len(PATTERNS), "term"))
    both = F.sort_array(F.concat("spans", F.coalesce(places, F.array().cast(f"array<{FOUND}>"))))
    return found.select("document", "text", F.col("spans").alias("base"), both.alias("spans"))


def find_personal_data(documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """Personal data in every row: doc_id, `pii_base` and `pii_spans`, the spans found by patterns and those with revealing terms.

    `documents` has doc_id and text; other columns are ignored. Spans are structs of start, kind and
    end in code points, the end exclusive; kinds are numbered as in PATTERNS, terms come last. Null
    texts count as empty and have no spans. Missing and repeated ids don't matter.
    """
    short = lambda name: F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    found = _search(documents.select("doc_id", "text"), settings)
    return found.select("document.doc_id", short("base").alias("pii_base"), short("spans").alias("pii_spans"))


def _listed(spans: str) -> Column:
    names = F.array(*(F.lit(k) for k in (*PATTERNS, "term")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitise(documents: DataFrame, settings: DisclosureSettings = DisclosureSettings()) -> DataFrame:
    """The same rows and columns with every span of personal data replaced by its kind, e.g. <EMAIL>.

    Revealing terms are generalised to <NUMBER> or <NAME>. Where spans overlap, the first
    one's kind stands for all. Texts without personal data, null texts too, stay as they are.
    """
    found = _search(documents, settings)
    # Cut into blocks, so that a piece costs no walk from the beginning of the text.
    found = found.withColumn("blocks", F.when(F.size("spans") > 0, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))))
    found = found.withColumn("reach", _running(F.col("spans"), lambda at, s: F.greatest(at, s["end"])))

    def piece(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        own = F.slice("blocks", first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(own, ""), start - first * BLOCK + 1, end - start)

    kinds = F.array(*(F.lit(f"<{k.upper()}>") for k in PATTERNS))

    def replace(s: Column, i: Column) -> Column:
        before = F.coalesce(F.get("reach", i - 1), F.lit(0))
        term = F.when(s["value"].rlike(r"^[0-9]+$"), "<NUMBER>").otherwise("<NAME>")
        return F.when(s["start"] >= before, F.concat(piece(before, s["start"]), F.coalesce(F.get(kinds, s["kind"]), term))).otherwise("")

    rest = piece(F.element_at("reach", -1), F.length("text"))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform("spans", replace), ""), rest)).otherwise(F.col("document.text"))
    return found.select(*(clean.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole `documents` table: counts per kind, and all spans as kind:start:end."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.transform("pii_base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(PATTERNS)
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("pii_base"), 256).alias("base_sha256"), _listed("pii_spans").alias("spans"))
