"""Filter URLs by rules, and where no rule applies by a character language-model ratio.

The URLs that rules accept and reject train two smoothed variable-order Markov models. A URL
that no rule covers is judged by the difference of its log-likelihoods under both, divided by
its length and calibrated on labelled URLs that did not train the models. Both models are one
table of n-grams and their weights, which the n-grams of the URLs are joined to.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qcgate.llm.storage import stored

#: Host and path prefix, and the verdict on URLs below them.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


@dataclass(frozen=True)
class UrlModelSettings:
    """`order`: longest context in characters.

    `discount` is taken from every count and given to the next shorter context. One labelled URL
    in `held_out` calibrates instead of training.
    """

    order: int = 5
    discount: float = 0.5
    held_out: int = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits a host or its parent domain and the start of the path."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in reversed(longest_first):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        named = F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, named).otherwise(out)
    return out


def _places(urls: DataFrame, first: int, longest: int) -> DataFrame:
    """One row for every character n-gram of `address` that ends at the character `first` or behind it."""
    ends = F.explode(F.sequence(F.lit(first), F.length("address"))).alias("end")
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.col("end"), F.lit(longest)))).alias("size")
    gram = F.substring(F.col("address"), F.col("end") - F.col("size") + 1, F.col("size")).alias("gram")
    others = [c for c in urls.columns if c != "address"]
    return urls.where(F.length("address") >= first).select("*", ends).select("*", sizes).select(*others, gram)


def gram_weights(urls: DataFrame, settings: UrlModelSettings) -> tuple[DataFrame, float] | None:
    """What each n-gram adds to the log-likelihood ratio of a URL, and what each character adds.

    `urls` has address, rejected and n. None without n-grams of both verdicts. In a model, a
    character costs the log of its chance behind the longest context it was seen in, plus the
    discounts of the longer contexts. That is a sum over all n-grams ending there: each known
    context adds its discount, and each known n-gram takes that back and adds what it changes
    in the chance. So the ratio of two models is a sum of one weight per n-gram.
    """
    counts = _places(urls, 2, settings.order + 1).groupBy("rejected", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")))
    backoff = (settings.discount * F.count("*") / F.sum("n")).alias("backoff")
    contexts = stored(counts.groupBy("rejected", "context").agg(F.sum("n").alias("total"), backoff))
    start = {r["rejected"]: math.log(r["backoff"]) for r in contexts.where("context = ''").collect()}
    if len(start) < 2:
        return None
    sign = F.when(F.col("rejected"), -1.0).otherwise(1.0)
    weights = contexts.where("context != ''").select(F.col("context").alias("gram"), (sign * F.log("backoff")).alias("weight"))
    known = counts.join(contexts, ["rejected", "context"])
    shorter = None
    for size in range(1, settings.order + 2):
        own = known.where(F.length("gram") == size).withColumn("ending", F.expr("substring(gram, 2)"))
        own = own.withColumn("below", F.lit(1 / 256)) if shorter is None else own.join(shorter, ["rejected", "ending"])
        chance = (F.col("n") - settings.discount) / F.col("total") + F.col("backoff") * F.col("below")
        own = stored(own.select("rejected", "gram", "backoff", "below", chance.alias("chance")))
        change = F.log("chance") - F.log("below") - F.log("backoff")
        weights = weights.union(own.select("gram", (sign * change).alias("weight")))
        shorter = own.select("rejected", F.col("gram").alias("ending"), F.col("chance").alias("below"))
    return stored(weights.groupBy("gram").agg(F.sum("weight").alias("weight"))), start[False] - start[True]


def likelihood_ratios(addresses: DataFrame, weights: DataFrame, each: float, settings: UrlModelSettings) -> DataFrame:
    """Log-likelihood ratio per character of every distinct address: (address, d)."""
    numbered = stored(addresses.select("address").distinct().withColumn("number", F.monotonically_increasing_id()))
    sums = _places(numbered, 1, settings.order + 1).join(weights, "gram", "left")
    sums = sums.groupBy("number").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("sum"))
    return stored(numbered.join(sums, "number").select("address", (F.col("sum") / (F.length("address") - 1) + each).alias("d")))


def _calibrate(binned: pd.DataFrame) -> tuple[float, float]:
    """Slope and offset that turn score differences into log odds, with both verdicts weighing the same."""
    if binned["rejected"].nunique() < 2:
        return 1.0, 0.0
    x = np.stack([binned["d"].to_numpy(float), np.ones(len(binned))])
    weight = (binned["n"] / binned.groupby("rejected")["n"].transform("sum")).to_numpy(float)
    accepted = 1.0 - binned["rejected"].to_numpy(float)
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        bend = (x * (weight * p * (1 - p))) @ x.T + np.eye(2) * 1e-3
        fit = fit + np.linalg.solve(bend, x @ (weight * (accepted - p)) - 1e-3 * fit)
    return float(fit[0]), float(fit[1])


def filter_urls(pages: DataFrame, rules=RULES, settings: UrlModelSettings = UrlModelSettings()) -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict (allow or block) and log_odds.

    `pages` has `page_id` and `url`; other columns are ignored. The longest fitting rule
    decides and is returned as text, and log_odds is null then. Elsewhere the language-model
    ratio decides. A null URL or one without `://` has an empty host and path and is blocked.
    When rules give examples of one verdict only, or none, the other URLs are allowed.
    Every labelled URL is counted; repeated URLs count as often as they appear.
    """
    host, path = url_parts(pages["url"].cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("hit", _matching_rule(F.col("host"), F.col("path"), rules))
    address = F.concat(F.lit("\x02"), "host", "path", F.lit("\x03"))
    labelled = parts.where("hit is not null").select(address.alias("address"), (F.col("hit.verdict") == "block").alias("rejected"))
    labelled = labelled.groupBy("address", "rejected").agg(F.count("*").alias("n"))
    held = F.pmod(F.xxhash64("address"), F.lit(settings.held_out)) == 0
    model = gram_weights(labelled.where(~held), settings)
    open_case = F.col("hit").isNull() & (F.col("host") != "")
    if model is None:
        judged = parts.withColumn("log_odds", F.when(open_case, F.lit(1.0)))
    else:
        asked = parts.where(open_case).select(address.alias("address")).union(labelled.where(held).select("address"))
        ratios = likelihood_ratios(asked, *model, settings)
        binned = labelled.where(held).join(ratios, "address").groupBy(F.round("d", 2).alias("d"), "rejected").agg(F.sum("n").alias("n"))
        slope, offset = _calibrate(binned.toPandas())
        judged = parts.withColumn("address", F.when(open_case, address)).join(ratios, "address", "left")
        judged = judged.withColumn("log_odds", F.col("d") * slope + offset)
    verdict = F.when(F.col("log_odds") >= 0, "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", verdict).alias("verdict"), "log_odds"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the URLs of the whole `pages` table."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
