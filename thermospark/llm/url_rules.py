"""Allow and block verdicts for URLs: explicit host and path rules first, then mined association rules.

FP-growth finds the token combinations that are frequent among labelled URLs.
Combinations that point to a block with enough confidence are kept. Each is looked
up by one of its tokens, the one that fewest combinations have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

BLOCKED = "verdict=block"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and the paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def explicit_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of the longest rule that fits and its verdict, or null. The rules are a short list of settings."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of host and path, each marked with where it stands; numbers are left out."""
    words = lambda part, mark: F.transform(
        F.filter(F.split(part, r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.rlike(r"^\p{N}+$")), lambda w: F.concat(F.lit(mark), w)
    )
    return F.array_distinct(F.concat(words(host, "host="), words(F.lower(path), "path=")))


def mine_rules(urls: DataFrame, url: str, blocked: str, min_support: float = 0.001, min_confidence: float = 0.6, min_rows: int = 15) -> DataFrame:
    """Token combinations of labelled URLs that foretell a block: columns ``tokens`` and ``confidence``.

    ``blocked`` names a boolean column; rows where it is null teach nothing. A
    combination must occur in ``min_support`` of the labelled URLs, in
    ``min_rows`` of them at least, and be blocked in ``min_confidence`` of them.
    Of two rules with the same confidence or less, one that contains the other
    adds nothing, and the index drops neither: both match the same URLs. Fewer
    than ``min_rows`` labelled URLs, or none, give no rules.
    """
    known = urls.where(F.col(blocked).isNotNull())
    tokens = url_tokens(url_host(F.col(url)), url_path(F.col(url)))
    baskets = known.select(F.concat(tokens, F.when(F.col(blocked), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    total = known.count()
    if total < min_rows:
        return urls.sparkSession.createDataFrame([], "tokens array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_rows / total), minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(F.col("antecedent").alias("tokens"), "confidence")


def _by_rarest_token(mined: DataFrame) -> DataFrame:
    """Each mined rule's tokens as ``needed``, beside the one of them that fewest rules have as ``token``."""
    rules = stored(mined.select(F.col("tokens").alias("needed")), "mined-rules")  # else they are mined again for the counts
    tokens = rules.select("needed", F.explode("needed").alias("token"))
    rules_with = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return tokens.join(rules_with, "token").groupBy("needed").agg(F.min_by("token", F.struct("n", "token")).alias("token"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], mined: DataFrame, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Host, path, explicit rule and verdict of every URL.

    A URL without an explicit rule is blocked if it holds all tokens of a mined
    rule, else allowed. A null URL, or one without ``://``, has an empty host and
    path and is allowed. Repeated rows are judged alike.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    parts = parts.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    parts = parts.withColumn("found", explicit_rule(F.col("host"), F.col("path"), rules))
    tokens = parts.where(F.col("found").isNull()).select("host", "path", url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    # A semi join stops at the first rule that fits, however many overlap.
    fits = (F.col("u.token") == F.col("r.token")) & (F.size(F.array_except("r.needed", "u.tokens")) == 0)
    held = tokens.select("*", F.explode("tokens").alias("token")).alias("u").join(_by_rarest_token(mined).alias("r"), fits, "left_semi")
    held = held.select("host", "path", F.lit("block").alias("mined")).distinct()
    return parts.join(held, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "mined", F.lit("allow")).alias("verdict"),
    )
