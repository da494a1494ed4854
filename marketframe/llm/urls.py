"""Allow and block web pages by site rules and by mined combinations of URL tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.work import settle, small_or_shuffled

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and segments of the path, marked by where they stand."""
    parts = [F.transform(F.split(text, mark), lambda part, kind=kind: F.concat(F.lit(kind), part)) for kind, text, mark in (("host ", host, r"\."), ("path ", path, "/"))]
    return F.array_except(F.array_distinct(F.concat(*parts)), F.array(F.lit("host "), F.lit("path ")))


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (``host/path`` to verdict) whose host is the page's or a parent of it and whose path begins the page's."""

    def fits(rule: str) -> Column:
        site, _, rest = rule.partition("/")
        return ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def mine_token_rules(labelled: DataFrame, min_support: float, min_confidence: float, job: str) -> DataFrame:
    """``(rule_id, tokens, verdict, confidence, support)`` mined by FP-growth from ``labelled(tokens, verdict)``.

    A combination is dropped if a part of it leads to the same verdict with the same confidence or more.
    """
    baskets = settle(labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items")), job, "baskets")
    if baskets.isEmpty():
        return labelled.sparkSession.createDataFrame([], "rule_id bigint, tokens array<string>, verdict string, confidence double, support double")
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = mined.where(F.col("consequent")[0].startswith("verdict ")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support"
    )
    rules = settle(rules.where(~F.exists("tokens", lambda t: t.startswith("verdict "))).withColumn("rule_id", F.xxhash64("tokens", "verdict")), job, "rules")
    # Rules are compared through the tokens they share, each larger one with those it contains.
    by_token = rules.select("rule_id", "verdict", "confidence", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    part = by_token.select(*[F.col(c).alias(f"part_{c}") for c in ("rule_id", "confidence", "size")], "verdict", "token")
    covered = (
        by_token.join(part, ["token", "verdict"]).where("part_size < size and part_confidence >= confidence")
        .groupBy("rule_id", "part_rule_id").agg(F.count("*").alias("shared"), F.first("part_size").alias("part_size")).where("shared = part_size")
    )
    return rules.join(covered.select("rule_id").distinct(), "rule_id", "left_anti")


def filter_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", min_support: float = 0.005, min_confidence: float = 0.9
) -> DataFrame:
    """``(id, host, path, rule, verdict, confidence)`` of every page.

    A page that a site rule covers gets the rule's verdict.  These verdicts are also the labels from which FP-growth mines URL
    token combinations that nearly always lead to one verdict; pages without a site rule get the verdict of the most
    confident mined combination they contain, the more specific and then the blocking one on a tie, and are allowed if there is none.
    Combinations are found through an inverted index from token to rule.

    A null url or one without ``://`` has an empty host and path and is allowed.  Equal addresses get equal verdicts,
    so repeated rows and null ids are judged like others; an empty table gives an empty result; other columns are ignored.
    """
    job = "filter_urls"
    if not rules:
        raise ValueError("at least one site rule is needed")
    addressed = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule = site_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda found, r: found.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    known = settle(addressed.withColumn("rule", rule).withColumn("verdict", verdict), job, "addressed")
    tokens = url_tokens(F.col("host"), F.col("path")).alias("tokens")
    mined = mine_token_rules(known.where("rule is not null").select(tokens, "verdict"), min_support, min_confidence, job)
    index = settle(mined.select("rule_id", "verdict", "confidence", F.size("tokens").alias("size"), F.explode("tokens").alias("token")), job, "index")

    addresses = known.where("rule is null").select("host", "path").distinct()
    held = addresses.select("host", "path", F.explode(tokens).alias("token")).join(small_or_shuffled(index, 100_000), "token")
    whole = held.groupBy("host", "path", "rule_id").agg(*[F.first(c).alias(c) for c in ("verdict", "confidence", "size")], F.count("*").alias("held")).where("held = size")
    best = F.max(F.struct("confidence", "size", F.col("verdict").alias("mined"))).alias("best")
    chosen = whole.groupBy(F.col("host").alias("mined_host"), F.col("path").alias("mined_path")).agg(best).select("mined_host", "mined_path", "best.mined", "best.confidence")
    same = (F.col("host") == F.col("mined_host")) & (F.col("path") == F.col("mined_path")) & F.col("rule").isNull()
    return known.join(chosen, same, "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"), "confidence"
    )
