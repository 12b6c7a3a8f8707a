"""Decide on pages by their address: listed rules first, then rules mined from labelled pages.

A listed rule names a host and a path; the longest that fits decides.  Other
addresses are judged by association rules: frequent pattern mining finds the
combinations of address tokens that go with a label, and an inverted index
from token to rule finds the rules whose tokens an address has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label:bad"


@dataclass(frozen=True)
class ListedRule:
    """Allow or block a host with all its subdomains, for paths that start as given."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment; both empty without ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, parts, 1), UPPER, LOWER), F.regexp_extract(whole, parts, 2)


def listed_rule(host: Column, path: Column, rules: tuple[ListedRule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does.  Ties go to the rule listed first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(
            found
        )
    return found


def address_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of an address that can recur: host, host labels, and path words without digits."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.regexp_extract_all(path, F.lit(r"[^/._\-0-9]{2,}"), F.lit(0))
    return F.array_distinct(F.concat(labels, F.transform(words, lambda x: F.concat(F.lit("path:"), F.lower(x)))))


def _merged_tokens(known: DataFrame, least_bad: int) -> DataFrame:
    """The tokens that may be part of a rule: (token, item, bad_share).

    Tokens found on exactly the same pages get one item, as a rule can't tell
    them apart: a path of thirty words that recurs as a whole is one item, not
    a billion combinations.
    """
    sets = known.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))
    marks = [F.xxhash64("tokens").alias("mark_1"), F.xxhash64("tokens", F.lit(1)).alias("mark_2")]
    held = sets.select("n", "n_bad", *marks, F.explode("tokens").alias("token")).groupBy("token")
    pages = [F.bit_xor("mark_1").alias("mark_1"), F.bit_xor("mark_2").alias("mark_2")]
    found = held.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"), *pages).where(F.col("n_bad") >= least_bad)
    item = F.concat_ws(":", "n", "n_bad", "mark_1", "mark_2")
    return found.select("token", item.alias("item"), (F.col("n_bad") / F.col("n")).alias("bad_share"), "n_bad")


def mine_rules(labelled: DataFrame, least_bad: int, min_confidence: float) -> DataFrame:
    """Association rules from tokens to the bad label: (rule_id, tokens, confidence, n_bad).

    labelled has tokens (array of distinct strings) and bad (boolean); rows
    without either are left out.  A rule needs least_bad bad pages (its
    support, alike in tables of any size) and a share of min_confidence bad
    ones among the pages that it fits.  Each element of a rule's tokens lists
    tokens found on the same pages, of which an address needs one.

    A token that makes a rule by itself takes no part in longer ones: they
    would only fit addresses that it fits already.
    """
    known = labelled.where("bad is not null and tokens is not null").select("tokens", "bad")
    merged = written(_merged_tokens(known, least_bad), "address-tokens")
    single = F.col("bad_share") >= min_confidence
    alone = merged.where(single).groupBy("item", F.col("bad_share").alias("confidence"), "n_bad")
    alone = alone.agg(F.sort_array(F.collect_list("token")).alias("group"))
    alone = alone.select(F.array("group").alias("tokens"), "confidence", "n_bad")

    # Pages with the same tokens are looked up once, and each still counts.
    parts = known.select("tokens").distinct().withColumn("token", F.explode("tokens"))
    parts = parts.join(merged.where(~single).select("token", "item"), "token")
    items = parts.groupBy("tokens").agg(F.collect_set("item").alias("items")).where("size(items) > 1")
    basket = F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items"))
    baskets = written(known.join(items, "tokens").select(basket.alias("items")), "address-items")
    n = baskets.count()
    if n < least_bad:
        return _numbered(alone)
    support = (least_bad - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == BAD) & (F.col("support") > support))
    n_bad = F.round(F.col("support") * n).cast("bigint")
    rules = rules.select(F.sort_array("antecedent").alias("rule"), "confidence", n_bad.alias("n_bad"))
    groups = merged.where(~single).groupBy("item").agg(F.sort_array(F.collect_list("token")).alias("group"))
    joint = rules.withColumn("item", F.explode("rule")).join(groups, "item")
    joint = joint.groupBy("rule", "confidence", "n_bad").agg(F.sort_array(F.collect_list("group")).alias("tokens"))
    return _numbered(alone.unionByName(joint.drop("rule")))


def _numbered(rules: DataFrame) -> DataFrame:
    return rules.select(F.xxhash64("tokens").alias("rule_id"), "tokens", "confidence", "n_bad")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct token set that has all tokens of a rule: (tokens, confidence), of its surest rule.

    The index holds each rule under each of its tokens.  A rule fits where one
    token is found of each element that it has.
    """
    sets = addresses.select("tokens").distinct()
    index = rules.select("rule_id", "confidence", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "group"))
    index = index.select("rule_id", "confidence", "n", "place", F.explode("group").alias("token"))
    found = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    held = F.size(F.collect_set("place")).alias("held")
    whole = found.groupBy("tokens", "rule_id", "confidence", "n").agg(held).where("held = n")
    return whole.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, listed: tuple[ListedRule, ...], mined: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and confidence to each row.

    A listed rule decides where one fits; rule names it.  Else the address is
    blocked if a mined rule fits, with the confidence of the surest one, and
    allowed if none does.  Null addresses and those without :// have an empty
    host and path, and are allowed.  Every row is returned, repeated ones too;
    columns of the added names are replaced.
    """
    kept = pages.drop("host", "path", "rule", "verdict", "confidence", "tokens")
    host, path = host_and_path(F.col(url))
    split = kept.withColumns({"host": host, "path": path})
    split = split.withColumn("tokens", address_tokens(F.col("host"), F.col("path")))
    matched = match_rules(split, mined)
    judged = split.join(matched, "tokens", "left")
    judged = judged.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), listed))
    method = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select(
        *kept.columns,
        "host",
        "path",
        F.col("_listed.rule").alias("rule"),
        F.coalesce(F.col("_listed.verdict"), method).alias("verdict"),
        F.when(F.col("_listed").isNull(), F.col("confidence")).alias("confidence"),
    )
