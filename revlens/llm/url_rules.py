"""Judging web addresses by rules, each looked up by its rarest word.

A rule is a regular expression over host and path together with the words that every
address it matches must hold. Each rule is filed under the one of these words that the
fewest addresses hold. An address then fetches the rules filed under its own words, and
only those run their expressions. So most rules cost nothing on most addresses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Addresses that hold no prose worth reading, by what they match and the word they must hold.
USELESS_PAGES = {
    r"(?i)(^|[./-])casino[./-]": "casino",
    r"(?i)(^|[./-])porn[./-]": "porn",
    r"(?i)(^|[./-])xxx[./-]": "xxx",
    r"(?i)/(user/)?login(/|[.][a-z]+\z|\z)": "login",
    r"(?i)/(user/)?signup(/|[.][a-z]+\z|\z)": "signup",
    r"(?i)/cart(/|[.][a-z]+\z|\z)": "cart",
    r"(?i)/checkout(/|[.][a-z]+\z|\z)": "checkout",
    r"(?i)/wp-admin(/|\z)": "admin",
    r"(?i)/cgi-bin/": "cgi",
    r"(?i)[.]exe\z": "exe",
    r"(?i)[.]zip\z": "zip",
}

RULES_SCHEMA = "rule string, verdict string, pattern string, words array<string>"


def lowered(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else the empty string."""
    return F.coalesce(lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the first ``?`` or ``#``; else the empty string."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words_of(address: Column) -> Column:
    """Distinct runs of letters and digits, and the empty word, which every address holds."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(lowered(address), "[^a-z0-9]+")))


def place_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rules such as ``example.org/en/``, with their verdicts.

    Each covers its host and all subdomains, where the path begins with the rule's. A
    rule without a slash covers every path.
    """
    rules = spark.createDataFrame(list(verdicts.items()), "rule string, verdict string")
    quoted = F.concat(F.lit(r"\Q"), F.replace("rule", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole_host = ~F.col("rule").contains("/")
    # An address may go on where the rule's path ends, so a word that ends there may be cut.
    closed = F.when(whole_host, F.col("rule")).otherwise(F.regexp_replace("rule", r"[A-Za-z0-9]+\z", ""))
    return rules.select(
        "rule", "verdict",
        F.concat(F.lit(r"^(?:[^/]*[.])?"), quoted, F.when(whole_host, r"(?:/|\z)").otherwise("")).alias("pattern"),
        words_of(closed).alias("words"))


def pattern_rules(spark: SparkSession, patterns: Mapping[str, str], verdict: str = BLOCK) -> DataFrame:
    """Nameless rules from expressions and the lower-case word that each match must hold."""
    return spark.createDataFrame([(None, verdict, pattern, [word]) for pattern, word in patterns.items()],
                                 RULES_SCHEMA)


def filed_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Rules with the one of their ``words`` that the fewest urls hold, as ``word``."""
    asked = rules.select(F.explode("words").alias("word")).distinct()
    held = urls.select(F.explode(words_of(F.concat("host", "path"))).alias("word"))
    counts = held.join(asked, "word", "left_semi").groupBy("word").agg(F.count("*").alias("urls"))
    by_word = rules.withColumn("word", F.explode("words")).join(counts, "word", "left")
    rarest = F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), F.col("word") == "", "word"))
    return by_word.groupBy("rule", "verdict", "pattern").agg(rarest.alias("word"))


def judged_urls(pages: DataFrame, rules: DataFrame, keep: Iterable[str] = ("page_id",),
                otherwise: str = ALLOW) -> DataFrame:
    """The columns in ``keep``, then host, path, rule and verdict of each row's ``url``.

    Named rules win over nameless ones, then longer names over shorter ones; among equals
    the first name wins, then ``block``. Without any matching rule the verdict is
    ``otherwise``. A url that is null or lacks ``://`` has an empty host and path, which
    only rules for any address match. Each row gives one row, repeated ones too; other
    columns are ignored, and no rows give no rows.
    """
    urls = pages.select(*keep, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    asking = urls.select("host", "path", F.explode(words_of(address)).alias("word"))
    matching = asking.join(filed_rules(rules, urls), "word").where(F.regexp_like(address, F.col("pattern")))
    rank = F.struct(F.col("rule").isNull(), -F.length("rule"), "rule", F.col("verdict") != BLOCK)
    found = matching.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), rank).alias("found"))
    return urls.join(found, ["host", "path"], "left").select(
        *keep, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
