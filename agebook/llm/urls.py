"""Allow and block rules for URLs, matched by hashed expressions.

Each address is expanded into its host suffixes and path prefixes. A short
prefix of an expression's SHA-256 finds candidate rules by an equi-join; the
full digest and the rule's whole path then confirm them, and the longest rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agebook.sources.tables import Tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hexadecimal digits of the digest that candidate search compares (4 bytes).
SHORT = 8

SITE_RULES = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for other text."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every host suffix of up to ``labels`` labels with every folder prefix of
    the path of up to ``folders`` slashes, the empty prefix included."""
    suffixes = F.array_distinct(F.array(*[F.substring_index(host, ".", -k) for k in range(1, labels + 1)]))
    whole = [F.concat(F.substring_index(path, "/", k), F.lit("/")) for k in range(1, folders + 1)]
    prefixes = F.array_distinct(F.filter(F.array(F.lit(""), *whole), lambda p: F.startswith(path, p)))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: key, host, path, the deciding rule and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the page's path starts with the rule's path. The
    longest rule wins; of equally long ones the one with the longer host, then
    ``block``. Pages that no rule fits get a null rule and ``default``.

    A null URL, or one without ``://``, has an empty host and path, which no
    rule fits. Repeated pages are each returned; other columns of ``pages`` are
    not read. Rules with a null host or path are ignored.

    Rules look no further into a path than the longest rule path, so pages are
    judged once per distinct host and start of path: a host with a third of
    all pages is one small row by the time it meets the rules.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    reach = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))), F.lit(0)).alias("folders"),
        F.coalesce(F.max(F.length("path")), F.lit(0)).alias("chars"),
    ).first()
    folder = F.regexp_extract("path", "^(.*/)?", 0)
    digests = rules.select(
        F.sha2(F.concat("host", folder), 256).alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
            (F.col("verdict") == "block").alias("blocks"), F.concat("host", "path").alias("rule"), "verdict",
        ).alias("found"),
    ).withColumn("short", F.substring("rule_digest", 1, SHORT))

    placed = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    placed = placed.withColumn("start", F.substring("path", 1, reach["chars"]))
    digest = F.explode(_expressions(F.col("host"), F.col("start"), reach["labels"], reach["folders"]))
    asked = (
        placed.select("host", "start").distinct()
        .select("host", "start", digest.alias("expression"))
        .select("host", "start", F.sha2("expression", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    decided = (
        asked.join(digests, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("start", "rule_path"))
        .groupBy("host", "start").agg(F.max("found").alias("found"))
    )
    return placed.join(decided, ["host", "start"], "left").select(
        key, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def site_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page judged by the site rules."""
    return judge_urls(Tables(spark, folder).pages, spark.sql(SITE_RULES))
