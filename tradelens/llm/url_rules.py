"""Allow and block rules for URLs, matched by host suffix and path prefix.

A rule names a host and a path and fits every URL whose host is that host or a
subdomain and whose path starts with the rule's path. Each URL is expanded
into the host suffixes and path prefixes that a rule could name; these join
the rules on the first eight hex digits of their SHA-256 digests, and the full
digest and the rest of the path decide. The longest fitting rule wins.

Expansions go no deeper than the deepest rule, so a URL with thousands of dots
or slashes stays cheap. Up to ``FEW_RULES`` are sent to every task, so expanded
URLs are not shuffled before they meet them; more are joined by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_DIGEST = 8
FEW_RULES = 50_000  # about 10 MB


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to and with its last slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """The verdict on every URL: ``(id_col, host, path, rule, verdict)``, one row per input row.

    ``rules`` has ``(host, path, verdict)``; of two rules of the same length the
    longer host wins, and of equal rules ``block``. Rules without a host are
    ignored. A URL that no rule fits gets a null rule and the ``default``
    verdict; that holds for null URLs and those without ``://``, whose host and
    path are empty. Other columns of ``pages`` are ignored.
    """
    named = rules.where(F.length("host") > 0).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    )
    digest = F.sha2(F.concat("rule_host", _folder(F.col("rule_path"))), 256)
    named = named.select("*", digest.alias("rule_digest"), F.substring(digest, 1, SHORT_DIGEST).alias("short"))
    labels, slashes, n_rules, chars = named.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1), F.count("*"),
        F.max(F.length("rule_host") + F.length("rule_path")),
    ).first()
    if n_rules <= FEW_RULES and (chars or 0) <= 2000:
        named = F.broadcast(named)

    urls = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("row", F.monotonically_increasing_id())
    parts, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
        lambda n: F.concat_ws(".", F.slice(parts, -n, n)),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders) - 1, F.lit(slashes or 0))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.concat_ws("/", F.slice(folders, 1, n)), F.lit("/"))),
    )
    expanded = (
        urls.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGEST))
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(
        F.when(fits, F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict").alias("v"), rule.alias("r")))
    )
    return (
        expanded.join(named, "short", "left")
        .groupBy("row", id_col, "host", "path")
        .agg(best.alias("best"))
        .select(
            id_col,
            "host",
            "path",
            F.col("best.r").alias("rule"),
            F.coalesce("best.v", F.lit(default)).alias("verdict"),
        )
    )
