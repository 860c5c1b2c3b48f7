"""Allow and block rules for URLs, matched by hashed expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX_BYTES = 4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path: what follows the first ``://``, up to the path and up to the query. Both empty without one."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit their host and its subdomains where the
    URL's path starts with the rule's. The longest rule wins, then the one with
    the longer host, then ``block``. Without a rule the verdict is ``default``.

    Each distinct URL is expanded into its host's suffixes times its path's
    prefixes (no longer than rules have them). The expressions meet the
    rules on the first bytes of their digests, and the whole digest confirms.
    Repeated URLs are judged once, so a URL or host that fills a third of the
    pages stays cheap.

    A null URL has an empty host and path and no rule. Rules with a null host
    or path are ignored. Repeated rows are judged each.
    """
    digest = lambda host, path: F.unhex(F.sha2(F.concat(host, path), 256))
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), F.col("verdict") == "block", F.concat("host", "path").alias("rule"), F.col("verdict").alias("verdict")).alias("rank"),
        digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.length("path").alias("n"),
        F.size(F.split("host", r"\.")).alias("labels"),
    )
    # Distinct lengths of rule paths and hosts: no more than the longest rule has characters.
    found = rules.select("n", "labels").distinct().collect()
    lengths, most_labels = sorted({r.n for r in found}), max((r.labels for r in found), default=0)

    host, path = split_url(F.coalesce("url", F.lit("")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expressions = (
        judged.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
        .select("host", "path", digest(F.col("suffix"), F.col("prefix")).alias("digest"))
    )
    short = lambda c: F.substring(c, 1, HASH_PREFIX_BYTES)
    # Rules with one prefix are one row, so the join sees the prefix alone.
    by_prefix = rules.groupBy(short(F.col("rule_digest")).alias("short")).agg(F.collect_list(F.struct("rule_digest", "rank")).alias("rules"))
    hits = expressions.join(by_prefix, short(F.col("digest")) == F.col("short"))
    confirmed = hits.select("host", "path", F.explode(F.filter("rules", lambda r: r["rule_digest"] == F.col("digest"))).alias("hit"))
    best = confirmed.groupBy("host", "path").agg(F.max("hit.rank").alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
