"""Site-relative removal of boilerplate lines.

A line is boilerplate on a host when more than a given share of the host's
pages contain it. Menus, footers and banners go, while a line that many hosts
share but each rarely uses stays.

Lines travel between tasks as 128-bit digests. Each page sends a line once, and
pages are counted before the exchange, so a line that stands on every page of a
large host adds one row per task. Page texts are joined with the digests to
drop, not with all their lines.

Defined results: null text has no lines and becomes an empty text; blank lines
are dropped; a line on fewer than ``min_pages`` pages of its host stays, whatever
its share, so small hosts keep their own text; white space around a line
doesn't count; a null host is a host of its own; rows that repeat a page id are
counted as pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.urls import url_host

MAX_SHARE = 0.1
MIN_PAGES = 3
BLANKS = " \t\v\f"


def html_text(html: Column) -> Column:
    """The text of a page, one line per element, without scripts, styles and
    comments."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "\n")
    return F.regexp_replace(bare, r"<[^>]*>", "\n")


def text_lines(text: Column) -> Column:
    trimmed = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\r\n]+"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.filter(trimmed, lambda line: line != "")


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def boilerplate_lines(lines: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, digest, share) of the lines to drop, from (host, digests) rows
    that hold each page's distinct lines."""
    totals = lines.groupBy("host").agg(F.count("*").alias("host_pages"))
    counts = lines.select("host", F.explode("digests").alias("digest")).groupBy("host", "digest").agg(F.count("*").alias("pages"))
    return (
        counts.filter(F.col("pages") >= min_pages)
        .alias("c")
        .join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host")))
        .withColumn("share", F.col("pages") / F.col("host_pages"))
        .filter(F.col("share") > max_share)
        .select("c.host", "digest", "share")
    )


def drop_boilerplate(
    pages: DataFrame, key: str, host: Column, text: Column, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(key, host, n_lines, n_removed, text) for every row of ``pages``."""
    split = pages.select(F.col(key).alias("page"), host.alias("host"), text_lines(text).alias("lines"))
    digests = split.select("page", "host", F.array_distinct(F.transform("lines", _digest)).alias("digests")).checkpoint()
    found = boilerplate_lines(digests, max_share, min_pages)
    hits = (
        digests.select("page", "host", F.explode("digests").alias("digest"))
        .alias("l")
        .join(found.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.digest") == F.col("f.digest")))
        .groupBy("page", "l.host")
        .agg(F.collect_set("l.digest").alias("drop"))
    )
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("drop", F.array().cast("array<binary>")), _digest(line)))
    return (
        split.alias("s")
        .join(hits.alias("h"), F.col("s.page").eqNullSafe(F.col("h.page")) & F.col("s.host").eqNullSafe(F.col("h.host")), "left")
        .withColumn("kept", kept)
        .select(
            F.col("s.page").alias(key),
            F.col("s.host").alias("host"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_removed"),
            F.array_join("kept", "\n").alias("text"),
        )
    )


def drop_page_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``drop_boilerplate`` for a table of (page_id, url, html)."""
    return drop_boilerplate(pages, "page_id", url_host(F.col("url")), html_text(F.col("html")), max_share, min_pages)
