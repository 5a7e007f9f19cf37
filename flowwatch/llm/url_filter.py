"""URL filtering by rules and by character language models.

Rules decide the URLs they fit. For the others, two smoothed variable-order
Markov models over characters, one of the URLs that rules accept and one of
those they reject, are compared: the log-likelihood ratio per character must
reach a threshold calibrated on URLs that the models were not fitted on.

URLs are written in a small alphabet first (digits as ``0``, other signs as
``~``), so there are at most 33 ** 4 different strings of four characters. That
bounds the table of their log ratios, which is sent to every task.

Defined results: a null URL and one without ``://`` have an empty host and path
and fit no rule. With no fitted class, every ratio is 0 and URLs are allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.urls import url_host, url_path

#: (verdict, rule); a rule is a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ORDER = 3  # characters of context at most
BACKOFF = 4.0  # weight of the next shorter context, in observations
ALPHABET = 33
CALIBRATION_SHARE = 5  # one fitted URL in so many calibrates the threshold


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits: its host is the URL's or a parent domain,
    and the URL's path starts with its path."""
    out = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def symbols(host: Column, path: Column) -> Column:
    """Host and path in the models' alphabet, padded for the first contexts."""
    text = F.lower(F.concat(host, path))
    for pattern, sign in ((r"[0-9]", "0"), (r"[^a-z0./-]", "~")):
        text = F.regexp_replace(text, pattern, sign)
    return F.concat(F.lit("^" * ORDER), text, F.lit("$"))


def _grams(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def log_ratios(texts: DataFrame, fitted: DataFrame) -> DataFrame:
    """(gram, ratio) for every string of four characters in ``texts``: the
    log of its last character's probability after the others in the accepted
    model over that in the rejected one.

    ``fitted`` holds (text, accepted). Each context's estimate is its own
    frequencies plus ``BACKOFF`` observations spread as the next shorter
    context says, so long contexts count as far as they have been seen."""
    observed = (
        fitted.select("accepted", F.explode(_grams(F.col("text"))).alias("gram"))
        .groupBy("gram")
        .agg(*[F.sum(F.when(F.col("accepted") == side, 1.0).otherwise(0.0)).alias(f"n{int(side)}") for side in (True, False)])
    )
    grams = texts.select(F.explode(_grams(F.col("text"))).alias("gram")).distinct()
    for side in (1, 0):
        grams = grams.withColumn(f"p{side}", F.lit(1.0 / ALPHABET))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        counts = observed.groupBy(tail.alias("tail")).agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
        context = Window.partitionBy(F.substring("tail", 1, order))
        counts = counts.withColumn("c1", F.sum("n1").over(context)).withColumn("c0", F.sum("n0").over(context))
        contexts = counts.groupBy(F.substring("tail", 1, order).alias("context")).agg(F.first("c1").alias("c1"), F.first("c0").alias("c0"))
        grams = (
            grams.withColumn("tail", tail)
            .withColumn("context", F.substring("tail", 1, order))
            .join(counts.select("tail", "n1", "n0"), "tail", "left")
            .join(contexts, "context", "left")
        )
        for side in (1, 0):
            seen, total = (F.coalesce(F.col(f"{x}{side}"), F.lit(0.0)) for x in "nc")
            grams = grams.withColumn(f"p{side}", (seen + BACKOFF * F.col(f"p{side}")) / (total + BACKOFF))
        grams = grams.select("gram", "p1", "p0")
    return grams.select("gram", F.log(F.col("p1") / F.col("p0")).alias("ratio"))


def score_texts(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """(text, score): the mean log ratio of each distinct text's characters."""
    return (
        texts.select("text")
        .distinct()
        .select("text", F.explode(_grams(F.col("text"))).alias("gram"))
        .join(F.broadcast(ratios), "gram")
        .groupBy("text")
        .agg(F.avg("ratio").alias("score"))
    )


def calibrated_threshold(scores: DataFrame) -> float:
    """The score, in steps of 0.01, from which accepting keeps the highest sum
    of accepted URLs kept and rejected ones dropped, as shares. 0 if either
    class is missing."""
    binned = scores.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 2).alias("from")).agg(
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).alias("good"), F.sum(F.when(F.col("accepted"), 0).otherwise(1)).alias("bad")
    )
    rows = sorted(binned.collect())  # at most 4,001 steps
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return 0.0
    best, at, kept, let_in = -math.inf, 0.0, good, bad
    for i, row in enumerate(rows):
        gain = kept / good - let_in / bad
        middle = (row["from"] + rows[i - 1]["from"]) / 2 if i else row["from"]
        if (gain, -abs(middle)) > (best, -abs(at)):
            best, at = gain, middle
        kept, let_in = kept - row["good"], let_in - row["bad"]
    return at


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row of ``pages``."""
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = (
        pages.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
        .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("text", symbols(F.col("host"), F.col("path")))
    )
    accepted = reduce(lambda out, r: F.when(F.col("rule") == r[1], F.lit(r[0] == "allow")).otherwise(out), rules, F.lit(None).cast("boolean"))
    known = judged.select("text", accepted.alias("accepted")).filter(F.col("accepted").isNotNull())
    held = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    ratios = log_ratios(judged.select("text"), known.filter(~held)).checkpoint()
    scores = score_texts(judged, ratios)
    threshold = calibrated_threshold(known.filter(held).join(scores, "text"))
    return judged.join(scores, "text", "left").select(
        key, "host", "path", "rule",
        F.coalesce(
            F.when(accepted, "allow").when(~accepted, "block"),
            F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block"),
        ).alias("verdict"),
        "score",
    )
