"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, documents are taken in
key order until the source's word budget is spent, and a budget above the
source's size repeats the whole source first. Only one place per source has to
be found, the *cut*: prefix sums over key ranges find the range that holds it,
and a second prefix sum inside that range finds the document. So a source
holding most of the corpus is never sorted in one task, and applying the mix is
a comparison of each document's key with its source's cut.

Defined results: a null text has size 0, a null source is a source of its own
that sorts last, documents of size 0 are never taken, rows that repeat a
doc_id share its key, and empty tables give empty mixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 11
RANGE_BITS = 12  # 4,096 key ranges in each source
FEW_SOURCES = 100_000  # whose cuts fit in every task
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null is 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, seed: int = SEED) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)  # never negative, so ranges keep its order


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, key) of every document, written once so that the
    texts are read once."""
    return documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), random_key(F.col("doc_id")).alias("key")
    ).checkpoint()


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Adds ``target`` words to (source, source_size) rows, one per source.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``max_epochs`` times its source's size, and the excess goes to the
    others by weight. With sources sorted by size over weight, the stopped ones
    come first, so one running sum finds the common level of the others."""
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    before = Window.orderBy("__ratio", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("__most").over(before), F.lit(0.0))
    weight_left = F.sum("__weight").over(everything) - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
        .withColumn("__most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("__ratio", F.col("__most") / F.col("__weight"))
        .withColumn("__level", left / weight_left)
        .withColumn("__level", F.min(F.when(F.col("__level") <= F.col("__ratio"), F.struct("__ratio", "__level"))).over(everything)["__level"])
        .withColumn("target", F.least(F.col("__most"), F.coalesce(F.col("__weight") * F.col("__level"), F.col("__most"))))
        .select("source", "source_size", "target")
    )


def mixture_cuts(sizes: DataFrame, **targets) -> DataFrame:
    """One row per source: its size and target, the whole ``epochs`` it takes,
    and the key and id of the document at which the last part ends, of which
    ``cut_words`` words still belong to the budget."""
    key_range = F.shiftright("key", 63 - RANGE_BITS)
    ranges = sizes.groupBy("source", key_range.alias("range")).agg(F.sum("size").alias("words"))
    plan = (
        source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("p.source").alias("source"), "range", "before", "rest")
    )
    within = Window.partitionBy("s.source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sizes.alias("s")
        .join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (key_range == F.col("e.range")))
        .withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .filter((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("size")))
        .select(
            F.col("s.source").alias("source"),
            F.struct("key", "doc_id").alias("cut"),
            (F.col("rest") - F.col("start")).alias("cut_words"),
        )
    )
    return (
        plan.alias("p")
        .join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "source_size", "target", "epochs", "cut", "cut_words")
    )


def beside_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Adds the cut of its source to every row, as ``__mix``. No task gets all
    rows of a source: the cuts of few sources go to every task, and those of
    many sources to ``SALTS`` places, among which a source's rows are dealt."""
    cuts = cuts.select(F.col("source").alias("__source"), F.struct("source_size", "target", "epochs", "cut", "cut_words").alias("__mix")).checkpoint()
    same = F.col("source").eqNullSafe(F.col("__source"))
    if cuts.count() <= FEW_SOURCES:
        return rows.join(F.broadcast(cuts), same).drop("__source")
    cuts = cuts.withColumn("__place", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("__salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return rows.join(cuts, same & (F.col("__salt") == F.col("__place"))).drop("__source", "__place", "__salt")


def taken_words(size: Column, doc_id: Column, key: Column) -> Column:
    """Words that the mix takes of a document standing beside its source's cut."""
    place, cut = F.struct(key.alias("key"), doc_id.alias("doc_id")), F.col("__mix.cut")
    part = F.when(place < cut, size).when(place == cut, F.least(size, F.col("__mix.cut_words"))).otherwise(F.lit(0))
    return (F.col("__mix.epochs") * size + part).cast("long")


def mix_report(documents: DataFrame, **targets) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document."""
    sizes = document_sizes(documents)
    return beside_cuts(sizes, mixture_cuts(sizes, **targets)).select(
        "doc_id", "size", "__mix.source_size", "__mix.target", taken_words(F.col("size"), F.col("doc_id"), F.col("key")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **targets) -> DataFrame:
    """The mix itself, with the columns of ``documents``: each row as many
    times as the mix reads it. The document at a source's cut is kept whole."""
    cuts = mixture_cuts(document_sizes(documents), **targets)
    place = F.struct(random_key(F.col("doc_id")).alias("key"), F.col("doc_id").alias("doc_id"))
    last = (place < F.col("__mix.cut")) | ((place == F.col("__mix.cut")) & (F.col("__mix.cut_words") > 0))
    times = F.col("__mix.epochs") + F.when(last, 1).otherwise(0)
    return (
        beside_cuts(documents.filter(word_count(F.col("text")) > 0), cuts)
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
        .select(*[F.col(f"`{name}`") for name in documents.columns])
    )
