"""Dealing rows to a fixed number of shards of near equal size, without parting
groups of equal rows.

Groups are packed by best fit, largest first, into bins of a fixed capacity: the
smallest one at which no more bins are needed than there are shards. A balanced
tree of what the bins have left finds the tightest bin that takes a group.

The packing runs over few items, however many groups there are. Groups larger
than a small part of a shard are items of their own; there is only room for a
bounded number of them. The others are pooled into parcels by a hash, most of
them of about that size and some much finer, which fill the gaps. Only the
items' sizes reach the driver, and which shard an item is in is the only thing
sent back, so rows and texts are never shuffled.

A group that is larger than a whole shard cannot stay together. It is cut by its
rows' keys into pieces of about half a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
ITEMS = 256  # a group smaller than this part of a shard is pooled with others
FINE = 16  # one in so many parcels is cut into as many finer ones
ROW_BYTES = 16  # what a document takes besides its text


@dataclass
class _Bin:
    """A node of a tree of bins, ordered by (room, number); ``low`` and ``high``
    never differ by more than one level."""

    room: int
    number: int
    low: _Bin | None = None
    high: _Bin | None = None
    levels: int = 1


def _levels(node: _Bin | None) -> int:
    return node.levels if node else 0


def _balanced(node: _Bin) -> _Bin:
    for near, far in (("low", "high"), ("high", "low")):
        child = getattr(node, near)
        if _levels(child) > _levels(getattr(node, far)) + 1:
            if _levels(getattr(child, far)) > _levels(getattr(child, near)):
                child = _turned(child, far, near)
            setattr(node, near, child)
            return _turned(node, near, far)
    node.levels = 1 + max(_levels(node.low), _levels(node.high))
    return node


def _turned(node: _Bin, near: str, far: str) -> _Bin:
    """The subtree with the child on the ``near`` side on top."""
    top = getattr(node, near)
    setattr(node, near, getattr(top, far))
    node.levels = 1 + max(_levels(node.low), _levels(node.high))
    setattr(top, far, node)
    top.levels = 1 + max(_levels(top.low), _levels(top.high))
    return top


def _added(node: _Bin | None, new: _Bin) -> _Bin:
    if node is None:
        return new
    side = "low" if (new.room, new.number) < (node.room, node.number) else "high"
    setattr(node, side, _added(getattr(node, side), new))
    return _balanced(node)


def _removed(node: _Bin, room: int, number: int) -> _Bin | None:
    if (room, number) == (node.room, node.number):
        if node.low is None or node.high is None:
            return node.low or node.high
        least = node.high
        while least.low:
            least = least.low
        node.room, node.number = least.room, least.number
        node.high = _removed(node.high, least.room, least.number)
    else:
        side = "low" if (room, number) < (node.room, node.number) else "high"
        setattr(node, side, _removed(getattr(node, side), room, number))
    return _balanced(node)


def best_fit(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """The bin of each size, given in falling order; None if they need more
    than ``bins`` bins."""
    tree, opened, placed = None, 0, []
    for size in sizes:
        node, found = tree, None
        while node:
            if node.room >= size:
                node, found = node.low, (node.room, node.number)
            else:
                node = node.high
        if found:
            tree = _removed(tree, *found)
        elif opened == bins or size > capacity:
            return None
        else:
            found, opened = (capacity, opened), opened + 1
        tree = _added(tree, _Bin(found[0] - size, found[1]))
        placed.append(found[1])
    return placed


def packed(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, at about the smallest capacity that ``bins`` bins
    need; above the mean by the largest size, a capacity is always enough."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    falling = [sizes[i] for i in order]
    mean = -(-sum(sizes) // bins)
    low, high = max([mean, *falling[:1]]) - 1, mean + max(falling, default=0)
    placed = best_fit(falling, high, bins)
    while high - low > max(1, mean // 100_000):
        middle = (low + high) // 2
        if found := best_fit(falling, middle, bins):
            placed, high = found, middle
        else:
            low = middle
    bin_of = [0] * len(sizes)
    for i, number in zip(order, placed):
        bin_of[i] = number
    return bin_of


def with_shards(rows: DataFrame, group: Column, size: Column, key: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with a column ``shard``, from 0 on; it replaces one of that name.

    Rows with an equal ``group`` get the same shard, unless they are larger than
    a shard together; then ``key`` tells which of them stay together. ``size``
    is a row's size, 0 or more. Null groups are equal to each other, and so are
    null keys. An empty table gives an empty result."""
    spark = rows.sparkSession
    coded = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != "shard"]).alias("row"), F.xxhash64(group).alias("code"), size.cast("long").alias("size"), F.xxhash64(key).alias("key"))
    groups = coded.groupBy("code").agg(F.sum("size").alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    cells, fine = shards * ITEMS * FINE, shards * ITEMS
    parcels = fine + (cells - fine) // FINE
    large, free = [], parcels
    for code, bytes_ in groups.filter(F.col("size") > total // fine).collect():  # fewer than ``fine`` groups are that large
        cuts = 1 if bytes_ * shards <= total else -(-2 * bytes_ * shards // total)
        large.append((code, free, cuts))
        free += cuts
    # Both tables sent to the executors have a few thousand rows a shard at most.
    placed = coded.join(F.broadcast(spark.createDataFrame(large, "code long, first long, cuts long")), "code", "left")
    cell = F.pmod("code", F.lit(cells))
    parcel = F.when(cell < fine, cell).otherwise(F.lit(fine) + F.floor((cell - fine) / FINE))
    placed = placed.withColumn("item", F.coalesce(F.col("first") + F.pmod("key", "cuts"), parcel))
    sizes = dict(placed.groupBy("item").agg(F.sum("size")).collect())
    shard_of = spark.createDataFrame(list(zip(sizes, packed(list(sizes.values()), shards))), "item long, shard int")
    return placed.join(F.broadcast(shard_of), "item").select("row.*", "shard")


def numbered_within(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``, the place of each row among those with its value of
    ``column``, from 0 on without gaps. Rows are numbered within blocks, so no
    value's rows meet in one task."""
    at = F.monotonically_increasing_id()
    rows = rows.checkpoint().select("*", at.alias("_at"), F.shiftright(at, 33).alias("_block"))  # written, so that rows keep their places
    blocks = rows.groupBy(column, "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(column).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(column, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(column, "_block").orderBy("_at")) - 1
    return rows.withColumn("_within", within).join(blocks, [column, "_block"]).withColumn(name, F.col("_before") + F.col("_within")).drop("_at", "_block", "_before", "_within")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with the shard of each. Equal texts stay together; null
    texts count as empty. Sizes are the texts' bytes and ``ROW_BYTES``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return with_shards(documents, text, F.octet_length(text) + ROW_BYTES, F.col("doc_id"), shards)


def shard_report(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): where each
    document goes. The law is ``bytes``: shards are near equal in size, so
    there is no telling where a document would go if there were one more."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    dealt = shard_documents(documents, shards).select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    return numbered_within(dealt, "shard", "slot").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
