"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors get one more component that makes them equally long, so the largest
inner product is the smallest distance. Centroids are fitted on a bounded
sample, with a price on full clusters that keeps them balanced. Every vector
stands in the list of its nearest centroid, and one near a boundary also in
those of the other centroids about as near. A query walks a graph of centroids
held in memory, takes the lists whose centroids are not much farther than the
nearest, and compares itself with all vectors there. If its nearest list holds
too few vectors for an answer, as that of a small group apart from the rest may,
the query also reads the next nearest lists until there are enough.

Neighbouring lists form regions of bounded size, and a large list is spread over
several. A task compares one region with a block of the queries that read lists
there, and returns the best ``k`` of the whole region for each query. Of equal
vectors only the first ``k + 1`` can be in an answer, so no others are compared.

Vectors take no part if they are null, zero, hold null or non-finite
components, or differ in length from most. Rows that repeat a vec_id count as
one candidate. A table without usable vectors gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
LIST_VECTORS = 400  # aimed at, as far as the sample allows
SAMPLE_VECTORS = 20_000
SAMPLE_PER_LIST = 10
COPY_RATIO = 1.03  # a vector also stands in lists this much farther than its nearest
LIST_COPIES = 4
PROBE_RATIO = 1.2  # a query reads lists this much farther than its nearest
GRAPH_LINKS = 16
BEAM = 64
REGION_VECTORS = 100_000
BLOCK_QUERIES = 1_000
QUERIES_AT_ONCE = 256


def usable_vectors(vectors: DataFrame, key: str, vector: str, is_query: Column) -> DataFrame:
    """(id, v, asked) of the vectors that take part."""
    found = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asked")).filter("id is not null")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.filter(finite & F.exists("v", lambda x: x != 0))
    length = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("v") == (length["n"] if length else 0))


class Centroids:
    """Balanced cluster centres and the graph that searches them."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        self.longest = longest
        self.held = np.zeros(lists, np.int64)  # vectors that are nearest to each centre
        points = self.lift(sample)
        self.centres = points[random.choice(len(points), lists, replace=False)]
        price = np.zeros(lists)
        for _ in range(12):
            away = self.squares(points)
            own = (away + price).argmin(axis=1)
            counts = np.bincount(own, minlength=lists)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, points)
            filled = counts > 0
            self.centres[filled] = sums[filled] / counts[filled, None]
            price += 0.05 * away.min(axis=1).mean() * (counts * lists / len(points) - 1)
        links = min(GRAPH_LINKS, lists)
        near = self.squares(self.centres).argsort(axis=1)[:, :links]
        self.graph = np.hstack([near, random.integers(0, lists, (lists, 4))])

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def squares(self, points: np.ndarray) -> np.ndarray:
        away = (points**2).sum(axis=1)[:, None] - 2 * points @ self.centres.T + (self.centres**2).sum(axis=1)
        return np.maximum(away, 0)

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, list, whether it is the nearest) of each place where a
        vector stands."""
        away = np.sqrt(self.squares(self.lift(vectors)))
        order = away.argsort(axis=1)[:, :LIST_COPIES]
        ranked = np.take_along_axis(away, order, axis=1)
        row, col = np.nonzero(ranked <= COPY_RATIO * ranked[:, :1])
        return row, order[row, col], col == 0

    def lists_for(self, query: np.ndarray, least: int) -> np.ndarray:
        """The lists that a query reads: a best-first walk over the graph goes
        on while it finds centres within the ratio or among the nearest. They
        hold ``least`` vectors together, or all there are."""
        point = np.append(query, 0.0)
        seen = {0}
        found = [(float(np.linalg.norm(self.centres[0] - point)), 0)]
        ahead, near = list(found), [-found[0][0]]
        while ahead:
            away, at = heapq.heappop(ahead)
            if len(near) == BEAM and away > -near[0] and away > PROBE_RATIO * min(found)[0]:
                break
            new = [int(n) for n in self.graph[at] if n not in seen]
            new = list(dict.fromkeys(new))
            if not new:
                continue
            seen.update(new)
            for d, n in zip(np.linalg.norm(self.centres[new] - point, axis=1).tolist(), new):
                found.append((d, n))
                heapq.heappush(ahead, (d, n))
                (heapq.heappush if len(near) < BEAM else heapq.heappushpop)(near, -d)
        nearest, at = min(found)
        if self.held[at] >= least:
            return np.array([n for d, n in found if d <= PROBE_RATIO * nearest])
        away = np.linalg.norm(self.centres - point, axis=1)
        order = away.argsort()
        enough = min(np.searchsorted(self.held[order].cumsum(), least), len(order) - 1)
        return np.flatnonzero(away <= PROBE_RATIO * away[order[enough]])


def _matrix(lists: pa.Array) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class Regions:
    """Which lists stand together. Lists are laid out one after another along
    the axis in which centres differ most, and cut every ``REGION_VECTORS``."""

    def __init__(self, centres: np.ndarray, held: np.ndarray) -> None:
        middle = centres - centres.mean(axis=0)
        order = (middle @ np.linalg.eigh(middle.T @ middle)[1][:, -1]).argsort()
        end = held[order].cumsum()
        self.first, last = np.zeros(len(held), np.int64), np.zeros(len(held), np.int64)
        self.first[order] = (end - held[order]) // REGION_VECTORS
        last[order] = np.maximum(end - 1, 0) // REGION_VECTORS
        self.parts = np.maximum(last - self.first, 0) + 1

    def of_vectors(self, ids: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """The one region for each vector in a list."""
        mixed = (ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[lists] + mixed.astype(np.int64) % self.parts[lists]

    def of_queries(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``lists``, region) of all regions that hold the lists."""
        parts = self.parts[lists]
        at = np.repeat(np.arange(len(lists)), parts)
        return at, self.first[lists][at] + np.arange(len(at)) - np.repeat(parts.cumsum() - parts, parts)


def _by_region(batch: pa.RecordBatch, row: np.ndarray, region: np.ndarray, lists: np.ndarray) -> pa.RecordBatch:
    """One row for each row of ``batch`` and region, with its lists there."""
    order = np.lexsort((region, row))
    row, region = row[order], region[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(region) != 0)])) if len(row) else row
    part = batch.take(pa.array(row[new]))
    together = pa.ListArray.from_arrays(pa.array([*new, len(row)], pa.int32()), pa.array(lists[order], pa.int32()))
    return pa.RecordBatch.from_arrays([part.column("id"), part.column("v"), pa.array(region[new]), together], ["id", "v", "region", "lists"])


def _members(lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """The rows that each list occurs in."""
    lists = lists.combine_chunks()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    flat = lists.flatten().to_numpy()
    order = flat.argsort(kind="stable")
    names, starts = np.unique(flat[order], return_index=True)
    return dict(zip(names.tolist(), np.split(row[order], starts[1:])))


def nearest_in_region(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest for each query among the vectors of the lists that it
    reads, ties to the smaller id. Scores add the products in component order,
    so equal vectors score equally wherever they stand."""
    out = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
    if not (queries.num_rows and vectors.num_rows):
        return out[0]
    v, v_ids, standing = _matrix(vectors.column("v")), vectors.column("id").to_numpy(), _members(vectors.column("lists"))
    for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
        some = queries.slice(at, QUERIES_AT_ONCE)
        q, q_ids = _matrix(some.column("v")), some.column("id").to_numpy()
        floor = np.full(len(q), -np.inf)  # k vectors of one list are at least as near
        pairs, roughs = [], []
        for name, readers in _members(some.column("lists")).items():
            members = standing.get(name)
            if members is None:
                continue
            rough = q[readers] @ v[members].T
            rough[q_ids[readers, None] == v_ids[None, members]] = -np.inf
            if len(members) >= k:
                floor[readers] = np.maximum(floor[readers], np.partition(rough, len(members) - k, axis=1)[:, len(members) - k])
            row, col = np.nonzero((rough >= _slack(floor[readers])[:, None]) & np.isfinite(rough))
            pairs.append(readers[row] * len(v) + members[col])
            roughs.append(rough[row, col])
        if not pairs:
            continue
        pair, first = np.unique(np.concatenate(pairs), return_index=True)
        rough, row, col = np.concatenate(roughs)[first], pair // len(v), pair % len(v)
        order = np.lexsort((-rough, row))
        starts = np.searchsorted(row[order], np.arange(len(q) + 1))
        last = np.minimum(starts[:-1] + k, starts[1:]) - 1
        least = np.where(last >= starts[:-1], rough[order][np.maximum(last, 0)], -np.inf)
        near = rough >= _slack(least)[row]
        row, col = row[near], col[near]
        score = np.zeros(len(row))
        for c in range(q.shape[1]):
            score += q[row, c] * v[col, c]
        order = np.lexsort((v_ids[col], -score, row))
        row, col, score = row[order], col[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append(pa.table({"query_id": q_ids[row[best]], "vec_id": v_ids[col[best]], "score": score[best]}))
    return pa.concat_tables(out)


def _slack(score: np.ndarray) -> np.ndarray:
    """A little less than ``score``: matrix products round in another order."""
    return score - 1e-9 * (1 + np.abs(np.where(np.isfinite(score), score, 0)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest
    inner product found for each row of ``vectors`` that ``is_query`` picks."""
    usable = usable_vectors(vectors, key, vector, is_query)
    asked = usable.filter("asked").select("id", "v").dropDuplicates(["id"])
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    compared = usable.select("id", "v").dropDuplicates(["id"]).withColumn("copy", first).filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    size = compared.agg(F.count("*").alias("n"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).first()
    if not size["n"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r["v"] for r in compared.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).collect()])
    centroids = Centroids(sample, max(1, min(size["n"] // LIST_VECTORS, len(sample) // SAMPLE_PER_LIST)), size["longest"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                yield batch.slice(at, 2_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, nearest = np.zeros((2, len(centroids.held)), np.int64)
        for part in parts(batches):
            _, lists, own = centroids.lists_of(_matrix(part.column("v")))
            rows += np.bincount(lists, minlength=len(rows))
            nearest += np.bincount(lists[own], minlength=len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows), pa.array(nearest)], ["list", "n", "nearest"])

    counted = compared.mapInArrow(count, "list long, n long, nearest long").groupBy("list").agg(F.sum("n").alias("n"), F.sum("nearest").alias("nearest"))
    counted = np.array(sorted(counted.collect()), np.int64)  # no more lists than the sample allows
    centroids.held = counted[:, 2]
    regions = Regions(centroids.centres, counted[:, 1])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            row, lists, _ = centroids.lists_of(_matrix(part.column("v")))
            yield _by_region(part, row, regions.of_vectors(part.column("id").to_numpy()[row], lists), lists)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [centroids.lists_for(q, k + 1) for q in _matrix(part.column("v"))]  # one may be the query itself
            row, lists = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
            at, region = regions.of_queries(lists)
            yield _by_region(part, row[at], region, lists[at])

    columns = "id long, v array<double>, region long, lists array<int>"
    reading = asked.mapInArrow(read, columns).checkpoint()
    blocks = reading.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # one row for each REGION_VECTORS vectors
    left = reading.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    right = compared.mapInArrow(post, columns).join(blocks, "region").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = (
        left.groupBy("region", "block")
        .cogroup(right.groupBy("region", "block"))
        .applyInArrow(lambda q, v: nearest_in_region(q, v, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
