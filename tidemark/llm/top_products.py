"""Exact search for the greatest inner products, with vectors in buckets by length.

No product of two vectors exceeds the product of their lengths.  All vectors are therefore sorted by length
into buckets, and once ``k`` good products of a query are known, buckets whose longest vector is too short for
a better one never see the query.  Inside a bucket, the smallest product still wanted gives a local threshold on
the cosine, which limits either how short a vector may be or how far it may lie from the query on the query's
greatest coordinate.  Each query takes the limit that leaves less work; products of what remains are computed
in whole numbers, so results equal those of comparing everything.

Queries and buckets meet in blocks of bounded size, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored

BUCKET_ROWS = 65_536
LEAST_BUCKETS = 32
"""A bucket holds at most about ``BUCKET_ROWS`` vectors; smaller tables are still cut into this many, to spread the work."""

QUERY_BLOCK = 65_536
"""About so many queries meet a bucket in one task."""

FIRST_LOOK = 8_192
"""Of the longest vectors, so many are compared with every query first, to know what a product must reach."""

COORDINATE_COST = 12
"""Picking single vectors by a coordinate costs about this many times a product within a dense block."""

LONGEST = 2.0 ** 31
"""Longer vectors have products that no 64-bit number holds."""

_SLACK = 1e-6


def rows_of(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, the shorter ones filled with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if len(values) == width * len(sizes):
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``vector`` (each component times ``scale``, rounded down) and ``length`` of the usable vectors."""

    def convert(batches):
        for batch in batches:
            batch = batch.filter(pa.compute.and_(batch.column(0).is_valid(), batch.column(1).is_valid()))
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            with np.errstate(over="ignore"):
                length = np.sqrt(np.bincount(owner, values * values, len(sizes)))
            good = length < LONGEST
            whole = values[good[owner]].astype(np.int32)
            offsets = np.r_[0, np.cumsum(sizes[good])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole)),
                 pa.array(length[good])], ["vec_id", "vector", "length"])

    return vectors.mapInArrow(convert, "vec_id long, vector array<int>, length double")


def products(queries: np.ndarray, vectors: np.ndarray, greatest: float) -> np.ndarray:
    """Exact inner products of all rows; none, nor any part of its sum, exceeds ``greatest``."""
    width = min(queries.shape[1], vectors.shape[1])
    kind = np.float32 if greatest < 2 ** 24 else np.float64 if greatest < 2 ** 53 else np.int64
    return queries[:, :width].astype(kind) @ vectors[:, :width].astype(kind).T


class Bucket:
    """Vectors of similar length that are searched together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self._by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors' coordinates at ``at``, scaled to length 1 and sorted, and whose they are."""
        if at not in self._by_coordinate:
            scaled = self.vectors[:, at] / np.maximum(self.lengths, 1)
            order = np.argsort(scaled, kind="stable")
            self._by_coordinate[at] = scaled[order], order
        return self._by_coordinate[at]

    def within_coordinate(self, query: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Vectors that may reach the product ``least`` by the query's greatest coordinate; None if that limits nothing."""
        width = min(len(query), self.vectors.shape[1])
        reach = length * self.lengths[0]
        if not width or least <= 0 or not reach:
            return None
        at = int(np.argmax(np.abs(query[:width])))
        angle = np.arccos(np.clip(query[at] / length, -1, 1))
        spread = np.arccos(min(least / reach, 1.0))
        scaled, whose = self.by_coordinate(at)
        low = np.searchsorted(scaled, np.cos(min(angle + spread, np.pi)) - _SLACK)
        high = np.searchsorted(scaled, np.cos(max(angle - spread, 0.0)) + _SLACK, "right")
        return whose[low:high]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, lengths: np.ndarray, least: np.ndarray,
               last_id: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of its best ``k`` vectors that rank no lower than ``last_id`` with a product of ``least``."""
        floor = np.where(least > 0, least / np.maximum(lengths, 1) * (1 - _SLACK), 0)
        long_enough = np.searchsorted(-self.lengths, -floor, "right")
        by_coordinate = {}
        for i in np.flatnonzero(long_enough):
            those = self.within_coordinate(queries[i], lengths[i], least[i])
            if those is not None and len(those) * COORDINATE_COST < long_enough[i]:
                by_coordinate[i] = those
        dense = np.setdiff1d(np.flatnonzero(long_enough), list(by_coordinate))
        greatest = float(lengths.max(initial=0)) * float(self.lengths[0])
        scores = products(queries[dense], self.vectors[:long_enough[dense].max(initial=0)], greatest)
        row_of = {i: row for row, i in enumerate(dense)}
        for i, query_id in enumerate(query_ids):
            ids, score = self.ids[:0], np.zeros(0)
            if i in row_of:
                ids, score = self.ids[:scores.shape[1]], scores[row_of[i]]
            elif i in by_coordinate:
                ids = self.ids[by_coordinate[i]]
                score = products(queries[i:i + 1], self.vectors[by_coordinate[i]], greatest)[0]
            found = np.flatnonzero(score >= least[i])
            found = found[(score[found] > least[i]) | (ids[found] <= last_id[i])]
            yield best(ids[found], score[found], query_id, k)


def best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` ids with the greatest scores, the smaller of equal ones first, without ``own``; each id once."""
    order = np.lexsort((ids, -scores))
    order = order[ids[order] != own]
    _, first = np.unique(ids[order], return_index=True)
    order = order[np.sort(first)[:k]]
    return ids[order], scores[order]


def needed(vectors: DataFrame, is_query: Column, k: int, first_buckets: int) -> DataFrame:
    """The queries with what their ``k`` best must reach, and the ``buckets`` that may hold such vectors.

    ``least`` and ``last_id`` are product and id of the ``k``-th best among the longest vectors, taken from the first buckets.
    """
    longest = {r.bucket: r.longest for r in vectors.groupBy("bucket").agg(F.max("length").alias("longest")).collect()}
    numbers, lengths_of = np.array(list(longest), np.int32), np.array(list(longest.values()))
    front = vectors.where(F.col("bucket") < first_buckets).orderBy(F.desc("length"), "vec_id").limit(FIRST_LOOK).toArrow()
    first_look = vectors.sparkSession.sparkContext.broadcast(
        (front["vec_id"].to_numpy(), rows_of(front["vector"].combine_chunks()), front["length"].to_numpy()))

    def look(batches):
        bucket = Bucket(*first_look.value)
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                ids, queries, lengths = part.column(0).to_numpy(), rows_of(part.column(1)), part.column(2).to_numpy()
                found = bucket.search(ids, queries, lengths, np.full(len(ids), -np.inf), ids, k)
                ends = [(s[-1], i[-1]) if len(s) == k else (-np.inf, 0) for i, s in found]
                least, last_id = np.array([e[0] for e in ends], np.float64), np.array([e[1] for e in ends], np.int64)
                reached = lengths[:, None] * lengths_of * (1 + _SLACK) + _SLACK >= least[:, None]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(least), pa.array(last_id), pa.array([numbers[r] for r in reached], pa.list_(pa.int32()))],
                    ["vec_id", "vector", "length", "least", "last_id", "buckets"])

    queries = vectors.where(is_query).select("vec_id", "vector", "length")
    return queries.mapInArrow(look, "vec_id long, vector array<int>, length double, least double, last_id long, buckets array<int>")


def greatest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  ``is_query`` is a condition on ``vec_id``
    that names the queries.  A component ``x`` counts as ``floor(scale * x)``.  Returns one row per query and
    neighbour: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller ``vec_id``.  A
    query with fewer than ``k`` other vectors gets all of them, and one without others no row.

    Rows without id or vector, vectors that hold null, infinite or undefined components, and those whose length is
    ``LONGEST`` or more after scaling take no part.  Missing components of shorter vectors count as 0.  Rows with the
    same id are one thing with several vectors, and its best product counts.  An empty table gives an empty result.
    """
    usable = whole_vectors(vectors.select("vec_id", F.col("embedding").alias("vector")), scale)
    n = vectors.count()
    buckets = max(LEAST_BUCKETS, -(-n // BUCKET_ROWS))
    blocks = -(-vectors.where(is_query).count() // QUERY_BLOCK) or 1
    by_length = stored(usable.repartitionByRange(buckets, F.desc("length"), "vec_id")
                       .withColumn("bucket", F.spark_partition_id()), "vectors")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = needed(by_length, is_query, k, -(-FIRST_LOOK * buckets // max(n, 1))).select(
        F.explode("buckets").alias("bucket"), block.alias("block"), "least", "vec_id", "vector", "length", "last_id")
    searched = by_length.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                F.lit(None).cast("double").alias("least"), "vec_id", "vector", "length",
                                F.lit(None).cast("long").alias("last_id"))
    # A bucket's vectors have no least product, so they come before its queries.
    together = (searched.unionByName(asked).repartition(buckets * blocks, "bucket", "block")
                .sortWithinPartitions("bucket", "block", F.col("least").asc_nulls_first()))

    def search(batches):
        key, waiting, bucket = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1)
            queries = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            changes = np.any(np.diff(keys, axis=0) != 0, axis=1) | (np.diff(queries.astype(np.int8)) != 0)
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if key != tuple(keys[low]):
                    key, waiting, bucket = tuple(keys[low]), [], None
                part = batch.slice(low, high - low)
                if not queries[low]:
                    waiting.append(part)
                    continue
                if bucket is None:
                    table = pa.Table.from_batches(waiting)
                    bucket = Bucket(table["vec_id"].to_numpy(), rows_of(table["vector"].combine_chunks()), table["length"].to_numpy())
                    waiting = []
                for some in (part.slice(at, 512) for at in range(0, part.num_rows, 512)):
                    ids, lengths, least, last_id = (some.column(n).to_numpy() for n in ("vec_id", "length", "least", "last_id"))
                    found = list(bucket.search(ids, rows_of(some.column("vector")), lengths, least, last_id, k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, [len(f) for f, _ in found])),
                         pa.array(np.concatenate([f for f, _ in found]).astype(np.int64)),
                         pa.array(np.concatenate([s for _, s in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    pairs = together.mapInArrow(search, "query_id long, vec_id long, score long").repartition("query_id")
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
