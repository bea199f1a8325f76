"""The prefix tree of all conversations, with what sharing each beginning saves.

Most beginnings belong to one conversation only.  A count-min sketch over the digests of all beginnings proves that
for most of them: an estimate of one is never too low.  Such turns become nodes where they are, without a
shuffle.  Only beginnings that may be shared are grouped exactly, as narrow rows without texts.

A node belongs to its smallest conversation, which then owns all deeper nodes on its path as well.  A subtree's
figures are therefore sums over the conversations that pass through its top, and no tree has to be walked.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import stored
from tidemark.llm.turn_prefixes import ROOT, turn_mark, with_prefixes

SKETCH_ROWS = 3
SKETCH_WIDTH = 1 << 23
"""Counters in each row of the sketch, a power of two.  Beyond about this many beginnings it proves fewer of them single, and more are grouped."""

BLOCK = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"


def cells(prefixes: pa.Array, width: int) -> np.ndarray:
    """The counters of each digest, one per row of the sketch."""
    halves = np.frombuffer(b"".join(prefixes.to_pylist()), "<u8").reshape(-1, 2)
    steps = np.arange(1, SKETCH_ROWS + 1, dtype=np.uint64)[:, None]
    mixed = (halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40)).astype(np.int64) % width + (steps.astype(np.int64) - 1) * width


def count_prefixes(batches, width: int):
    """This partition's sketch as blocks of two bit maps: counters above zero and above one."""
    counts = np.zeros(SKETCH_ROWS * width, np.uint8)
    for batch in batches:
        for row in cells(batch.column(0), width):
            at, n = np.unique(row, return_counts=True)
            counts[at] = np.minimum(counts[at] + n, 2)
    for block, part in enumerate(counts.reshape(-1, min(BLOCK, width))):
        if part.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), *(pa.array([np.packbits(part > n).tobytes()]) for n in (0, 1))], ["block", "once", "twice"])


def add_blocks(batches):
    """Sums of equal blocks, which follow each other; only counters above one are returned."""
    block, once, twice = None, 0, 0
    for batch in batches:
        for number, more, many in zip(*(c.to_pylist() for c in batch.columns)):
            if number != block:
                if block is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([twice.tobytes()])], ["block", "twice"])
                block, once, twice = number, np.uint8(0), np.uint8(0)
            more, many = np.frombuffer(more, np.uint8), np.frombuffer(many, np.uint8)
            once, twice = once | more, twice | many | (once & more)
    if block is not None:
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([twice.tobytes()])], ["block", "twice"])


def screened(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with ``shared`` and ``shared_above``: whether the beginning, and its parent, may belong to several conversations."""
    sums = (rows.select("prefix").mapInArrow(partial(count_prefixes, width=width), "block int, once binary, twice binary")
            .repartition("block").sortWithinPartitions("block").mapInArrow(add_blocks, "block int, twice binary"))
    twice = np.zeros((SKETCH_ROWS * width // min(BLOCK, width), min(BLOCK, width) // 8), np.uint8)
    for row in sums.toLocalIterator():
        twice[row.block] = np.frombuffer(row.twice, np.uint8)
    sketch = rows.sparkSession.sparkContext.broadcast(twice.ravel())
    names = rows.columns
    prefix, parent = names.index("prefix"), names.index("parent")

    def screen(batches):
        def several(digests):
            at = cells(digests, width)
            return pa.array(np.all(sketch.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1, axis=0))

        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, several(batch.column(prefix)), several(batch.column(parent))],
                                             [*names, "shared", "shared_above"])

    answers = T.StructType.fromDDL("shared boolean, shared_above boolean")
    return rows.mapInArrow(screen, T.StructType([*rows.schema.fields, *answers.fields]))


def listed(batches):
    """Ids of the same beginning, which follow each other in order, as comma-joined lists of bounded length."""
    for batch in batches:
        prefixes, ids = (c.to_pylist() for c in batch.columns)
        cuts = [0, *(i for i in range(1, len(ids)) if prefixes[i] != prefixes[i - 1]), len(ids)]
        parts = [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([prefixes[a] for a, _ in parts], pa.binary()), pa.array([ids[a] for a, _ in parts], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in parts], pa.string())], ["prefix", "first", "ids"])


def digested(batches):
    """One digest for all lists of a beginning, which follow each other in order."""
    current, digest = None, None
    for batch in batches:
        for prefix, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if prefix == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])
                current, digest = prefix, hashlib.sha256()
            digest.update(ids.encode())
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["prefix", "ends_sha256"])


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """``prefix`` and the digest of the conversations (``prefix``, ``conv_id``) that end there, by ascending id."""
    lists = (ends.select("prefix", "conv_id").repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
             .mapInArrow(listed, "prefix binary, first long, ids string"))
    return (lists.repartition("prefix").sortWithinPartitions("prefix", "first")
            .mapInArrow(digested, "prefix binary, ends_sha256 string"))


def shared_nodes(rows: DataFrame) -> DataFrame:
    """Exact nodes of the beginnings that may be shared, one row per distinct one."""
    tops = rows.groupBy("prefix").agg(F.min("conv_id").alias("owner"), F.bool_and("last").alias("childless"))
    seen = stored(rows.join(tops, "prefix"), "shared-turns")
    foreign = F.col("owner") != F.col("conv_id")
    # Up to where a conversation's path belongs to others, and whether its end is a leaf counted for another one or none.
    paths = seen.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(foreign, F.col("depth"))), F.lit(0)).alias("borrowed"),
        F.coalesce(F.max(F.when(foreign, F.col("total"))), F.lit(0)).alias("borrowed_words"),
        F.max(F.col("last") & (foreign | ~F.col("childless"))).alias("no_leaf"))
    return seen.join(paths, "conv_id").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.count_if(~F.col("last") & (F.col("borrowed") <= F.col("depth"))).alias("n_children"),
        F.count_if(~F.col("no_leaf")).alias("n_leaves"),
        F.sum(F.greatest(F.lit(0), F.col("borrowed_words") - F.col("total") + F.col("weight"))).alias("saved_tokens"),
        F.min("weight").alias("weight"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      sketch_width: int = SKETCH_WIDTH) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn; other columns are ignored.
    ``conversations`` may list further ``conv_id``: conversations without turns, which are members of the root only.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that the subtree's nodes save by
    being stored once instead of once per member) and ``ends_sha256`` (of the ids that end there, ascending, comma-joined).

    Turns are ordered by ``turn``, null first, then by role and a digest of the text; repeated rows are turns of their own.
    Null roles and texts count as empty.  Rows without ``conv_id`` are ignored.  Without conversations there are no nodes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_mark(role, text).alias("mark"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("weight"), "turn", role.alias("role"))
    placed = with_prefixes(rows, ["turn", "role", "mark"]).drop("mark", "turn", "role")
    placed = stored(screened(placed, sketch_width), "screened-turns")
    shared = placed.where("shared")

    no_one = hashlib.sha256().hexdigest()
    single = placed.where("not shared").select(
        "conv_id", "depth", "parent", "shared_above", F.lit(1).alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "weight",
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"))
    grouped = stored(shared_nodes(shared), "shared-nodes")

    members = placed.where("depth = 1").select("conv_id")
    without_turns = members.limit(0)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        without_turns = stored(ids.join(members, "conv_id", "left_anti"), "conversations-without-turns")
    everyone = members.union(without_turns).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    root = single.unionByName(grouped, allowMissingColumns=True).agg(
        F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("weight")), F.lit(0)).alias("saved_tokens")).select(
        "*", F.lit(ROOT).alias("prefix"), F.lit(0).alias("depth"), F.lit(everyone.conv_id).cast("long").alias("conv_id"),
        F.lit(everyone.n_convs).alias("n_convs")).where(F.lit(everyone.n_convs > 0))

    ends = shared.where("last").select("prefix", "conv_id").union(without_turns.select(F.lit(ROOT), "conv_id"))
    counted = grouped.unionByName(root, allowMissingColumns=True).join(digest_of_ends(ends), "prefix", "left").drop("prefix")
    # A parent that was never grouped belongs to the same conversation only.
    above = grouped.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above"))
    joined = single.where("shared_above and depth > 1").unionByName(counted, allowMissingColumns=True).join(above, "parent", "left")
    nodes = joined.unionByName(single.where("not shared_above or depth = 1"), allowMissingColumns=True)
    parent = F.when(F.col("depth") == 1, F.lit(everyone.conv_id)).when(F.col("depth") > 1, F.coalesce("above", "conv_id"))
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.cast("long").alias("parent_conv_id"),
        *[F.col(c).cast("long").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce("ends_sha256", F.lit(no_one)).alias("ends_sha256"))
