"""A fixed-size digest for the beginning of a conversation up to each of its turns.

Conversations share a beginning exactly when its digests are equal.  The digest of a beginning is a polynomial
over its turns' digests, modulo a prime, so a conversation can be cut anywhere: pieces are followed in
separate tasks, and what comes before a piece is added afterwards.  One conversation with a third of all turns is
therefore spread over many tasks, and no task holds more than a few batches of turns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import stored

PRIME = 2 ** 127 - 1
FACTOR = 0x2545F4914F6CDD1D5851F42D4C957F2D
ROOT = bytes(16)
"""Digest of the empty beginning."""

ADDED = "depth long, prefix binary, parent binary, total long, last boolean"


def turn_mark(role: Column, text: Column) -> Column:
    """A 128-bit digest of one turn."""
    return F.unhex(F.md5(F.concat(F.md5(role), text)))


def follow(batches):
    """Depth, digests and running weight of each row within its conversation's piece of this partition."""

    def finished(batch, ids, rows, next_id):
        last = [a != b for a, b in zip(ids, [*ids[1:], next_id])]
        depth, prefix, parent, total = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(depth, pa.int64()), pa.array(prefix, pa.binary()), pa.array(parent, pa.binary()),
             pa.array(total, pa.int64()), pa.array(last)],
            [*batch.schema.names, "depth", "prefix", "parent", "total", "last"])

    current, depth, value, total, held = object(), 0, 0, 0, None
    for batch in batches:
        ids = batch.column(0).to_pylist()
        if not ids:
            continue
        if held:
            yield finished(*held, ids[0])
        rows = []
        for conversation, mark, weight in zip(ids, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if conversation != current:
                current, depth, value, total = conversation, 0, 0, 0
            above, value = value, (value * FACTOR + int.from_bytes(mark) + 1) % PRIME
            depth, total = depth + 1, total + weight
            rows.append((depth, value.to_bytes(16), above.to_bytes(16), total))
        held = batch, ids, rows
    if held:
        yield finished(*held, object())


def pieces_before(ends: list) -> dict[int, tuple]:
    """What each partition's first conversation already has in the partitions before it.

    ``ends`` describes the partitions in order; see :func:`with_prefixes`.  Returns per partition the depth, digest
    and weight to add to its first conversation (or None), and the depth of the piece that goes on in the next one.
    """
    before, carried = {}, None
    for here, after in zip(ends, [*ends[1:], None]):
        same = carried is not None and carried[0] == here.first.id
        start = carried[1:] if same else None
        goes_on = after is not None and after.first.id == here.final.id
        before[here.part] = here.first.id, start, here.final.id, here.final.depth if goes_on else None
        depth, value, total = here.final.depth, int.from_bytes(here.final.prefix), here.final.total
        if start and here.first.id == here.final.id:
            value = (start[1] * pow(FACTOR, depth, PRIME) + value) % PRIME
            depth, total = depth + start[0], total + start[2]
        carried = here.final.id, depth, value, total
    return before


def with_prefixes(turns: DataFrame, order: list[str]) -> DataFrame:
    """Every turn with its place in its conversation and the digest of the beginning that it ends.

    ``turns`` starts with the columns ``conv_id``, ``mark`` (see :func:`turn_mark`) and ``weight`` (a whole number); its other
    columns are kept.  ``order`` names the columns that put a conversation's turns in order.  Adds ``depth`` (from 1),
    ``prefix``, ``parent`` (the digest one turn earlier, ``ROOT`` at first), ``total`` (sum of the weights so far) and
    ``last``.  Rows with a null ``conv_id`` are one conversation.
    """
    names = turns.columns
    schema = T.StructType([*turns.schema.fields, *T.StructType.fromDDL(ADDED).fields])
    in_order = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    local = stored(in_order.mapInArrow(follow, schema).withColumn("part", F.spark_partition_id()), "turns")
    spot = F.struct(F.col("conv_id").alias("id"), "depth", "prefix", "total")
    ends = local.groupBy("part").agg(F.min(spot).alias("first"), F.max(spot).alias("final")).orderBy("part").collect()
    before = pieces_before(ends)
    at = {name: i for i, name in enumerate(schema.names)}

    def join_pieces(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in [0, *(at[n] for n in ("depth", "prefix", "parent", "total", "last")),
                                                             len(schema)]]
            rows = []
            for conversation, depth, prefix, parent, total, last, part in zip(*columns):
                first, start, final, goes_on = before[part]
                if goes_on == depth and conversation == final:
                    last = False
                if start and conversation == first:
                    above = start[1] * pow(FACTOR, depth - 1, PRIME)
                    prefix = ((above * FACTOR + int.from_bytes(prefix)) % PRIME).to_bytes(16)
                    parent = ((above + int.from_bytes(parent)) % PRIME).to_bytes(16)
                    depth, total = depth + start[0], total + start[2]
                rows.append((depth, prefix, parent, total, last))
            new = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *map(pa.array, new, kinds)], schema.names)

    return local.mapInArrow(join_pieces, schema)
