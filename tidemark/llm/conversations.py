"""Chat conversations as one prefix tree, for training without repeating shared turns.

Each turn is written as ``<turn>role``, a line break, the text and ``</turn>``.  Inside roles and texts a
backslash stands before every ``<`` and backslash, so no text can imitate the marks and everything can be
read back.  Conversations that begin with the same turns share those turns as nodes of a tree.  The tree is
emitted depth first and each node once.  A node's position ids go on from its parent's end, and its tokens
may look at earlier tokens of the node and at the intervals of its ancestors, so no branch sees another.

A node belongs to its smallest conversation, which then owns the rest of its own path as well.  The tree thus
falls into one *branch* per conversation, and a conversation's path runs through a few branches, each from its
start.  Branches lie in the stream without gaps, so a path is described by one interval per branch instead of one
per ancestor.  All tables have one row per turn, node or interval; nothing holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.tokens import read_definition, slices, word_ids
from tidemark.llm.turn_prefixes import turn_mark, with_prefixes

LOSS_ROLE = "assistant"

NO_ID = -2 ** 63
"""Stands for a missing ``conv_id`` inside the tree."""

_TURN = re.compile(r"<turn>((?:\\.|[^\\\n])*+)\n([^\\<]*+(?:\\.[^\\<]*+)*+)</turn>\n", re.S)


class PrefixTree(NamedTuple):
    """The emitted stream and how conversations lie in it.

    ``nodes``: ``branch`` (the conversation it belongs to), ``depth``, ``segment`` (the written turn), ``start`` and ``end`` (its
    tokens' place in the stream), ``position`` (position id of its first token), ``loss_from`` and ``loss_to`` (the characters
    of the segment to learn from; equal if none).

    ``intervals``: for every ``conv_id`` the ``branch`` stretches of its path, from ``first`` to ``last`` depth, with their place in the
    stream (``start``, ``end``).  Together they are what the conversation's last token may look at.
    """

    nodes: DataFrame
    intervals: DataFrame


def written_turn(role: str, text: str) -> str:
    """One turn in the template."""
    return f"<turn>{re.sub(r'([\\<\n])', r'\\\1', role)}\n{re.sub(r'([\\<])', r'\\\1', text)}</turn>\n"


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns, unescaped."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in _TURN.finditer(formatted)]


def loss_span(role: str, segment: str) -> tuple[int, int]:
    """The characters of a written turn to learn from: the text of an assistant's turn."""
    end = len(segment) - len("</turn>\n")
    return (_TURN.fullmatch(segment).start(2), end) if role == LOSS_ROLE else (end, end)


def written_turns(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row as a written turn, with its digest and number of tokens, for :func:`with_prefixes`."""
    definition = conversations.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), turn_mark(role, text).alias("mark"),
                                F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))

    def write(batches):
        words = word_ids(definition.value)
        for batch in slices(batches):
            roles, texts = (batch.column(i).to_pylist() for i in (3, 4))
            segments = [written_turn(*turn) for turn in zip(roles, texts)]
            spans = [loss_span(role, segment) for role, segment in zip(roles, segments)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(words.encode(s)) // 4 for s in segments], pa.int64()), *batch.columns[2:4],
                 pa.array(segments, pa.string()), *(pa.array(s, pa.int64()) for s in (zip(*spans) if spans else ([], [])))],
                ["conv_id", "mark", "weight", "turn", "role", "segment", "loss_from", "loss_to"])

    return rows.mapInArrow(write, "conv_id long, mark binary, weight long, turn long, role string, segment string, loss_from long, loss_to long")


def branch_starts(branches: DataFrame) -> DataFrame:
    """``branch`` and its ``start`` in the stream; ``branches`` has ``branch``, ``tokens`` and ``route``, whose order is depth first."""
    in_order = stored(branches.repartitionByRange("route").sortWithinPartitions("route").withColumn("part", F.spark_partition_id()), "branches")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = in_order.groupBy("part").agg(F.sum("tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("route")
    ends = in_order.select("branch", "part", "tokens", F.sum("tokens").over(within).alias("to"))
    return ends.join(parts, "part").select("branch", (F.col("before") + F.col("to") - F.col("tokens")).alias("start"))


def prefix_tree(conversations: DataFrame, tokenizer_path: str) -> PrefixTree:
    """All conversations as one tree in depth-first order; see :class:`PrefixTree` and :func:`format_conversations`."""
    turns = stored(with_prefixes(written_turns(conversations, tokenizer_path), ["turn", "role", "segment"]), "turns")
    owners = turns.groupBy("prefix").agg(F.min("conv_id").alias("branch"))
    placed = stored(turns.select("conv_id", "depth", "prefix", "total", "weight").join(owners, "prefix"), "placed-turns")
    stretches = placed.groupBy("conv_id", "branch").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last"), F.sum("weight").alias("tokens"),
        F.min(F.col("total") - F.col("weight")).alias("position"))
    # A branch follows the one that it leaves; of several that leave one, the deepest comes first.
    leaving = F.struct((-F.col("first")).alias("up"), "branch")
    routes = stretches.groupBy("conv_id").agg(F.sort_array(F.collect_list(leaving), asc=False).alias("route"))
    own = stretches.where("conv_id = branch")
    starts = stored(branch_starts(own.select("conv_id", "branch", "tokens").join(routes, "conv_id")), "branch-starts")
    intervals = stretches.join(starts, "branch").select(
        "conv_id", "branch", "first", "last", "start", (F.col("start") + F.col("tokens")).alias("end"))
    heads = own.join(starts, "branch").select("branch", (F.col("start") - F.col("position")).alias("shift"))
    kept = turns.join(placed.where("conv_id = branch").select("conv_id", "depth", "branch"), ["conv_id", "depth"]).join(heads, "branch")
    position = F.col("total") - F.col("weight")
    nodes = kept.select("branch", "depth", "segment", (position + F.col("shift")).alias("start"), (F.col("total") + F.col("shift")).alias("end"),
                        position.alias("position"), "loss_from", "loss_to")
    return PrefixTree(stored(nodes, "nodes"), stored(intervals, "intervals"))


def with_token_ids(nodes: DataFrame, tokenizer_path: str) -> DataFrame:
    """The nodes with ``ids``, the token ids of their segments."""
    definition = nodes.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    at = nodes.columns.index("segment")

    def encode(batches):
        words = word_ids(definition.value)
        for batch in slices(batches):
            ids = [np.frombuffer(words.encode(s), "<u4").astype(np.int32) for s in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names, "ids"])

    return nodes.mapInArrow(encode, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", ids array<int>")


def describe(batches):
    """One row per conversation from its nodes, which follow each other in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    current, turns = None, None

    def row():
        return current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, tokens

    for batch in batches:
        done = []
        for conversation, depth, segment, low, high, end in zip(*(c.to_pylist() for c in batch.columns)):
            if turns is None or conversation != current:
                if turns is not None:
                    done.append(row())
                current, turns, loss, n_turns, loss_chars, chars, tokens = conversation, hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0
            (role, text), = read_turns(segment)
            learned = unescaped(segment[low:high])
            turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            loss.update(learned.encode("utf-8", "surrogatepass"))
            n_turns, loss_chars, chars, tokens = n_turns + 1, loss_chars + len(learned), chars + len(segment), end
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if turns is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row(), kinds)], names)


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations as one prefix tree and read each of them back from it.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``.  Returns one row per
    conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break per
    turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask: each assistant text, in order, nothing
    between), ``formatted_chars``, ``n_tokens`` (position id after its last token) and ``n_intervals`` (intervals of the stream
    that its last token looks at).  A conversation's turns are those that its intervals name.  :func:`prefix_tree`
    returns the tree itself.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, then role and text; repeated rows
    are turns of their own.  Rows without ``conv_id`` form one conversation.  An empty table gives an empty
    result; other columns are ignored.
    """
    tree = prefix_tree(conversations, tokenizer_path)
    steps = tree.intervals.select("conv_id", "branch", F.explode(F.sequence("first", "last")).alias("depth"))
    read = steps.join(tree.nodes, ["branch", "depth"]).select(
        "conv_id", "depth", "segment", "loss_from", "loss_to", (F.col("position") + F.col("end") - F.col("start")).alias("to"))
    described = read.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long")
    seen = tree.intervals.groupBy("conv_id").agg(F.count("*").alias("n_intervals"))
    return described.join(seen, "conv_id").withColumn("conv_id", F.when(F.col("conv_id") != NO_ID, F.col("conv_id")))
