"""The prefix tree of conversations against one built plainly in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie as ct
from tidemark.llm.turn_prefixes import turn_mark, with_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, prefix string, depth string, part int"


def plain_trie(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for node, those in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(those) if len(conversations[c]) == len(node))
        rows.append((min(those), len(node), min(members[node[:-1]]) if node else None, len(those), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, conversations, width):
    rows = [(c, i, role, text, "x", "y", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, ct.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, width).collect()), key=str)


def invented(r, n):
    """Made-up conversations that often begin alike."""
    turns = [("user", "hello there"), ("assistant", "good  day to you"), ("user", ""), ("assistant", "one\ttwo")]
    return {r.randint(0, 10_000): r.choices(turns, k=r.randint(0, 5)) for _ in range(n)}


@pytest.mark.parametrize("width", [1 << 23, 64])
def test_equals_a_plain_tree(spark, width):
    """Also with a sketch far too small, which proves nothing single."""
    conversations = invented(random.Random(width), 120)
    assert built(spark, conversations, width) == plain_trie(conversations)


def test_odd_rows(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = spark.createDataFrame([(4, None, None, None, "", "", 0), (4, 1, "", "", "", "", 0), (4, 1, "", "", "", "", 0), (None, 1, "a", "b", "", "", 0)], SCHEMA)
    got = sorted(map(tuple, ct.conversation_trie(rows).collect()), key=lambda r: r[1])
    assert got == [(4, 0, None, 1, 1, 1, 0, sha("")), (4, 1, 4, 1, 1, 1, 0, sha("")), (4, 2, 4, 1, 1, 1, 0, sha("")), (4, 3, 4, 1, 0, 1, 0, sha("4"))]
    assert ct.conversation_trie(rows.where("false")).count() == 0
    only_root = ct.conversation_trie(rows.where("false"), spark.createDataFrame([(9,), (10,), (9,)], "conv_id long"))
    assert list(map(tuple, only_root.collect())) == [(9, 0, None, 2, 0, 1, 0, sha("9,10"))]


def test_a_conversation_over_many_partitions(spark):
    """Its digests do not depend on where it is cut, and equal those of a conversation that begins alike."""
    from pyspark.sql import functions as F
    turns = spark.range(6_000).select((F.col("id") % 2).alias("conv_id"), F.floor(F.col("id") / 2).alias("turn"))
    rows = turns.select("conv_id", turn_mark(F.lit("user"), F.col("turn").cast("string")).alias("mark"), F.lit(2).cast("long").alias("weight"), "turn")
    placed = with_prefixes(rows, ["turn"])
    assert placed.where("turn + 1 != depth or total != 2 * depth or last != (depth = 3000)").count() == 0
    assert placed.select("depth", "prefix").distinct().count() == 3_000 == placed.select("prefix").distinct().count()
    assert placed.select(F.col("parent").alias("prefix"), F.col("depth") - 1).where("depth > 1").exceptAll(
        placed.select("prefix", "depth").where("depth < 3000")).count() == 0
