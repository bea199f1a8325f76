"""The emitted tree of conversations: depth-first order, positions and what each turn may look at."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm.conversations import format_conversations, prefix_tree, with_token_ids, written_turn

SCHEMA = "conv_id long, turn long, role string, text string, branch string, depth int"


def test_tree_against_a_plain_walk(spark, tokenizer):
    r = random.Random(2)
    turns = [("user", "hi"), ("assistant", "yes <turn>"), ("user", "\\ and so on"), ("assistant", "")]  # made-up turns
    talks = {c: r.choices(turns, k=r.randint(1, 6)) for c in range(60)}
    rows = [(c, i, role, text, "x", 0) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    tree = prefix_tree(spark.createDataFrame(rows, SCHEMA), tokenizer)
    nodes = with_token_ids(tree.nodes, tokenizer).orderBy("start").collect()
    paths = {tuple(talk[:d + 1]) for talk in talks.values() for d in range(len(talk))}
    assert len(nodes) == len(paths)
    assert nodes[0].start == 0 and all(a.end == b.start and a.end - a.start == len(a.ids) for a, b in zip(nodes, nodes[1:]))
    # Depth first: each node follows its parent, or a node below one of its parent's other children.
    place, walked, stack = {}, set(), []
    for n in nodes:
        path = tuple(talks[n.branch][:n.depth])
        assert n.segment == written_turn(*path[-1]) and path[:-1] == tuple(stack[:len(path) - 1]) and path not in walked
        walked.add(path)
        stack, place[path] = list(path), (n.start, n.end)
        assert n.position == sum(e - s for s, e in (place[path[:d]] for d in range(1, len(path))))
    seen = defaultdict(list)
    for i in tree.intervals.collect():
        seen[i.conv_id] += range(i.start, i.end)
    for c, talk in talks.items():
        assert sorted(seen[c]) == sorted(t for d in range(1, len(talk) + 1) for t in range(*place[tuple(talk[:d])]))


def test_a_very_long_conversation_stays_in_small_rows(spark, tokenizer):
    ids = spark.range(40_000).select((F.col("id") % 2).alias("conv_id"), F.expr("id div 2").alias("turn"))
    rows = ids.select("*", F.lit("assistant").alias("role"), F.when(F.expr("turn < 15000 or conv_id = 0"), F.col("turn").cast("string")).alias("text"))
    got = {r.conv_id: (r.n_turns, r.n_intervals) for r in format_conversations(rows, tokenizer).collect()}
    assert got == {0: (20_000, 1), 1: (20_000, 2)}


def test_rows_without_id_and_empty_tables(spark, tokenizer):
    rows = spark.createDataFrame([(None, 1, "assistant", "b", "", 0), (None, None, None, None, "", 0), (5, 1, "user", "b", "", 0)], SCHEMA)
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in format_conversations(rows, tokenizer).collect()} == {None: (2, 1), 5: (1, 0)}
    assert format_conversations(rows.where("false"), tokenizer).count() == 0
