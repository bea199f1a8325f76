"""Connected components against plain union of sets."""

from __future__ import annotations

import random

from tidemark.llm.components import connected_components


def plain_components(edges):
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_of_paths_stars_and_random_graphs(spark):
    r = random.Random(8)
    path = list(range(100, 140))
    r.shuffle(path)
    edges = [*zip(path, path[1:]), *((200, n) for n in range(201, 230)), *((330, n) for n in range(300, 330)), (5, 6), (6, 5)]
    edges += [(r.randrange(1000, 1060), r.randrange(1000, 1060)) for _ in range(50)]
    edges = [(a, b) for a, b in edges if a != b]
    got = connected_components(spark.createDataFrame(edges + [(7, 7)], "a long, b long")).collect()
    assert len(got) == len({n.node for n in got}) and {n.node: n.component for n in got} == plain_components(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
