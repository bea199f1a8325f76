"""Greatest inner products against comparing everything."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import top_products as tp

SCHEMA = "vec_id long, embedding array<float>, label int, score string, bucket string"


def compared(rows, k, scale=64):
    """All products, the plain way; rows with the same id count with their best."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query in {i for i, _ in whole if i % 5 == 0}:
        scores = {}
        for _, q in (r for r in whole if r[0] == query):
            for i, v in whole:
                if i != query:
                    scores[i] = max(scores.get(i, -math.inf), sum(a * b for a, b in zip(q, v)))
        ranked = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        out |= {(query, rank, i, s) for rank, (i, s) in enumerate(ranked, 1)}
    return out


def searched(spark, rows, k):
    frame = spark.createDataFrame([(i, v, 0, "x", None) for i, v in rows], SCHEMA)
    got = tp.greatest_products(frame, F.col("vec_id") % 5 == 0, k).collect()
    assert len(set(got)) == len(got)
    return set(map(tuple, got))


def invented(r, n, spread):
    """Made-up vectors around a few centers, with lengths that differ by up to ``spread``."""
    centers = [[r.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    for i in range(n):
        factor = spread ** r.random()
        yield i, [float(F32(factor * (c + r.gauss(0, 0.2)))) for c in r.choice(centers)]


def F32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("spread", [1, 50])
def test_equals_comparing_everything(spark, monkeypatch, spread):
    monkeypatch.setattr(tp, "FIRST_LOOK", 60)
    monkeypatch.setattr(tp, "QUERY_BLOCK", 40)
    rows = list(invented(random.Random(spread), 400, spread))
    assert searched(spark, rows, 7) == compared(rows, 7)


def test_many_copies_of_a_vector(spark, monkeypatch):
    """All products tie, also in buckets that the first look does not reach."""
    monkeypatch.setattr(tp, "FIRST_LOOK", 30)
    rows = [(i, [1.0, -2.0]) for i in range(300)] + [(i, [0.5, 2.0]) for i in range(300, 320)]
    assert searched(spark, rows, 4) == compared(rows, 4)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (5, [0.0, 0.0]), (10, []), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.5, 9.0]),
            (None, [5.0, 5.0]), (15, None), (4, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, None]),
            (5, [3.0, 0.0]), (8, [2e6, 1.0]), (20, [-3e5, 7.0])]
    assert searched(spark, rows, 3) == compared(rows, 3)
    assert searched(spark, rows, 50) == compared(rows, 50)
    assert searched(spark, [(0, [1.0])], 3) == set() == searched(spark, [], 3)


def test_both_limits_lose_nothing():
    """A bucket searched with a high least product gives the same as one searched without."""
    import numpy as np
    r = np.random.default_rng(3)
    centers = r.normal(size=(500, 6))
    centers *= 1_000 / np.linalg.norm(centers, axis=1, keepdims=True)
    vectors = (np.repeat(centers, 6, 0) + r.integers(-3, 4, (3_000, 6))).astype(np.int32)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    bucket = tp.Bucket(np.arange(3_000), vectors, lengths)
    queries = vectors[:200]
    free = list(bucket.search(np.arange(200), queries, lengths[:200], np.full(200, -np.inf), np.zeros(200), 5))
    least, last = np.array([s[-1] for _, s in free], float), np.array([i[-1] for i, _ in free])
    picked = [bucket.within_coordinate(q, n, s) for q, n, s in zip(queries, lengths, least)]
    assert any(len(p) * tp.COORDINATE_COST < 3_000 for p in picked)
    limited = list(bucket.search(np.arange(200), queries, lengths[:200], least, last, 5))
    assert all(np.array_equal(a, b) and np.array_equal(s, t) for (a, s), (b, t) in zip(free, limited))
