"""Which documents become one family by their signatures, against a comparison of all pairs under a key."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import near_duplicates
from tidemark.llm.near_duplicates import families, links_across_batches, links_in_batches, signature

SYMBOLS = near_duplicates.CHUNKS * near_duplicates.CHUNK_SYMBOLS


def groups(pairs, nodes):
    tree = {n: n for n in nodes}
    for a, b in pairs:
        low, high = sorted((tree[a], tree[b]))
        tree = {n: low if t == high else t for n, t in tree.items()}
    return tree


def changed(r, symbols, n):
    out = symbols.copy()
    out[r.sample(range(SYMBOLS), n)] = [r.randrange(1 << 16) for _ in range(n)]
    return out


def links(batches):
    return [(a, b) for batch in batches for k, a, b in zip(*(batch.column(c).to_pylist() for c in (0, 2, 3))) if k is None]


@pytest.mark.parametrize("standing", [3, 200])
@pytest.mark.parametrize("rows", [5, 1000])
def test_near_signatures_under_a_key_are_linked(monkeypatch, standing, rows):
    monkeypatch.setattr(near_duplicates, "STANDING", standing)
    r, keys, signatures = random.Random(standing + rows), [], []
    for key in range(12):
        for _ in range(r.randint(1, 4)):
            base = np.array([r.randrange(1 << 16) for _ in range(SYMBOLS)], np.uint16)
            for _ in range(r.randint(1, 9)):
                keys.append(key)
                signatures.append(changed(r, base, r.choice([0, 3, 12])))
    shuffled = sorted(range(len(keys)), key=lambda i: (keys[i], r.random()))
    table = pa.table({"key": [keys[i] for i in shuffled], "crowded": [False] * len(keys), "node": shuffled,
                      "symbols": [signatures[i].tobytes() for i in shuffled]})
    found = groups(links(links_across_batches(table.to_batches(max_chunksize=rows))), range(len(keys)))
    near = [(a, b) for a in range(len(keys)) for b in range(a) if keys[a] == keys[b]
            and np.count_nonzero(signatures[a] != signatures[b]) <= near_duplicates.LINK_DISTANCE - 10]
    assert all(found[a] == found[b] for a, b in near)
    if standing == 200:
        assert found == groups(near, range(len(keys)))


def test_crowded_keys_stand_for_all_their_documents(monkeypatch):
    monkeypatch.setattr(near_duplicates, "STANDING", 4)
    r = random.Random(5)
    chunk = np.arange(near_duplicates.CHUNK_SYMBOLS, dtype=np.uint16)
    unlike = [np.append(chunk, [r.randrange(1 << 16) for _ in range(SYMBOLS - len(chunk))]).astype(np.uint16) for _ in range(9)]
    batch = pa.RecordBatch.from_pydict({"node": list(range(9)), "symbols": [u.tobytes() for u in unlike]})
    out = pa.Table.from_batches(links_in_batches([batch])).to_pylist()
    crowded = [row for row in out if row["crowded"]]
    assert len(crowded) == near_duplicates.CHUNK_SYMBOLS and {row["node"] for row in crowded} == {0}
    assert len(set(groups([(x["node"], x["other"]) for x in out if x["key"] is None], range(9)).values())) == 1


def test_documents_that_share_a_key_by_chance_form_no_family(spark):
    r = random.Random(6)
    rows, common = [], np.array([r.randrange(1 << 16) for _ in range(near_duplicates.CHUNK_SYMBOLS)], np.uint16)
    for node in range(60):  # all have one chunk in common and nothing else
        rows.append((node, bytearray(np.append(common, [r.randrange(1 << 16) for _ in range(45)]).astype(np.uint16).tobytes())))
    copy = np.frombuffer(bytes(rows[7][1]), np.uint16)
    rows.append((60, bytearray(changed(r, copy, 9).tobytes())))
    classes = spark.createDataFrame(rows, "node long, symbols binary").repartition(7)
    assert {(x.node, x.family) for x in families(classes).collect()} == {(7, 7), (60, 7)}


def test_signature_distance_follows_similarity():
    r = np.random.default_rng(7)
    distances = []
    for _ in range(300):
        values = r.integers(0, 1 << 63, 108, dtype=np.uint64)
        distances.append(np.count_nonzero(signature(values[:96]) != signature(values[12:])))  # 84 of 108 in common
    assert 9.5 < np.mean(distances) < 12.7 and max(distances) <= 25
