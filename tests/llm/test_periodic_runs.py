"""Periodic runs against trying every stretch, and the table operator on odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm import periodic_runs as pr


def tried(words):
    """Every run, by trying all periods at all places."""
    n, found = len(words), {}
    for period in range(1, n // pr.REPEATS + 1):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if length >= max(pr.SHORTEST, pr.REPEATS * period):
                found.setdefault((i, length), period)
            i = j
    return sorted((s, length, p) for (s, length), p in found.items())


def invented(r):
    """Made-up words with repeated stretches, some of them nested or back to back."""
    words = []
    for _ in range(r.randint(0, 6)):
        part = r.choices([b"a", b"b", b"c", b"d"][:r.randint(1, 4)], k=r.randint(1, 5))
        words += part * r.randint(1, 7) + r.choices([b"a", b"b", b"x"], k=r.randint(0, 3))
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_trying_every_stretch(seed):
    r = random.Random(seed)
    documents = [invented(r) for _ in range(150)]
    assert pr.runs_of(documents) == [tried(d) for d in documents]


def test_long_texts():
    same = [b"na"] * 30_000
    line = [str(i).encode() for i in range(900)]
    r = random.Random(5)
    often = [w for i in range(3_000) for w in (b"%d" % r.randint(0, 2_000), b"one", b"two", b"three", b"four", b"five", b"six")]
    assert pr.runs_of([same, line * 5 + [b"end"], often]) == [[(0, 30_000, 1)], [(0, 4_500, 900)], []]


def test_report_on_odd_rows(frame):
    nested = "x " + "a a a a a a b " * 4 + "y"
    rows = frame([(1, None), (2, ""), (3, " \n\t"), (4, "so so so so so so\tend"), (4, "so so so so so so\tend"),
                  (None, "a b c"), (7, nested)])
    got = sorted(map(tuple, pr.run_report(rows).collect()), key=str)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    runs = tried(nested.encode().split())
    listed = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
    assert got == sorted([
        (1, *none, sha("")), (2, *none, sha("")), (3, *none, sha("")), (None, *none, sha("a b c")),
        *[(4, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("so end"))] * 2,
        (7, len(runs), 1, 6, 1, 6000, sha(listed), sha("x a b y"))], key=str)
    assert pr.run_report(rows.where("false")).count() == 0
