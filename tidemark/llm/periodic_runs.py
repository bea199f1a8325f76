"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal) that is at least
``REPEATS`` periods and ``SHORTEST`` words long and that no neighbouring word extends.  Stuck generators,
navigation menus and copied table rows leave such runs; keeping only a run's first period removes them.

Runs are read off the text's maximal pairs: two places that share a string of words, with different words
before and after it.  When the places are close to each other against the length they share, they overlap,
and the words they cover together are exactly a run whose period is their distance, so nothing has to be
extended.  Suffixes are sorted by doubling, many documents at once.  The intervals of suffixes with common
beginnings form a tree that is walked bottom-up, each node holding its places in lists by the word before
them; only places from different lists and different children make maximal pairs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import slices

REPEATS = 4
SHORTEST = 6

WORDS_AT_ONCE = 200_000
"""Documents are sorted together up to this many words; a longer document is sorted alone."""

RUN = "struct<start:bigint,length:bigint,period:bigint>"

_LEAST_SHARED = SHORTEST - 1
"""Words that the places of a run share at least: its length without one period."""


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def sorted_suffixes(words: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, and how many words each shares with the one before it.

    ``words`` are numbers that differ between documents, and ``end`` is where each place's document ends.
    Each round sorts by twice as many words as the one before, and only suffixes that are still equal.
    Shared lengths under 4 are given as 0.
    """
    n = len(words)
    slots = np.arange(n)
    order = np.argsort(words, kind="stable")
    opens = np.ones(n + 1, bool)
    opens[1:n] = np.diff(words[order]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(opens[:n], slots, 0))
    ranks, parted, width = [rank], np.zeros(n, np.int64), 1
    while True:
        active = np.flatnonzero(~(opens[:n] & opens[1:]))
        if not len(active):
            break
        places = order[active]
        after = places + width
        key = rank[places] * (n + 1) + np.where(after < end[places], rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        places, key = places[by_key], key[by_key]
        order[active] = places
        apart = active[np.flatnonzero(np.diff(key)) + 1]
        apart = apart[~opens[apart]]
        opens[apart] = True
        parted[apart] = width
        rank = rank.copy()
        rank[places] = np.maximum.accumulate(np.where(opens[active], active, 0))
        ranks.append(rank)
        width *= 2
    shared = np.zeros(n, np.int64)
    close = np.flatnonzero(parted >= 4)
    one, other, least = order[close - 1], order[close], parted[close]
    length = least.copy()
    for level in range(len(ranks) - 1, -1, -1):
        a, b = one + length, other + length
        inside = (least > 1 << level) & (a < end[one]) & (b < end[other])
        same = ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)]
        length += np.where(inside & same, 1 << level, 0)
    shared[close] = length
    return order, shared


class Places:
    """The places below a node of the interval tree, sorted, and the same places in lists by the word before."""

    __slots__ = ("all", "by_word_before")

    def __init__(self, place: int, word_before: int):
        self.all = [place]
        self.by_word_before = {word_before: [place]}

    def near(self, place: int, word_before: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` words from ``place`` that have another word before them."""
        low, high = bisect_left(self.all, place - reach), bisect_right(self.all, place + reach)
        if low == high:
            return
        if high - low <= len(self.by_word_before):
            own = self.by_word_before.get(word_before, ())
            for other in self.all[low:high]:
                at = bisect_left(own, other)
                if at == len(own) or own[at] != other:
                    yield other
            return
        for word, places in self.by_word_before.items():
            if word != word_before:
                yield from places[bisect_left(places, place - reach):bisect_right(places, place + reach)]

    def take(self, other: Places) -> None:
        for word, places in other.by_word_before.items():
            own = self.by_word_before.setdefault(word, [])
            for place in places:
                insort(own, place)
                insort(self.all, place)


def close_pairs(places: list[int], shared: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(first, second, shared words)`` whose places are close enough to be a run.

    ``places`` are neighbours in suffix order, ``shared`` their common words with the one before, ``before``
    the word before each.  Smaller sets of places are merged into larger ones.
    """

    def merged(one: Places, other: Places, length: int):
        if len(one.all) < len(other.all):
            one, other = other, one
        reach = length // (REPEATS - 1)
        for word, those in other.by_word_before.items():
            for place in those:
                for found in one.near(place, word, reach):
                    pairs.append((min(place, found), max(place, found), length))
        one.take(other)
        return one

    open_nodes: list[list] = []
    node = Places(places[0], before[0])
    for i in range(1, len(places) + 1):
        pairs: list[tuple[int, int, int]] = []
        length = shared[i] if i < len(places) else 0
        while open_nodes and open_nodes[-1][0] > length:
            at, above = open_nodes.pop()
            node = merged(above, node, at)
        if i < len(places):
            if open_nodes and open_nodes[-1][0] == length:
                open_nodes[-1][1] = merged(open_nodes[-1][1], node, length)
            else:
                open_nodes.append([length, node])
            node = Places(places[i], before[i])
        yield from pairs


def candidates(order: np.ndarray, shared: np.ndarray, before: np.ndarray) -> Iterator[slice]:
    """Ranges of neighbouring suffixes that may hold a run's maximal pair.

    Left out are ranges in which every place follows the same word, and those whose places are all too far apart.
    """
    joined = shared >= _LEAST_SHARED
    first = np.flatnonzero(np.r_[joined[1:], False] & ~joined)
    if not len(first):
        return
    last = np.flatnonzero(joined & ~np.r_[joined[1:], False])
    sizes = last - first + 1
    inside = np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    bounds = np.r_[0, np.cumsum(sizes)[:-1]]
    words = before[order[inside]]
    mixed = np.minimum.reduceat(words, bounds) != np.maximum.reduceat(words, bounds)
    group = np.repeat(np.arange(len(first)), sizes)
    places = order[inside][np.lexsort((order[inside], group))]
    gaps = np.diff(places, prepend=0)
    gaps[bounds] = np.iinfo(np.int64).max
    longest = np.maximum.reduceat(np.where(np.isin(inside, first), 0, shared[inside]), bounds)
    near = np.minimum.reduceat(gaps, bounds) <= longest // (REPEATS - 1)
    for i in np.flatnonzero(mixed & near):
        yield slice(first[i], last[i] + 1)


def runs_of(documents: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each document, by start and period."""
    sizes = np.array([len(d) for d in documents], np.int64)
    found: list[dict] = [{} for _ in documents]
    total = int(sizes.sum())
    if total:
        numbers = Numbers()
        words = np.fromiter((numbers[w] for d in documents for w in d), np.int64, total)
        words += np.repeat(np.arange(len(documents)) * len(numbers), sizes)
        ends = np.cumsum(sizes)
        before = np.r_[-1, words[:-1]]
        before[(ends - sizes)[sizes > 0]] = -1
        order, shared = sorted_suffixes(words, np.repeat(ends, sizes))
        for part in candidates(order, shared, before):
            places = order[part]
            document = int(np.searchsorted(ends, places[0], "right"))
            offset, runs = int(ends[document] - sizes[document]), found[document]
            for one, other, length in close_pairs(places.tolist(), shared[part].tolist(), before[places].tolist()):
                stretch, period = (one - offset, other - one + length), other - one
                runs[stretch] = min(period, runs.get(stretch, period))
    return [sorted((start, length, period) for (start, length), period in runs.items()) for runs in found]


def first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that repeat a run's first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _groups(texts: Iterator[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for words in texts:
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def find_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each document's whole text, and the text without their repetitions.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``
    (the remaining words joined by one space).  Words are runs of anything but ASCII white space and are
    compared exactly.  A null or empty text has no runs and collapses to an empty text.  Repeated rows are
    treated each; an empty table gives an empty result.  A task holds one document's words at a time, or
    short documents of up to ``WORDS_AT_ONCE`` words.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches):
        for batch in slices(batches, 2048):
            at = 0
            texts = (("" if not t.is_valid else t.as_py()).encode("utf-8", "surrogatepass").split() for t in batch.column(1))
            for group in _groups(texts):
                runs = runs_of(group)
                named = [[dict(zip(("start", "length", "period"), run)) for run in those] for those in runs]
                collapsed = [b" ".join(first_periods(words, those)).decode("utf-8", "surrogatepass")
                             for words, those in zip(group, runs)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(group)), pa.array(named, run_type), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"])
                at += len(group)

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, runs array<{RUN}>, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the greatest length against its period, the first of several; null without runs."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: number of runs, the strongest one, and digests of all runs and the collapsed text.

    ``exponent_milli`` is a thousand times the strongest run's length in periods, rounded down.  ``runs_sha256`` covers
    a line ``start,length,period`` for each run.  See :func:`find_runs` for odd inputs.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = find_runs(documents).withColumn("best", strongest(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("best.length * 1000 div best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
