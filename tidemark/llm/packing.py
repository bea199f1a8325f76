"""Documents packed into training sequences of fixed length by cutting-stock column generation.

A document longer than a sequence is cut into full sequences and one remaining piece.  What is left is
the cutting-stock problem: fill sequences with pieces so that few are needed.  Only the histogram of
piece lengths, in steps of ``UNIT`` tokens, goes into it, so the problem does not grow with the corpus:

* a linear program chooses how often each *pattern* (a combination of lengths that fits) is used;
* new patterns are priced by a knapsack over the lengths' current worth, until none pays;
* where too many pieces have a length that leaves gaps, the program may also cut pieces in two, at a
  multiple of ``CUT`` tokens and at a small price;
* the result is rounded down, and the few pieces left over are packed greedily.

Pieces are then ranked within their length and each finds its sequence from its rank alone.  Ranks come
from counts per length and bucket, so a length that very many documents share is spread over many tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.tokens import read_definition, slices, word_ids

SEQUENCE = 1024
UNIT = 8
CUT = 64
SIZES = SEQUENCE // UNIT
CUT_PRICE = 0.002
"""What cutting a piece costs, in sequences."""

GAP = 0.002
"""The program stops within this share of its best solution."""

BUCKET_PIECES = 200_000
PIECES = ("doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, "
          "heads array<long>, tails array<long>")


# --- the plan: how pieces of each size are cut and combined -------------------------------------

def best_pattern(worth: np.ndarray) -> np.ndarray:
    """The combination of sizes that fits a sequence and is worth most (an unbounded knapsack)."""
    best, last = np.zeros(SIZES + 1), np.zeros(SIZES + 1, np.int64)
    for room in range(1, SIZES + 1):
        values = best[room - 1::-1] + worth[:room]
        last[room] = values.argmax()
        best[room] = values[last[room]]
    pattern, room = np.zeros(SIZES), SIZES
    while room > 0:
        pattern[last[room]] += worth[last[room]] > 0
        room -= last[room] + 1
    return pattern


def best_cut(worth: np.ndarray) -> tuple[float, int, int]:
    """Gain, size and cut position, in units, of the most useful cut."""
    found = (0.0, 0, 0)
    for at in range(CUT // UNIT, SIZES - 1, CUT // UNIT):
        gains = worth[at:-1] - worth[at - 1] - worth[:SIZES - at - 1]
        i = int(gains.argmax())
        found = max(found, (float(gains[i]), at + 1 + i, at))
    return found


def solved(demand: np.ndarray, cuts: bool, passes: int = 6000) -> tuple[np.ndarray, np.ndarray]:
    """Columns and amounts of the linear program, by the revised simplex method.

    ``demand[i]`` pieces have size ``i + 1``.  A column is a pattern or, with ``cuts``, a cut: +1 at the
    size that is cut and -1 at both parts.  Every pass leaves a solution that meets the demand, so
    stopping early costs sequences, not pieces.
    """
    sizes = np.arange(1, SIZES + 1)
    columns = np.diag((SIZES // sizes).astype(float))
    inverse, price = np.diag(1 / columns.diagonal()), np.ones(SIZES)
    amount = inverse @ (demand + 1e-7 * np.sqrt(sizes))
    for _ in range(passes):
        worth = price @ inverse
        column = best_pattern(np.maximum(worth, 0))
        gain, cost = worth @ column - 1, 1.0
        if cuts:
            value, size, at = best_cut(worth)
            if value - CUT_PRICE > gain:
                column, cost, gain = np.zeros(SIZES), CUT_PRICE, value - CUT_PRICE
                np.add.at(column, [size - 1, at - 1, size - at - 1], [1, -1, -1])
        if gain < GAP:
            break
        change = inverse @ column
        ratio = np.divide(amount, change, out=np.full(SIZES, np.inf), where=change > 1e-9)
        out = int(ratio.argmin())
        if not np.isfinite(ratio[out]):
            break
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
        columns[:, out], price[out] = column, cost
    return columns, amount


class PackingPlan:
    """Where the piece with a given size and rank goes, for a histogram of sizes."""

    def __init__(self, demand: np.ndarray):
        self.cuts = self._cuts(demand)
        self.uncut = np.zeros(SIZES + 1, np.int64)
        self.uncut[1:] = demand.astype(np.int64)
        for size, _, first, end, _, _ in self.cuts:
            self.uncut[size] -= end - first
        self.taken = np.append(0, demand.astype(np.int64)) - self.uncut
        ranked = self.uncut.copy()
        for row in self.cuts:
            size, at, first, end = row[:4]
            row[4] = ranked[at]
            ranked[at] += end - first
            row[5] = ranked[size - at]
            ranked[size - at] += end - first
        self._combine(ranked[1:])

    @staticmethod
    def _cuts(demand: np.ndarray) -> list[list[int]]:
        """Rows of size, cut position, first and end rank, and where the ranks of both parts start."""
        columns, amount = solved(demand, cuts=True)
        used, rows = np.zeros(SIZES + 1, np.int64), []
        for column, n in zip(columns.T, np.floor(amount + 1e-3).astype(int)):
            if column.min() < 0 and n:
                size = int(column.argmax()) + 1
                at = next(int(i) + 1 for i in np.flatnonzero(column < 0) if (i + 1) * UNIT % CUT == 0)
                n = min(n, int(demand[size - 1]) - used[size])
                rows.append([size, at, int(used[size]), int(used[size] + n), 0, 0])
                used[size] += n
        return rows

    def _combine(self, demand: np.ndarray) -> None:
        """Blocks of ranks: size, first rank, pieces per sequence, first sequence, first slot."""
        columns, amount = solved(demand, cuts=False)
        left, patterns = demand.copy(), []
        for column, n in zip(columns.T.astype(np.int64), np.floor(amount + 1e-6).astype(np.int64)):
            n = min([n, *(left[column > 0] // column[column > 0])])
            patterns.append((column, n))
            left -= n * column
        while left.any():
            column, room = np.zeros(SIZES, np.int64), SIZES
            for i in np.flatnonzero(left)[::-1]:
                column[i] = min(left[i], room // (i + 1))
                room -= column[i] * (i + 1)
            n = int((left[column > 0] // column[column > 0]).min())
            patterns.append((column, n))
            left -= n * column
        blocks, ranked, sequence = [], np.zeros(SIZES, np.int64), 0
        for column, n in patterns:
            slot = 0
            for i in np.flatnonzero(column)[::-1] if n else ():
                blocks.append((i + 1, ranked[i], column[i], sequence, slot))
                ranked[i] += n * column[i]
                slot += column[i]
            sequence += n
        self.sequences = sequence
        self.blocks = np.array(sorted(blocks), np.int64).reshape(-1, 5)

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and slot of pieces, after cutting, by size and rank."""
        keys = (self.blocks[:, 0] << 44) + self.blocks[:, 1]
        _, first, each, sequence, slot = self.blocks[np.searchsorted(keys, (size << 44) + rank, "right") - 1].T
        return sequence + (rank - first) // each, slot + (rank - first) % each

    def cut(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each piece its cut position (0: none) and the ranks of both parts, or of the whole piece."""
        at, one, two = np.zeros(len(size), np.int64), rank - self.taken[size], np.zeros(len(size), np.int64)
        for s, position, first, end, left, right in self.cuts:
            here = (size == s) & (rank >= first) & (rank < end)
            at[here], one[here], two[here] = position, left + rank[here] - first, right + rank[here] - first
        return at, one, two


# --- the pieces ----------------------------------------------------------------------------------

def cut_checksums(ids: bytes) -> tuple[list[int], list[int]]:
    """CRC-32 before and after every place where a piece may be cut."""
    ends = range(4 * CUT, len(ids), 4 * CUT)
    heads, crc = [], 0
    for end in ends:
        crc = zlib.crc32(ids[end - 4 * CUT:end], crc)
        heads.append(crc)
    return heads, [zlib.crc32(ids[end:]) for end in ends]


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids, ended by ``end_id``, as full sequences and one shorter piece."""
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    key = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        words, end, step = word_ids(definition.value), end_id.to_bytes(4, "little"), 4 * SEQUENCE
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.encode(text or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    heads, tails = cut_checksums(piece) if len(piece) < step else ([], [])
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, heads, tails))
            schema = pa.schema([("doc_id", batch.schema.field(0).type), *((n, pa.int64()) for n in (
                "start", "length", "ids_crc32", "doc_tokens")), ("heads", pa.list_(pa.int64())), ("tails", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES.format(key=key))


def ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``size`` in units and a dense ``rank`` from 0 within it."""
    buckets = pieces.count() // BUCKET_PIECES + 1
    sized = pieces.withColumn("size", F.ceil(F.col("length") / UNIT)).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.groupBy("size", "bucket").count().select(
        "size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("size", "bucket").orderBy("doc_id", "start")
    return (sized.withColumn("nth", F.row_number().over(own)).join(counts, ["size", "bucket"])
            .withColumn("rank", F.col("before") + F.col("nth") - 1).drop("before", "nth", "bucket"))


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens with little padding.

    A document's ids are the tokenizer's for its whole text, without added special tokens, followed by
    ``end_id``.  Each id lies in exactly one piece.  Returns one row per piece: ``doc_id``, ``start`` (ids
    of its document before it), ``length``, ``ids_crc32`` (of the piece's ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (ids of the whole document), ``sequence_id`` (from 0) and ``offset``
    (place in the sequence; a sequence has no gaps).

    A null or empty text is the end id alone.  Repeated rows are packed each; an empty table gives an
    empty result; other columns are ignored.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_path, end_id), "pieces")
    demand = np.zeros(SIZES)
    for size, n in pieces.groupBy(F.ceil(F.col("length") / UNIT)).count().collect():
        demand[size - 1] = n
    plan = PackingPlan(demand)
    key = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches):
        for batch in batches:
            column = {n: batch.column(n).to_numpy() for n in ("start", "length", "ids_crc32", "doc_tokens", "size", "rank")}
            at, one, two = plan.cut(column["size"], column["rank"])
            halves = np.flatnonzero(at)
            nth = at[halves] * UNIT // CUT - 1
            heads, tails = (np.array([v[i].as_py() for v, i in zip(batch.column(n).take(pa.array(halves)), nth.tolist())],
                                     np.int64) for n in ("heads", "tails"))
            first, second = dict(column), {n: c[halves] for n, c in column.items()}
            first["length"] = np.where(at > 0, at * UNIT, column["length"])
            first["ids_crc32"] = column["ids_crc32"].copy()
            first["ids_crc32"][halves] = heads
            first["size"] = np.where(at > 0, at, column["size"])
            second["start"], second["length"] = second["start"] + at[halves] * UNIT, second["length"] - at[halves] * UNIT
            second["ids_crc32"], second["size"] = tails, second["size"] - at[halves]
            for part, docs, ranks in ((first, batch.column("doc_id"), one),
                                      (second, batch.column("doc_id").take(pa.array(halves)), two[halves])):
                sequence, slot = plan.place(part["size"], ranks)
                yield pa.RecordBatch.from_arrays([docs, *(pa.array(part[n]) for n in names[1:]), pa.array(sequence),
                                                  pa.array(slot)], [*names, "sequence_id", "slot"])

    placed = ranked(pieces).mapInArrow(
        place, f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, slot long")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*names, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
