"""Documents that contain passages of benchmark items, found with spaced seeds.

A passage is a window of ``WINDOW`` words of a benchmark item, and a document contains it when a window
of its own has the same words at all but ``SUBSTITUTIONS`` positions.  Three fixed masks each look at
every third position of a window and ignore the others.  Two substitutions spoil at most two masks, so
one mask always sees equal words and its hash joins the two windows.  As the masks are one pattern moved
by a word, the document side needs a single hash for each of its words.

Everything runs as DataFrame expressions.  Equal windows of several items are searched once, and the
benchmark's seeds are joined in parts that are small enough to broadcast, so documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 12
STRIDE = 3
SUBSTITUTIONS = 2
LEAST_INSIDE = 5
"""Shorter items are too common to be evidence inside a text; they match a document that says nothing else."""

_NO_SPACES = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
BETWEEN_LETTERS = rf"{BETWEEN_WORDS}|(?<=[{_NO_SPACES}])(?=[\p{{L}}\p{{N}}])|(?<=[\p{{L}}\p{{N}}])(?=[{_NO_SPACES}])"

BROADCAST_SEEDS = 400_000
"""Benchmark seeds joined at a time; with its window's words a seed takes about 200 bytes."""


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces every letter is a word."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    # Looking around every letter costs five times as much, so only texts in such scripts are cut that way.
    cut = F.when(text.rlike(f"[{_NO_SPACES}]"), F.split(lower, BETWEEN_LETTERS)).otherwise(F.split(lower, BETWEEN_WORDS))
    return F.array_remove(cut, "")


def seed(tokens: Column, at: Column) -> Column:
    """Hash of the words that the mask starting at position ``at`` (from 0) looks at."""
    return F.xxhash64(*[F.get(tokens, at + i) for i in range(0, WINDOW, STRIDE)])


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """``seed``, ``shift`` (its mask's start), ``window`` (words) and the smallest ``item_id`` with that window."""
    tokens = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") >= WINDOW)
    starts = tokens.select("item_id", "tokens", F.explode(F.sequence(F.lit(0), F.size("tokens") - WINDOW)).alias("at"))
    windows = (starts.select("item_id", F.slice("tokens", F.col("at") + 1, WINDOW).alias("window"))
               .groupBy("window").agg(F.min("item_id").alias("item_id")))
    masks = windows.select("*", F.explode(F.array(*map(F.lit, range(STRIDE)))).alias("shift"))
    return masks.withColumn("seed", seed(F.col("window"), F.col("shift")))


def passages_in(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` of the text, ``item_id`` and first word ``at`` of each passage found."""
    tokens = documents.select("doc_id", F.xxhash64("text").alias("fingerprint"), words(F.col("text")).alias("tokens"))
    spots = F.sequence(F.lit(0), F.size("tokens") - (WINDOW - STRIDE + 1))
    spots = tokens.select("*", F.explode(F.when(F.size("tokens") >= WINDOW, spots)).alias("spot"))
    hits = spots.withColumn("seed", seed(F.col("tokens"), F.col("spot"))).join(F.broadcast(seeds), "seed")
    hits = hits.withColumn("at", F.col("spot") - F.col("shift")).where(
        (F.col("at") >= 0) & (F.col("at") + WINDOW <= F.size("tokens")))
    equal = reduce(Column.__add__, [
        (F.get("tokens", F.col("at") + i) == F.get("window", F.lit(i))).cast("int") for i in range(WINDOW)])
    return hits.where(equal >= WINDOW - SUBSTITUTIONS).select(
        "doc_id", "fingerprint", "item_id", "at", F.lit(WINDOW).alias("length"))


def short_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``item`` (words) and ``length`` of the items that are shorter than a window."""
    tokens = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item").between(1, WINDOW - 1))
    return tokens.groupBy("item").agg(F.min("item_id").alias("item_id")).withColumn("length", F.size("item"))


def short_items_in(documents: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """The places of documents where an item of one of ``lengths`` words stands word for word."""
    tokens = documents.select("doc_id", F.xxhash64("text").alias("fingerprint"), words(F.col("text")).alias("tokens"))
    spots = tokens.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("length")).where(
        (F.size("tokens") == F.col("length")) | ((F.col("length") >= LEAST_INSIDE) & (F.size("tokens") > F.col("length"))))
    spots = spots.select("*", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("length"))).alias("at"))
    said = F.slice("tokens", F.col("at") + 1, F.col("length"))
    hits = spots.withColumn("hash", F.xxhash64(said)).join(F.broadcast(items.withColumn("hash", F.xxhash64("item"))), ["hash", "length"])
    return hits.where(said == F.col("item")).select("doc_id", "fingerprint", "item_id", "at", "length")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain at least one benchmark passage.

    Returns one row per such document: ``doc_id``, ``fingerprint`` (of its text), ``item_id`` (the smallest
    found), ``n_windows`` (distinct positions), ``first_word`` and ``last_word`` (extent of all passages,
    counted from 0).  Clean documents have no row.

    Case, punctuation and white space do not matter.  Items of fewer than ``WINDOW`` words match word for word, and those of
    fewer than ``LEAST_INSIDE`` only a document that says nothing else.  Null and empty texts match nothing.  Rows that repeat a document count once; a document without
    ``doc_id`` is reported with a null one.
    """
    seeds = benchmark_seeds(benchmark)
    parts = -(-seeds.count() // BROADCAST_SEEDS) or 1
    found = [passages_in(documents, seeds.where(F.pmod("seed", F.lit(parts)) == i) if parts > 1 else seeds)
             for i in range(parts)]
    short = short_items(benchmark)
    counts = short.groupBy("length").count().collect()
    short_parts = -(-sum(r["count"] for r in counts) // BROADCAST_SEEDS)
    found += [short_items_in(documents, short.where(F.pmod(F.xxhash64("item"), F.lit(short_parts)) == i), sorted(r.length for r in counts))
              for i in range(short_parts)]
    return (reduce(DataFrame.union, found).groupBy("doc_id", "fingerprint", "at")
            .agg(F.min("item_id").alias("item_id"), F.max("length").alias("length"))
            .groupBy("doc_id", "fingerprint")
            .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_windows"), F.min("at").alias("first_word"),
                 (F.max(F.col("at") + F.col("length")) - 1).alias("last_word")))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of documents that contain no benchmark passage, with all their columns."""
    leaks = contaminated_documents(documents, benchmark).select(
        F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_text"))
    same = documents["doc_id"].eqNullSafe(leaks["_id"]) & (F.xxhash64(documents["text"]) == leaks["_text"])
    return documents.join(leaks, same, "left_anti")
