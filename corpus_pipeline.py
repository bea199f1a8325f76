"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order to the ``documents`` table.  Each stage gets what the
one before kept, as a stored table, and returns documents with the same columns; the last returns the packed
pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import stored, unused_name
from tidemark.llm.decontaminate import without_contaminated
from tidemark.llm.exact_duplicates import without_exact_duplicates
from tidemark.llm.jobs import QUALITY_THRESHOLD, quality_model, table, tokenizer_file
from tidemark.llm.near_duplicates import without_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import with_quality_score


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = unused_name("score", docs)
    return with_quality_score(docs, quality_model(docs, tables_dir), score).where(F.col(score) >= QUALITY_THRESHOLD).drop(score)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, over shingles of five words."""
    return without_near_duplicates(docs, words_per_shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents packed into training sequences."""
    return pack_documents(docs, tokenizer_file(), end_id=0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
