"""Jobs over a folder of tables: each applies one operator to the whole table it is meant for.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import contaminated_documents
from tidemark.llm.exact_duplicates import exact_duplicate_groups
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.quality import QualityModel, fit_quality, with_quality_score
from tidemark.llm.secret_scan import fit_secret_filter, labelled_findings, scan_secrets
from tidemark.llm.tokens import count_tokens
from tidemark.llm.top_products import greatest_products

QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept for tests of the quality classifier: a fifth, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 512 tokens."""
    return count_tokens(table(spark, tables_dir, "documents"), tokenizer_file(), limit=512)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return find_personal_data(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark passages."""
    return contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("fingerprint")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, over shingles of four words."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"), words_per_shingle=4, percent=80)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document."""
    return exact_duplicate_groups(table(spark, tables_dir, "documents"))


def quality_model(documents: DataFrame, tables_dir: str) -> QualityModel | None:
    """The classifier fitted on the labels that are not held out."""
    labels = table(documents.sparkSession, tables_dir, "labels")
    return fit_quality(documents, labels.where(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether it was held out of the fit."""
    documents = table(spark, tables_dir, "documents")
    scored = with_quality_score(documents.select("doc_id", "text"), quality_model(documents, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), end_id=0)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, without false positives."""
    return scan_secrets(table(spark, tables_dir, "documents"), fit_secret_filter(labelled_findings(spark)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth vector with all others."""
    return greatest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
