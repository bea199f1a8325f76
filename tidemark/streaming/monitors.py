"""Streaming monitors over the change log and over the merge's commits.

* ``op_counts_hourly``: distinct valid records per source hour and op, kept in
  checkpointed streaming state (deduplication, then a streaming aggregate).
* ``dedup_records``: each log record passed downstream exactly once.
* ``ProvinceFigures``: live lines and units per province, maintained from the
  rows each merge commit replaced, so updates and deletes move figures too.
* ``ChangeFeed``: the row-level inserts, updates and deletes of each commit.

The figures and the feed are derived from two consecutive versions of the
state table, so they can be recomputed for any commit after a crash.  Each
write goes to its own ``version=<v>/attempt=<id>`` folder; a version written
twice (a redone batch) holds equal attempts, and readers take one of them.

Deduplication keeps every seen record position in the state store, so it is
exact however late a copy arrives; use Spark's RocksDB state store for long logs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conform import utc_hour_of_ms
from tidemark.operators.envelope import RECORD_ID, change_rows
from tidemark.session import read_if_present
from tidemark.sources.state_table import StateTable
from tidemark.sources.tables import flatten_images
from tidemark.spec import SALES, TableSpec


def op_counts_hourly(stream: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Streaming count of distinct valid records per UTC hour of ``ts_ms`` and op."""
    rows = change_rows(stream.dropDuplicates(RECORD_ID), spec, expand_key_changes=False)
    return rows.groupBy(utc_hour_of_ms(F.col("ts_ms")).alias("window_start"), "op").agg(F.count(F.lit(1)).alias("n"))


def dedup_records(stream: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    return flatten_images(stream.dropDuplicates(RECORD_ID), spec)


class ProvinceFigures:
    """Per-province live lines and units, one small version folder per state commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    SCHEMA = "province string, lines bigint, units_sum bigint, n_units bigint"

    def at(self, version: int) -> DataFrame:
        """Figures as of ``version``: the newest figures written at or before it.

        Versions that changed no rows (compactions) have no figures of their own.
        """
        df = read_if_present(lambda: self.spark.read.parquet(self.root))
        if df is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        row = df.where(F.col("version") <= version).agg(F.max("version")).first()[0]
        if row is None:
            return self.spark.createDataFrame([], self.SCHEMA)
        df = df.where(F.col("version") == row)
        first = df.agg(F.min("attempt")).first()[0]
        return df.where(F.col("attempt") == F.lit(first)).select("province", "lines", "units_sum", "n_units")

    def latest_version(self) -> int | None:
        df = read_if_present(lambda: self.spark.read.parquet(self.root))
        if df is None:
            return None
        return df.agg(F.max("version")).first()[0]

    def update(self, table: StateTable, version: int) -> None:
        """Figures at ``version`` = figures before it + (rows it wrote - rows it replaced)."""
        old, new = table.version_rows(version)

        def signed(df: DataFrame, sign: int) -> DataFrame:
            q = F.col("quantity")
            return df.where(~F.col("_deleted")).select(
                "province", F.lit(sign).alias("dl"), (F.coalesce(q, F.lit(0)) * sign).alias("du"),
                (q.isNotNull().cast("int") * sign).alias("dn"),
            )

        prev = self.at(version - 1).select(
            "province", F.col("lines").alias("dl"), F.col("units_sum").alias("du"), F.col("n_units").alias("dn")
        )
        figures = (
            prev.unionByName(signed(new, 1)).unionByName(signed(old, -1))
            .groupBy("province")
            .agg(F.sum("dl").cast("bigint").alias("lines"), F.sum("du").cast("bigint").alias("units_sum"),
                 F.sum("dn").cast("bigint").alias("n_units"))
            .where(F.col("lines") > 0)
        )
        figures.coalesce(1).write.parquet(f"{self.root}/version={version}/attempt=a{uuid.uuid4().hex[:8]}")

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], "province string, lines bigint, units bigint")
        return self.at(v).select(
            "province", "lines", F.when(F.col("n_units") > 0, F.col("units_sum")).alias("units")
        )


class ChangeFeed:
    """Row-level changes each commit made to the table, one folder per commit version."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = SALES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec

    def update(self, table: StateTable, version: int) -> None:
        k = self.spec.key
        old, new = table.version_rows(version)
        cols = self.spec.payload_columns
        o = old.select(k, F.struct(*cols).alias("o"), F.col("_deleted").alias("_od"))
        n = new.select(k, F.struct(*cols).alias("n"), F.col("_deleted").alias("_nd"))
        j = o.join(n, k, "full_outer")
        was = F.col("o").isNotNull() & ~F.coalesce(F.col("_od"), F.lit(True))
        now = F.col("n").isNotNull() & ~F.coalesce(F.col("_nd"), F.lit(True))
        change = (
            F.when(~was & now, F.lit("insert"))
            .when(was & ~now, F.lit("delete"))
            .when(was & now & ~F.col("o").eqNullSafe(F.col("n")), F.lit("update"))
        )
        row = F.when(change == "delete", F.col("o")).otherwise(F.col("n"))
        feed = j.select(F.col(k), change.alias("change"), row.alias("r"))
        feed = feed.where(F.col("change").isNotNull()).select(k, "change", *[F.col(f"r.{c}").alias(c) for c in cols])
        feed.write.parquet(f"{self.root}/version={version}/attempt=a{uuid.uuid4().hex[:8]}")

    def read(self) -> DataFrame:
        df = read_if_present(lambda: self.spark.read.parquet(self.root))
        if df is None:
            return self.spark.createDataFrame([], "version bigint, id bigint, change string")
        first = df.groupBy("version").agg(F.min("attempt").alias("attempt"))
        return df.join(first, ["version", "attempt"]).select(
            F.col("version").cast("bigint").alias("version"), self.spec.key, "change", *self.spec.payload_columns
        )
