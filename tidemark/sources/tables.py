"""Reading the input tables of a tables folder, and the landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import SALES, TableSpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path for a file stream over one table file of a tables folder.

    The file source needs a folder or a glob; a one-alternative brace glob
    matches exactly that file and nothing else in the folder.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def changelog_scan(spark: SparkSession, path: str) -> DataFrame:
    """The landed change log with the schema its files carry."""
    return spark.read.parquet(path)


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog_scan(spark, table_path(tables_dir, "change_log"))


def flatten_images(events: DataFrame, spec: TableSpec = SALES, meta: list[str] | None = None) -> DataFrame:
    """Flatten ``before``/``after`` into ``before_F``/``after_F`` columns, then the meta columns.

    A null image gives null in all its columns; types stay as stored.
    """
    if meta is None:
        meta = ["op", "ts_ms", "topic", "log_partition", "log_offset", "log_time"]
    cols = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("before", "after") for name in spec.field_names]
    return events.select(*cols, *[F.col(c) for c in meta])


def flat_columns(spec: TableSpec = SALES) -> list[str]:
    return [f"{side}_{name}" for side in ("before", "after") for name in spec.field_names]
