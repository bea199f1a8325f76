"""One spelling for each name in the columns by which sales are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ["provider", "city", "province", "gd_cat", "gd_brand"]


def spellings(state: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each value of the given columns, the number of lines that hold it, and the standard spelling of its name.

    Values are the same name when they differ only in case and outer spaces.  The standard is the spelling, without outer
    spaces, that most lines hold; of equally common ones the smallest by code point.  Lines are counted per value before anything else
    is done, so the rest works on distinct values, however common one of them is.
    """
    columns = columns or DIMENSIONS
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    held = state.select(F.inline(values)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    named = held.withColumn("spelling", F.trim("value")).withColumn("name", F.lower("spelling"))
    common = F.sum("lines").over(Window.partitionBy("column_name", "name", "spelling"))
    best = F.min(F.struct(-F.col("common"), F.col("spelling"))).over(Window.partitionBy("column_name", "name"))
    return named.withColumn("common", common).select("column_name", "value", best["spelling"].alias("standard"), "lines")


def with_standard_spellings(rows: DataFrame, found: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows with each value replaced by its standard spelling; all other columns stay as they are."""
    out = rows
    for c in columns or DIMENSIONS:
        other = found.where((F.col("column_name") == c) & (F.col("value") != F.col("standard")))
        out = out.join(other.select(F.col("value").alias(c), F.col("standard").alias("_standard")), c, "left")
        out = out.withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(*rows.columns)
