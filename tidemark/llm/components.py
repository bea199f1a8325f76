"""Connected components of an undirected graph of any size, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back: lost executors cost no recomputation."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(name: str, df: DataFrame) -> str:
    """A column name like ``name`` that the rows do not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges(a, b)`` hangs on one root, and no root on another node."""
    above = edges.union(edges.select("b", "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return above.where("low != high").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node of ``edges(a, b)``.

    Each pass hangs every node's larger neighbours on its smallest neighbour, then every node's
    smaller ones likewise, until the graph is a set of stars; the number of passes grows with the
    logarithm of the longest path.  Minima are taken before rows are moved, and a node with very
    many neighbours is only ever joined with one row, so Spark can split it.  A pass makes at most one
    row per edge and node, so rows that repeat are only removed at its end.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while not are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(down).where("a != b").distinct(), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
