"""JDBC access to the source and serving databases, beside the lake tables.

The reader splits the key range into ``num_partitions`` parallel range queries
(``partitionColumn``/``lowerBound``/``upperBound``) with a bounded fetch size,
so no task pulls the whole table.  The writer publishes the serving
projection into a database table, replacing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.serving import FACT_SALES, fact_sales
from tidemark.spec import SALES, TableSpec


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int = 64, fetch_size: int = 1000, properties: dict | None = None) -> DataFrame:
    """Read a database table in parallel key ranges."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def publish_serving_table(state: DataFrame, url: str, table: str = FACT_SALES, properties: dict | None = None,
                          spec: TableSpec = SALES, num_partitions: int = 16) -> None:
    """Replace a serving-database table with the FACT_SALES projection of the state."""
    writer = fact_sales(state, spec).repartition(num_partitions).write.format("jdbc").mode("overwrite")
    writer = writer.option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
