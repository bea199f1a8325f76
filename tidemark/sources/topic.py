"""Raw topic records: decoding, routing, tombstones, landing, schema drift, heartbeats.

Records have the columns Spark's Kafka source produces (``key``, ``value``,
``topic``, partition, offset, timestamp), here named ``kpartition``,
``koffset`` and ``ktimestamp``.  Values are JSON envelopes
``{"before", "after", "op", "ts_ms", "source"}``; a null value is a tombstone
that follows a delete so the broker can compact the key away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import flatten_images
from tidemark.session import read_if_present
from tidemark.spec import SALES, TableSpec

RAW_COLUMNS = ["key", "value", "topic", "kpartition", "koffset", "ktimestamp"]
HEARTBEAT_TOPIC = "__heartbeat.cdc1"


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Records with a value; delete events are kept, only their tombstones go."""
    return records.where(F.col("value").isNotNull())


def route_tables(records: DataFrame, include: list[str], prefix: str = "cdc1", schema: str = "SALESAPP") -> DataFrame:
    """Records of the listed source tables, each tagged with its table name (exact topic match)."""
    name = F.lit(None).cast("string")
    for t in reversed(include):
        name = F.when(F.col("topic") == F.lit(f"{prefix}.{schema}.{t}"), F.lit(t)).otherwise(name)
    return records.select(name.alias("table_name"), *RAW_COLUMNS).where(F.col("table_name").isNotNull())


def envelope_json_schema(spec: TableSpec = SALES) -> T.StructType:
    image = spec.image_struct()
    return T.StructType(
        [
            T.StructField("before", image, True),
            T.StructField("after", image, True),
            T.StructField("op", T.StringType(), True),
            T.StructField("ts_ms", T.LongType(), True),
        ]
    )


def decode(records: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Topic records of the spec's table as change events.

    Images get the known fields typed as in the landed log; unknown fields
    are ignored and missing ones are null.  An unparsable value yields null
    op, time and images.
    """
    env = F.from_json(F.col("value").cast("string"), envelope_json_schema(spec))
    key_id = F.from_json(F.col("key").cast("string"), f"{spec.key_field} bigint")[spec.key_field]
    return (
        drop_tombstones(records.where(F.col("topic") == F.lit(spec.topic)))
        .select(
            "kpartition", "koffset", "ktimestamp", key_id.alias("key_id"), "topic", env.alias("e"),
        )
        .select(
            "kpartition", "koffset", "ktimestamp", "key_id", "topic",
            F.col("e.before").alias("before"), F.col("e.after").alias("after"),
            F.col("e.op").alias("op"), F.col("e.ts_ms").alias("ts_ms"),
        )
    )


def topic_decode(records: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Decoded records: position, key, op and time first, then the flattened images."""
    meta = ["kpartition", "koffset", "ktimestamp", "key_id", "op", "ts_ms"]
    flat = flatten_images(decode(records, spec), spec, meta=meta)
    return flat.select(*meta, *[c for c in flat.columns if c not in meta])


def as_changelog(decoded: DataFrame) -> DataFrame:
    """Decoded events in the landed change-log layout."""
    return decoded.select(
        "before", "after", "op", "ts_ms", "topic",
        F.col("kpartition").alias("log_partition"), F.col("koffset").alias("log_offset"),
        F.col("ktimestamp").alias("log_time"),
    )


class TopicLanding:
    """Lands a table topic as Parquet change-log files by topic and partition.

    Files hold at most ``records_per_file`` records of one partition, in
    offset order.  Consumed offsets are stored beside the data, one row per
    partition and run.  A rerun lands only records whose offsets are not landed
    yet, also those that arrive late with a lower offset, and a record delivered
    several times lands once.  A batch is compared only with earlier runs that
    landed offsets in its own range.  Each run
    writes its own folder and stores its offsets last; readers see only the files
    of runs with stored offsets, so an interrupted run leaves nothing behind.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = SALES, records_per_file: int = 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.records_per_file = records_per_file

    @property
    def offsets_path(self) -> str:
        return f"{self.root}/_offsets"

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def consumed(self) -> DataFrame:
        schema = "topic string, kpartition int, first_offset bigint, next_offset bigint, run string"
        rows = read_if_present(lambda: self.spark.read.schema(schema).parquet(self.offsets_path))
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def land(self, records: DataFrame) -> int:
        """Land records not consumed yet; returns the number landed."""
        place = ["topic", "log_partition", "log_offset"]
        batch = as_changelog(decode(records, self.spec)).dropDuplicates(place)
        bounds = batch.agg(F.min("log_offset").alias("low"), F.max("log_offset").alias("high")).first()
        if bounds.low is None:
            return 0
        near = self.consumed().where((F.col("first_offset") <= bounds.high) & (F.col("next_offset") > bounds.low))
        landed = self._landed_by([r.run for r in near.select("run").distinct().collect()])
        log = batch.join(landed.where(F.col("log_offset").between(bounds.low, bounds.high)).select(*place), place, "left_anti")
        log = log.repartitionByRange(*place)
        log = log.sortWithinPartitions("topic", "log_partition", "log_offset")
        run = uuid.uuid4().hex[:8]
        out = f"{self.data_path}/run={run}"
        log.write.option("maxRecordsPerFile", self.records_per_file).partitionBy("topic", "log_partition").parquet(out)
        landed = self.spark.read.schema(self.spec.envelope_schema()).parquet(out)
        n = landed.count()
        if n:
            (
                landed.groupBy("topic", F.col("log_partition").alias("kpartition"))
                .agg(F.min("log_offset").alias("first_offset"), (F.max("log_offset") + 1).alias("next_offset")).withColumn("run", F.lit(run))
                .coalesce(1).write.mode("append").parquet(self.offsets_path)
            )
        return n

    def read(self) -> DataFrame:
        """The landed log with the change-log schema: the files of runs whose offsets are stored."""
        return self._landed_by([r.run for r in self.consumed().select("run").distinct().collect()])

    def _landed_by(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.spec.envelope_schema())
        df = (
            self.spark.read.schema(self.spec.envelope_schema())
            .option("basePath", self.data_path)
            .parquet(*[f"{self.data_path}/run={run}" for run in runs])
        )
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.spec.envelope_schema().fields])


def land_stream(records: DataFrame, landing: TopicLanding, checkpoint: str, trigger: dict | None = None):
    """Land a stream of topic records (for example Spark's Kafka source) micro-batch by micro-batch.

    Each micro-batch goes through ``TopicLanding.land``, whose stored offsets
    make a redelivered batch land nothing twice.  Default trigger: every 60 s.
    """
    return (
        records.writeStream.foreachBatch(lambda batch, _id: TopicLanding(batch.sparkSession, landing.root, landing.spec,
                                                                         landing.records_per_file).land(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )


def topic_schema_drift(records: DataFrame) -> DataFrame:
    """Per table topic and image field: records holding it, first and last seen."""
    v = F.col("value").cast("string")
    keys = F.array_distinct(
        F.concat(
            F.coalesce(F.json_object_keys(F.get_json_object(v, "$.before")), F.array().cast("array<string>")),
            F.coalesce(F.json_object_keys(F.get_json_object(v, "$.after")), F.array().cast("array<string>")),
        )
    )
    table_topics = F.col("topic").contains(".") & ~F.col("topic").startswith("__")
    return (
        records.where(F.col("value").isNotNull() & table_topics)
        .select("topic", "ktimestamp", F.explode(keys).alias("field"))
        .groupBy("topic", "field")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("ktimestamp").alias("first_seen"),
            F.max("ktimestamp").alias("last_seen"),
        )
    )


def heartbeat_gaps(records: DataFrame, max_gap_ms: int = 600_000, topic: str = HEARTBEAT_TOPIC) -> DataFrame:
    """Consecutive heartbeats per partition further apart than ``max_gap_ms``."""
    w = Window.partitionBy("kpartition").orderBy("ktimestamp")
    hb = records.where(F.col("topic") == F.lit(topic)).select(
        "kpartition", F.lag("ktimestamp").over(w).alias("gap_start"), F.col("ktimestamp").alias("gap_end")
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return hb.where(F.col("gap_start").isNotNull() & (gap_us > F.lit(max_gap_ms * 1000))).select(
        "kpartition", "gap_start", "gap_end", F.floor(gap_us / 1000).cast("bigint").alias("gap_ms")
    )
