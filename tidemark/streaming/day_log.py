"""The change log kept by day of source time, in few large files.

A sink lands the log in many small files by arrival.  ``DayLog`` follows them and stores every record once under the day of
its source time, so a job over a period opens only that period's folders::

    data/<attempt>/day=<day>/part-*.parquet    records
    commits/part-*.parquet                     one row per run and day it wrote

A run adds the new records of each day in a folder of their own.  Once a day has ``merge_after`` folders, the next run
that touches it writes the whole day anew.  Readers follow the commit rows, which appear together, so they see either a day's
old files or its new ones, and never those of a run that failed.  There is one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.conform import epoch_ms_to_date
from tidemark.operators.envelope import RECORD_ID
from tidemark.session import read_if_present
from tidemark.spec import SALES, TableSpec
from tidemark.streaming.merge import MAX_FILES_PER_TRIGGER, changelog_stream

COMMITS = "version bigint, run_id string, event_day date, path string, whole_day boolean"


class DayLog:
    """A change log by day of source time at a folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = SALES, records_per_file: int = 1_000_000, merge_after: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.records_per_file = records_per_file
        self.merge_after = merge_after

    def commits(self) -> DataFrame:
        rows = read_if_present(lambda: self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits"))
        return self.spark.createDataFrame([], COMMITS) if rows is None else rows

    def folders(self) -> dict[dt.date | None, list[str]]:
        """The folders that hold each day now: the last one with the whole day and those added since."""
        last_whole = F.max(F.when(F.col("whole_day"), F.col("version"))).over(Window.partitionBy("event_day"))
        current = self.commits().withColumn("_from", F.coalesce(last_whole, F.lit(0))).where("version >= _from")
        out: dict[dt.date | None, list[str]] = {}
        for row in current.collect():
            out.setdefault(row.event_day, []).append(f"{row.path}/day={row.event_day or 'none'}")
        return out

    def read(self, days: list[dt.date | None] | None = None) -> DataFrame:
        """The records of the given days (default: all) with their ``event_day``; other days' files are not opened."""
        schema = self.spec.envelope_schema().add("event_day", "date")
        paths = [p for day, held in self.folders().items() if days is None or day in days for p in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, records: DataFrame, run_id: str) -> None:
        """Store the records that are not stored yet.  A run id that is already committed changes nothing."""
        if self.commits().where(F.col("run_id") == run_id).limit(1).count():
            return
        columns = [f.name for f in self.spec.envelope_schema().fields]
        batch = records.select(*columns, epoch_ms_to_date(F.col("ts_ms")).alias("event_day")).dropDuplicates(RECORD_ID).persist()
        try:
            days = [r.event_day for r in batch.select("event_day").distinct().collect()]
            # Copies of a record have the same source time, so only the days at hand can hold them.
            new = batch.join(self.read(days).select(*RECORD_ID), RECORD_ID, "left_anti").select(*batch.columns).persist()
            try:
                self._write(new, run_id)
            finally:
                new.unpersist()
        finally:
            batch.unpersist()

    def _write(self, new: DataFrame, run_id: str) -> None:
        days = [r.event_day for r in new.select("event_day").distinct().collect()]
        if not days:
            return
        held = self.folders()
        whole = [d for d in days if len(held.get(d, [])) >= self.merge_after]
        rows = new.unionByName(self.read(whole)) if whole else new
        files = -(-rows.count() // self.records_per_file)
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        # Ranges of source time: the number of files follows the data, and a busy day is split over several tasks.
        spread = rows.repartitionByRange(files, "event_day", "ts_ms", "log_offset").sortWithinPartitions("event_day", "ts_ms", "log_offset")
        spread.withColumn("day", F.coalesce(F.col("event_day").cast("string"), F.lit("none"))).write.partitionBy("day").parquet(path)
        version = (self.commits().agg(F.max("version")).first()[0] or 0) + 1
        done = [(version, run_id, day, path, day in whole or day not in held) for day in days]
        self.spark.createDataFrame(done, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def follow(self, landed: str, checkpoint: str, max_files: int = 20 * MAX_FILES_PER_TRIGGER) -> DayLog:
        """Take in every file that landed since the last run with this checkpoint."""
        def take(batch: DataFrame, batch_id: int) -> None:
            DayLog(batch.sparkSession, self.root, self.spec, self.records_per_file, self.merge_after).add(batch, f"{checkpoint}#{batch_id}")

        query = (changelog_stream(self.spark, landed, self.spec, max_files).writeStream.foreachBatch(take)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        return self
