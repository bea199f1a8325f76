"""A versioned current-state table on plain Parquet, spread over key buckets.

Layout under the table folder::

    data/<version>-<attempt>/bucket=<b>/part-*.parquet   stored state rows
    commits/part-*.parquet                              one row per commit
    quarantine/<label>-<attempt>/part-*.parquet         invalid records of a run

A run merges its changes into the buckets its keys hash to, writes only
those buckets into a fresh attempt folder, then appends one commit row naming
the folder, the buckets, the batch watermark and the run's counts.  Readers
only follow commit rows, so output of an attempt that failed before its commit
is never read, and a retry simply writes a new attempt folder.  The table at
version ``v`` is, for every bucket, the newest committed folder at or below
``v`` that holds that bucket.  Only the newest commit row and, per bucket, its
last rewrite and later deltas are brought to the driver.

A commit can instead be a *delta*: only the rows that changed are written,
into a delta folder for their buckets, so a small batch costs a small write
however large the table is.  Readers of a bucket then take each key's newest
row across its last rewrite and the deltas after it, and ``compact`` folds the
deltas back into plain bucket folders once enough have piled up.

Stored rows keep deleted keys (``_deleted``) and every key's position, so
late events cannot overwrite newer rows or revive deletes.  Each commit row also
holds the newest source time stored so far: rows after it are newer than anything
in the table, so only late rows are compared with stored positions.  It counts
the rows a commit changed and those it wrote, which a rewrite or a compaction
makes more.  Columns added at the source later are null in rows stored before.

There is one writer
at a time, as with a scheduled job that allows a single active run; this is an
output layout, not a table format with locks or manifests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conform import key_bucket
from tidemark.operators.apply import merge_state
from tidemark.operators.latest import latest_per_key
from tidemark.session import read_if_present
from tidemark.spec import SALES, TableSpec

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("buckets", T.ArrayType(T.IntegerType()), False),
        T.StructField("watermark", T.LongType(), True),
        T.StructField("n_records", T.LongType(), True),
        T.StructField("n_r", T.LongType(), True),
        T.StructField("n_c", T.LongType(), True),
        T.StructField("n_u", T.LongType(), True),
        T.StructField("n_d", T.LongType(), True),
        T.StructField("n_invalid", T.LongType(), True),
        T.StructField("min_ts_ms", T.LongType(), True),
        T.StructField("max_ts_ms", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("quarantine", T.StringType(), True),
        T.StructField("rows_changed", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("newest_ts_ms", T.LongType(), True),
    ]
)

REWRITE = "rewrite"
DELTA = "delta"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class StateTable:
    """Current-state table of one spec at a folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec = SALES, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.buckets = buckets or spec.buckets
        self._last = self._unset
        self._layouts: dict[int, dict] = {}

    # -- layout -------------------------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def stored_schema(self) -> T.StructType:
        return self.spec.stored_schema()

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", key_bucket(self.spec.keys, self.buckets))

    def _columns(self) -> list[str]:
        return [*self.spec.state_columns, "last_updated", *self.spec.meta_columns]

    def _write(self, rows: DataFrame, path: str) -> dict:
        """Write rows into bucket folders; returns the buckets, the number of rows and their newest source time."""
        self._with_bucket(rows).write.partitionBy("bucket").parquet(path)
        # Read back rather than observed: Spark drops an observation whose rows it finds to be none, and waits for it forever.
        per_bucket = (self.spark.read.schema("_ts_ms bigint, bucket int").parquet(path).groupBy("bucket")
                      .agg(F.count(F.lit(1)).alias("rows"), F.max("_ts_ms").alias("newest")).collect())
        return {"buckets": sorted(r.bucket for r in per_bucket), "rows": sum(r.rows for r in per_bucket),
                "newest": max((r.newest for r in per_bucket), default=None)}

    def commits(self) -> DataFrame:
        rows = read_if_present(lambda: self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path))
        return _empty(self.spark, COMMIT_SCHEMA) if rows is None else rows

    def commit_rows(self) -> list:
        """All commit rows in version order (for inspection; jobs use the bounded lookups below)."""
        return sorted(self.commits().collect(), key=lambda r: r.version)

    def refresh(self) -> "StateTable":
        self._last = self._unset
        self._layouts = {}
        self._runs = {}
        return self

    _unset = object()

    def last_commit(self):
        """The newest commit row, or None; one row is read, kept until the next commit."""
        if getattr(self, "_last", self._unset) is self._unset:
            self._last = self.commits().orderBy(F.col("version").desc()).first()
        return self._last

    def exists(self) -> bool:
        return self.last_commit() is not None

    def version(self) -> int:
        last = self.last_commit()
        return 0 if last is None else last.version

    def has_run(self, run_id: str) -> bool:
        """Whether a commit with this run id exists (a redelivered batch); answers are kept per handle."""
        runs = self.__dict__.setdefault("_runs", {})
        if run_id not in runs:
            runs[run_id] = self.exists() and bool(
                self.commits().where(F.col("run_id") == F.lit(run_id)).limit(1).collect()
            )
        return runs[run_id]

    def commit_row(self, version: int):
        return self.commits().where(F.col("version") == F.lit(version)).first()

    def layout(self, version: int | None = None) -> dict[int, tuple[str | None, list[str]]]:
        """Bucket -> (folder of its last rewrite, later delta folders) at ``version`` (default: latest).

        Worked out with Spark: only each bucket's last rewrite and the deltas
        after it reach the driver, so the cost does not grow with the number
        of commits.
        """
        key = self.version() if version is None else version
        cache = getattr(self, "_layouts", None)
        if cache is None:
            cache = self._layouts = {}
        if key in cache:
            return cache[key]
        if key == 0:
            return {}
        c = self.commits().where(F.col("version") <= F.lit(key))
        per = c.select("version", "path", "kind", F.explode("buckets").alias("b"))
        base = per.where(F.coalesce(F.col("kind"), F.lit(REWRITE)) != DELTA).groupBy("b").agg(
            F.max("version").alias("bv")
        )
        keep = per.join(base, "b", "left").where(
            (F.col("version") == F.col("bv"))
            | ((F.col("kind") == DELTA) & (F.col("bv").isNull() | (F.col("version") > F.col("bv"))))
        )
        out: dict[int, tuple[str | None, list[str]]] = {}
        for row in sorted(keep.select("b", "version", "path", "kind").collect(), key=lambda r: r.version):
            if row.kind == DELTA:
                b_base, deltas = out.get(row.b, (None, []))
                out[row.b] = (b_base, [*deltas, row.path])
            else:
                out[row.b] = (row.path, [])
        cache[key] = out
        return out

    @staticmethod
    def _bucket_paths(entry: tuple[str | None, list[str]], b: int) -> list[str]:
        base, deltas = entry
        return ([f"{base}/bucket={b}"] if base else []) + [f"{d}/bucket={b}" for d in deltas]

    # -- reads --------------------------------------------------------------------------------
    def stored(self, version: int | None = None, buckets: list[int] | None = None,
               with_bucket: bool = False, only_keys: DataFrame | None = None) -> DataFrame:
        """Stored rows, deleted keys included, at a version; optionally only some buckets.

        Buckets with delta folders are read together with them and reduced to
        each key's newest row (delta rows are always newer than what they
        replace).  ``with_bucket`` adds the bucket each row was read from.
        ``only_keys`` keeps the rows of the keys it lists, before anything is shuffled by key.
        """
        lay = self.layout(version)
        wanted = sorted(lay) if buckets is None else [b for b in sorted(set(buckets)) if b in lay]
        schema = self.stored_schema()
        if not wanted:
            empty = _empty(self.spark, schema)
            return empty.withColumn("bucket", F.lit(None).cast("int")) if with_bucket else empty
        if not with_bucket:
            out = self.spark.read.schema(schema).parquet(*[p for b in wanted for p in self._bucket_paths(lay[b], b)])
        else:
            parts = [
                self.spark.read.schema(schema).parquet(*self._bucket_paths(lay[b], b)).withColumn("bucket", F.lit(b))
                for b in wanted
            ]
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
        if only_keys is not None:
            out = out.join(only_keys, self.spec.keys, "left_semi")
        if any(lay[b][1] for b in wanted):
            out = latest_per_key(out, self.spec.keys, order=self.spec.position_columns)
        return out

    def deltas_per_bucket(self) -> dict[int, int]:
        return {b: len(d) for b, (_, d) in self.layout().items()}

    def read(self, version: int | None = None, with_audit: bool = True) -> DataFrame:
        """Live rows with the public columns."""
        cols = self.spec.state_columns + (["last_updated"] if with_audit else [])
        return self.stored(version).where(~F.col("_deleted")).select(*cols)

    def read_as_of(self, at: dt.datetime) -> DataFrame:
        """Live rows as readers saw them at a wall-clock time (commit time)."""
        at_us = int(at.timestamp() * 1_000_000)
        v = self.commits().where(F.unix_micros("committed_at") <= F.lit(at_us)).agg(F.max("version")).first()[0]
        if v is None:
            return _empty(self.spark, self.spec.state_schema())
        return self.read(v)

    # -- writes -------------------------------------------------------------------------------
    def newer_than_stored(self, incoming: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """Incoming state rows that are newer than the key's stored position.

        Older or equal rows (late or redelivered events) change nothing and are
        dropped.  Only the key and position columns of the given buckets (by
        default all) are read.
        """
        if not self.exists():
            return incoming
        keys, position = self.spec.keys, self.spec.position_columns
        stored = self.stored(buckets=buckets).select(*keys, F.struct(*position).alias("_stored"))
        joined = incoming.join(stored, keys, "left")
        return joined.where(F.col("_stored").isNull() | (F.struct(*position) > F.col("_stored"))).drop("_stored")

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """The incoming rows that change the table; only those not after its newest source time are looked up."""
        newest = self.last_commit().newest_ts_ms
        late = incoming if newest is None else incoming.where(F.col("_ts_ms") <= newest)
        buckets = [r.bucket for r in self._with_bucket(late).select("bucket").distinct().collect()]
        if not buckets:
            return incoming
        looked_up = self.newer_than_stored(late, buckets)
        return looked_up if newest is None else looked_up.unionByName(incoming.where(F.col("_ts_ms") > newest))

    def commit(self, incoming: DataFrame, run_id: str | None = None, stats: dict | None = None,
               full: bool = False, before_commit=None, delta: bool = False) -> int | None:
        """Merge state rows into the table and commit a new version.

        With ``delta`` only the rows that changed are written, as a delta
        folder for their buckets (merge on read); otherwise each touched bucket
        is rewritten with the changes merged in (copy on write).

        ``before_commit(version)`` runs after the data write and before the
        commit row, for instrumentation.  ``incoming`` holds at most one state
        row per key (see
        ``operators.apply.state_rows``).  Returns the new version, or ``None``
        when nothing changed and nothing was quarantined.  A
        run id that is already committed is skipped, so a redelivered batch
        changes nothing.
        """
        stats = dict(stats or {})
        if run_id is not None and self.has_run(run_id):
            return None
        fresh = full or not self.exists()
        incoming = incoming.select(*self._columns())
        version = self.version() + 1
        path = f"{self.root}/data/{version:08d}-{uuid.uuid4().hex[:8]}"
        if fresh:
            written = changed = self._write(incoming, path)
        elif delta:
            written = changed = self._write(self._changes(incoming), path)
        else:
            # The newer rows are a batch's worth; keeping them avoids scanning stored positions twice.
            changes = self._with_bucket(self._changes(incoming)).persist()
            try:
                sums = changes.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max("_ts_ms").alias("newest")).collect()
                changed = {"buckets": sorted(r.bucket for r in sums), "rows": sum(r.rows for r in sums),
                           "newest": max((r.newest for r in sums), default=None)}
                written = {"rows": 0}
                if sums:
                    covered = [b for b in changed["buckets"] if b in self.layout()]
                    merged = changes.drop("bucket")
                    if covered:
                        merged = merge_state(self.stored(buckets=covered), merged, self.spec)
                    written = self._write(merged, path)
            finally:
                changes.unpersist()
        if not changed["buckets"] and not stats.get("quarantine"):
            return None
        if before_commit is not None:
            before_commit(version)
        stats |= {"kind": DELTA if (delta and not fresh) else REWRITE, "rows_changed": changed["rows"], "rows_written": written["rows"],
                  "newest_ts_ms": self._newest(changed["newest"])}
        self._append_commit(version, path, changed["buckets"], run_id, stats)
        return version

    def _newest(self, written: int | None) -> int | None:
        """The newest source time in the table after a write; None while it is unknown for older rows."""
        if not self.exists():
            return written
        before = self.last_commit().newest_ts_ms
        return before if before is None or written is None else max(before, written)

    def compact(self, min_deltas: int = 1, buckets: list[int] | None = None) -> int | None:
        """Rewrite buckets holding at least ``min_deltas`` delta folders into plain bucket folders."""
        targets = [b for b, n in sorted(self.deltas_per_bucket().items())
                   if n >= min_deltas and (buckets is None or b in buckets)]
        if not targets:
            return None
        version = self.version() + 1
        path = f"{self.root}/data/{version:08d}-{uuid.uuid4().hex[:8]}"
        written = self._write(self.stored(buckets=targets), path)
        stats = {"kind": REWRITE, "watermark": self.last_commit().watermark, "rows_changed": 0, "rows_written": written["rows"],
                 "newest_ts_ms": self._newest(written["newest"])}
        self._append_commit(version, path, targets, f"compact-{version}", stats)
        return version

    def replace_all(self, rows: DataFrame, run_id: str | None = None, stats: dict | None = None) -> int | None:
        """Commit ``rows`` as the whole table: every bucket is rewritten from them."""
        if run_id is not None and self.has_run(run_id):
            return None
        version = self.version() + 1
        path = f"{self.root}/data/{version:08d}-{uuid.uuid4().hex[:8]}"
        written = self._write(rows.select(*self._columns()), path)
        for b in set(range(self.buckets)) - set(written["buckets"]):
            _empty(self.spark, self.stored_schema()).write.parquet(f"{path}/bucket={b}")
        stats = {**(stats or {}), "kind": REWRITE, "rows_changed": written["rows"], "rows_written": written["rows"],
                 "newest_ts_ms": written["newest"]}
        self._append_commit(version, path, list(range(self.buckets)), run_id, stats)
        return version

    def _append_commit(self, version: int, path: str, buckets: list[int], run_id: str | None, stats: dict) -> None:
        row = {
            "version": version,
            "committed_at": stats.pop("committed_at", None) or dt.datetime.now(dt.timezone.utc),
            "run_id": run_id,
            "path": path,
            "buckets": buckets,
        }
        for f in COMMIT_SCHEMA.fields[5:]:
            row[f.name] = stats.get(f.name)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        if run_id is not None:
            self.__dict__.setdefault("_runs", {})[run_id] = True
        prev_layout = {} if version == 1 else self._layouts.get(version - 1)
        self._last = T.Row(**{f.name: row[f.name] for f in COMMIT_SCHEMA.fields})
        if prev_layout is not None:
            nxt = dict(prev_layout)
            for b in buckets:
                if row["kind"] == DELTA:
                    b_base, deltas = nxt.get(b, (None, []))
                    nxt[b] = (b_base, [*deltas, path])
                else:
                    nxt[b] = (path, [])
            self._layouts[version] = nxt

    def version_rows(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Stored rows that commit ``version`` replaced, and the rows it wrote.

        For a delta commit these are the changed rows alone; a rewrite replaces whole buckets.
        """
        row = self.commit_row(version)
        if row is None:
            raise ValueError(f"no commit {version}")
        if row.kind != DELTA or not row.buckets:
            return self.stored(version - 1, buckets=row.buckets), self.stored(version, buckets=row.buckets)
        new = self.spark.read.schema(self.stored_schema()).parquet(*[f"{row.path}/bucket={b}" for b in row.buckets])
        return self.stored(version - 1, buckets=row.buckets, only_keys=new.select(*self.spec.keys)), new

    def write_quarantine(self, invalid: DataFrame, label: str) -> str:
        path = f"{self.root}/quarantine/{label}-{uuid.uuid4().hex[:8]}"
        invalid.write.parquet(path)
        return path

    def quarantined(self) -> DataFrame:
        """Invalid records of committed runs; what an attempt without a commit set aside is not read."""
        named = self.commits().where("quarantine IS NOT NULL").select("quarantine").collect()
        return self.spark.read.parquet(*[r.quarantine for r in named]) if named else _empty(self.spark, T.StructType([]))

    def version_of(self, run_id: str) -> int | None:
        """The version that a run committed."""
        row = self.commits().where(F.col("run_id") == F.lit(run_id)).first()
        return None if row is None else row.version
