"""Laws the jobs promise: accuracy bounds, exact round trips and rerun safety."""

from __future__ import annotations

import math
import os
import random
import tempfile

from pyspark.sql import functions as F
from tidemark.operators import profile as pr
from tidemark.operators import serving as sv
from tidemark.operators.apply import current_state
from tidemark.operators.envelope import RECORD_ID, change_rows, valid_events
from tidemark.sources import snapshots as sn
from tidemark.sources.tables import changelog, load
from tidemark.sources.topic import TopicLanding
from tidemark.spec import SALES


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    events = changelog(spark, sf001)
    approx = {r.day: r.approx_keys for r in pr.approx_distinct_keys_per_day(events).collect()}
    rows = change_rows(events, expand_key_changes=False)
    day = F.date_from_unix_date(((F.col("ts_ms") - F.pmod("ts_ms", F.lit(86_400_000))) / 86_400_000).cast("int"))
    exact = {r.day: r.n for r in rows.groupBy(day.alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_approx_customers_within_five_percent(spark, sf001):
    state = current_state(changelog(spark, sf001))
    approx = {r.province: r.approx_customers for r in sv.approx_distinct_customers_by_province(state).collect()}
    exact = {r.province: r.n for r in state.groupBy("province").agg(F.count_distinct("ncode_masked").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(approx[p] - n) <= 0.05 * max(n, 1)


def test_delay_quantiles_within_rank_bounds(spark, sf001):
    events = changelog(spark, sf001)
    got = {r.log_partition: r for r in pr.approx_delay_quantiles(events).collect()}
    recs = valid_events(events).where(F.col("op") != "r").dropDuplicates(RECORD_ID)
    delays = {}
    for r in recs.select("log_partition", (F.unix_millis("log_time") - F.col("ts_ms")).alias("d")).collect():
        delays.setdefault(r.log_partition, []).append(r.d)
    assert got.keys() == delays.keys()
    for p, ds in delays.items():
        ds.sort()
        n = len(ds)
        for q, name in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert ds[lo - 1] <= getattr(got[p], name) <= ds[hi - 1]


def test_landing_twice_lands_nothing_new(spark, sf001):
    records = load(spark, sf001, "topic_records")
    landing = TopicLanding(spark, tempfile.mkdtemp(prefix="land-"))
    first = landing.land(records)
    assert first > 0 and landing.land(records) == 0
    assert landing.read().count() == first
    per_file = landing.read().withColumn("f", F.input_file_name()).groupBy("f").count()
    assert per_file.agg(F.max("count")).first()[0] <= 1000


def test_records_with_lower_offsets_land_later(spark, sf0001):
    records = load(spark, sf0001, "topic_records")
    landing = TopicLanding(spark, tempfile.mkdtemp(prefix="land-"))
    late = F.col("koffset") % 2 == 0
    first, second = landing.land(records.where(~late)), landing.land(records)
    assert first > 0 and second > 0 and landing.land(records) == 0
    whole = TopicLanding(spark, tempfile.mkdtemp(prefix="land-"))
    assert whole.land(records) == first + second == landing.read().count()


def test_landed_records_equal_their_change_log_rows(spark, sf001):
    landing = TopicLanding(spark, tempfile.mkdtemp(prefix="land-"))
    landing.land(load(spark, sf001, "topic_records"))
    landed = landing.read().alias("a")
    log = changelog(spark, sf001).dropDuplicates(RECORD_ID).alias("b")
    joined = landed.join(log, RECORD_ID)
    differs = F.lit(False)
    for c in ["before", "after", "op", "ts_ms", "log_time"]:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    assert joined.count() > 0 and joined.where(differs).count() == 0


def _as_log(flat, offset_base):
    """Flattened snapshot events back in the landed-log layout."""
    def image(side):
        return F.struct(*[F.col(f"{side}_{f.name}").alias(f.name) for f in SALES.fields])

    return flat.select(
        F.when(F.col("op").isin("u", "d"), image("before")).alias("before"),
        F.when(F.col("op") != "d", image("after")).alias("after"),
        "op", "ts_ms", F.lit(SALES.topic).alias("topic"), F.lit(0).alias("log_partition"),
        (F.lit(offset_base) + F.col("id")).alias("log_offset"), F.current_timestamp().alias("log_time"),
    )


def test_snapshot_capture_applied_to_old_gives_new(spark, sf001):
    snaps = load(spark, sf001, "source_snapshots")
    events = _as_log(sn.snapshot_load(snaps, 1), 0).unionByName(_as_log(sn.capture_changes(snaps, 1, 2), 10**12))
    got = current_state(events, with_audit=False)
    want = sn.conform_snapshot(snaps, 2)
    cols = SALES.state_columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_snapshot_load_alone_rebuilds_the_snapshot(spark, sf001):
    snaps = load(spark, sf001, "source_snapshots")
    got = current_state(_as_log(sn.snapshot_load(snaps, 1), 0), with_audit=False)
    cols = SALES.state_columns
    want = sn.conform_snapshot(snaps, 1)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_landing_a_stream_of_records(spark, sf001):
    from tidemark.sources.topic import land_stream

    src = tempfile.mkdtemp(prefix="records-")
    records = load(spark, sf001, "topic_records")
    bounds = records.agg(F.percentile_approx("koffset", [0.33, 0.66], 1000).alias("q")).first().q
    # Three waves in offset order, each its own file, as a broker hands records out.
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        wave = records
        if lo is not None:
            wave = wave.where(F.col("koffset") > lo)
        if hi is not None:
            wave = wave.where(F.col("koffset") <= hi)
        wave.coalesce(1).write.mode("append").parquet(src)
    schema = records.schema
    landing = TopicLanding(spark, tempfile.mkdtemp(prefix="land-stream-"))
    q = land_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), landing,
                    tempfile.mkdtemp(prefix="land-ckpt-"), {"availableNow": True})
    q.awaitTermination()
    batch = TopicLanding(spark, tempfile.mkdtemp(prefix="land-batch-"))
    batch.land(load(spark, sf001, "topic_records"))
    assert sorted(map(tuple, landing.read().select(*RECORD_ID).collect())) == sorted(
        map(tuple, batch.read().select(*RECORD_ID).collect()))


def test_net_changes_match_the_two_states_for_several_cutoffs(spark, odd):
    from tidemark.operators.history import net_changes_between

    events = changelog(spark, odd)
    lo, hi = events.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    cols = SALES.payload_columns
    for t1, t2 in [(lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3), (lo, hi + 1), (lo + 86_400_000, lo + 86_400_001)]:
        s1 = {r.id: r for r in current_state(events.where(F.col("ts_ms") < t1), with_audit=False).collect()}
        s2 = {r.id: r for r in current_state(events.where(F.col("ts_ms") < t2), with_audit=False).collect()}
        want = {}
        for k in s1.keys() | s2.keys():
            if k not in s1:
                want[k] = ("insert", [])
            elif k not in s2:
                want[k] = ("delete", [])
            else:
                diff = [c for c in cols if s1[k][c] != s2[k][c]]
                if diff:
                    want[k] = ("update", diff)
        got = {r.id: (r.change, list(r.changed_columns)) for r in net_changes_between(events, t1, t2).collect()}
        assert got == want


def test_topic_decode_odd_records(spark):
    import datetime as dt

    from tidemark.sources.topic import topic_decode

    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    topic = SALES.topic
    # Made-up records for the test: a good update carrying an extra column, an unparsable value,
    # a record without a key, a tombstone and a record of another topic.
    good = b'{"before": null, "after": {"ID": 7, "QUANTITY": 12, "DISCOUNT_PCT": 5, "LATITUDE": 33.5}, "op": "c", "ts_ms": 9}'
    rows = [
        (b'{"ID": 7}', good, topic, 0, 1, ts),
        (b'{"ID": 8}', b"{not json", topic, 0, 2, ts),
        (None, good, topic, 1, 3, ts),
        (b'{"ID": 7}', None, topic, 0, 4, ts),
        (b'{"ID": 9}', good, "other.topic", 0, 5, ts),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, kpartition int, koffset bigint, ktimestamp timestamp")
    got = {r.koffset: r for r in topic_decode(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].key_id, got[1].op, got[1].ts_ms, got[1].after_ID, int(got[1].after_QUANTITY)) == (7, "c", 9, 7, 12)
    assert float(got[1].after_LATITUDE) == 33.5 and got[1].before_ID is None
    assert (got[2].op, got[2].ts_ms, got[2].after_ID, got[2].before_ID) == (None, None, None, None)
    assert got[3].key_id is None and got[3].after_ID == 7
