"""Scalar column functions: UTC dates, padding, range checks, buckets."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.conform import epoch_ms_to_date, fits_bigint, key_bucket, lookback_cutoff, trim_padding


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_epoch_ms_to_date_is_zone_free(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1704067200000,), (1704153599000,), (-1,), (-86400000,)], "ms bigint")
        got = [r[0] for r in df.select(epoch_ms_to_date(F.col("ms"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(1969, 12, 31), dt.date(1969, 12, 31)]


def test_trim_padding_removes_spaces_only(spark):
    df = spark.createDataFrame([("   ",), ("  a\t  ",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_padding(F.col("s"))).collect()] == ["", "a\t", None]


def test_bigint_range(spark):
    vals = [decimal.Decimal("9999999999999999999"), decimal.Decimal("9223372036854775807"),
            decimal.Decimal("-9223372036854775808"), decimal.Decimal("-9223372036854775809"), None]
    df = spark.createDataFrame([(v,) for v in vals], "d decimal(19,0)")
    assert [r[0] for r in df.select(fits_bigint(F.col("d"))).collect()] == [False, True, True, False, True]


def test_key_bucket_is_stable_and_in_range(spark):
    df = spark.range(0, 2000).select(F.col("id"), key_bucket(F.col("id"), 16).alias("b"))
    first = {r.id: r.b for r in df.collect()}
    again = {r.id: r.b for r in df.repartition(7).collect()}
    assert first == again and set(first.values()) <= set(range(16)) and len(set(first.values())) == 16


def test_lookback_cutoff_whole_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 12, 0, 0, 999000, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(lookback_cutoff(F.col("t"), 3600)).first()[0] == (1709294400 - 3600) * 1000


def test_date_field_consistency_issues(spark):
    from tidemark.operators.serving import date_field_consistency

    # Made-up state rows, one per case.
    rows = [
        (1, "2024/03/01", 2024, 3, 1, dt.date(2024, 3, 1)),
        (2, "01-03-2024", 2024, 3, 1, dt.date(2024, 3, 1)),
        (3, None, 2024, 3, 1, dt.date(2024, 3, 1)),
        (4, "2024/03/02", 2024, 3, 1, dt.date(2024, 3, 1)),
        (5, "2024/03/01", 2024, 3, 1, dt.date(2024, 3, 2)),
        (6, None, None, None, None, None),
        (7, "2024/03/01", 2024, 3, 1, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, p_date string, year bigint, month bigint, day bigint, m_date date")
    got = {r.id: r.issue for r in date_field_consistency(df).collect()}
    assert got == {2: "p_date_format", 3: "p_date_mismatch", 4: "p_date_mismatch", 5: "m_date_mismatch",
                   7: "m_date_mismatch"}


def test_consumer_lag_and_rewinds_on_made_up_commits(spark):
    from events import event, frame
    from tidemark.operators.offsets import consumer_lag, group_offset_rewinds

    log = frame(spark, [event("c", i, i, 1, offset=i, partition=0) for i in range(10)])
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    topic = "cdc1.SALESAPP.CUSTOMERS"
    # Made-up commits: group g rewinds partition 0 to 0 then moves to 4; partition 9 never landed.
    commits = spark.createDataFrame(
        [("g", topic, 0, 6, t, None), ("g", topic, 0, 0, t + dt.timedelta(hours=1), "rewind"),
         ("g", topic, 0, 4, t + dt.timedelta(hours=2), None), ("g", topic, 9, 3, t, None)],
        "group_id string, topic string, kpartition int, committed_offset bigint, committed_at timestamp, metadata string",
    )
    lag = {r.kpartition: (r.committed_offset, r.end_offset, r.lag, r.backlog) for r in consumer_lag(log, commits).collect()}
    assert lag == {0: (4, 10, 6, 6), 9: (3, None, None, 0)}
    rw = [(r.kpartition, r.committed_offset, r.previous_offset) for r in group_offset_rewinds(commits).collect()]
    assert rw == [(0, 0, 6)]


def test_heartbeat_gaps_and_run_health_on_made_up_rows(spark):
    from tidemark.operators.runs import apply_run_health
    from tidemark.sources.topic import heartbeat_gaps

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    # Made-up heartbeats: equal timestamps, a 20-minute gap, and a record with a null value.
    beats = spark.createDataFrame(
        [(None, b"{}", "__heartbeat.cdc1", 0, 1, t), (None, b"{}", "__heartbeat.cdc1", 0, 2, t),
         (None, None, "__heartbeat.cdc1", 0, 3, t + 20 * m), (None, b"{}", "__heartbeat.cdc1", 0, 4, t + 25 * m)],
        "key binary, value binary, topic string, kpartition int, koffset bigint, ktimestamp timestamp",
    )
    assert [(r.gap_ms, r.gap_start.timestamp() == t.timestamp()) for r in heartbeat_gaps(beats).collect()] == [(1_200_000, True)]

    # Made-up schedule: a failed attempt and its retry, then a success the next day and a running run.
    runs = spark.createDataFrame(
        [(1, "d", t, 1, t + m, t + 2 * m, "failed"), (2, "d", t, 2, t + 3 * m, t + 4 * m, "success"),
         (3, "d", t + 1440 * m, 1, t + 1441 * m, t + 1443 * m, "success"), (4, "d", t + 1500 * m, 1, t + 1501 * m, None, "running")],
        "run_id bigint, dag_id string, logical_at timestamp, attempt int, started_at timestamp, finished_at timestamp, status string",
    )
    got = {r.day: r for r in apply_run_health(runs).collect()}
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    assert (got[d1].n_scheduled, got[d1].n_attempts, got[d1].n_failed, got[d1].n_retried, got[d1].max_gap_s) == (1, 2, 1, 1, None)
    assert got[d1].avg_duration_s == 60.0
    assert (got[d2].n_scheduled, got[d2].n_attempts, got[d2].max_gap_s, got[d2].avg_duration_s) == (2, 2, 1438 * 60.0, 120.0)


def test_schema_drift_and_routing_on_made_up_records(spark):
    from tidemark.sources.topic import route_tables, topic_schema_drift

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    # Made-up records: a column appears in the third record; other topics must be ignored or routed.
    recs = [
        (None, b'{"before": null, "after": {"ID": 1, "CITY": "A"}}', "cdc1.SALESAPP.CUSTOMERS", 0, 1, t),
        (None, b'{"before": {"ID": 1, "CITY": "A"}, "after": {"ID": 1, "CITY": "B"}}', "cdc1.SALESAPP.CUSTOMERS", 0, 2, t + h),
        (None, b'{"before": null, "after": {"ID": 2, "CITY": "C", "DISCOUNT_PCT": 5}}', "cdc1.SALESAPP.CUSTOMERS", 0, 3, t + 2 * h),
        (None, b'{"ts_ms": 1}', "__heartbeat.cdc1", 0, 1, t),
        (None, b'{"ddl": "x"}', "cdc1", 0, 1, t),
        (None, b'{"before": null, "after": {"ID": 5}}', "cdc1.SALESAPP.RETURNS", 0, 1, t),
        (None, None, "cdc1.SALESAPP.CUSTOMERS", 0, 4, t + 3 * h),
    ]
    df = spark.createDataFrame(recs, "key binary, value binary, topic string, kpartition int, koffset bigint, ktimestamp timestamp")
    drift = {(r.topic, r.field): r.n_records for r in topic_schema_drift(df).collect()}
    assert drift == {
        ("cdc1.SALESAPP.CUSTOMERS", "ID"): 3, ("cdc1.SALESAPP.CUSTOMERS", "CITY"): 3,
        ("cdc1.SALESAPP.CUSTOMERS", "DISCOUNT_PCT"): 1, ("cdc1.SALESAPP.RETURNS", "ID"): 1,
    }
    routed = sorted((r.table_name, r.koffset) for r in route_tables(df, ["CUSTOMERS", "RETURNS"]).collect())
    assert routed == [("CUSTOMERS", 1), ("CUSTOMERS", 2), ("CUSTOMERS", 3), ("CUSTOMERS", 4), ("RETURNS", 1)]
    assert route_tables(df, ["customers"]).count() == 0
