"""Second tables, growing schemas, repairs and figures per version, on made-up rows and against direct counts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from events import T0, event, frame
from tidemark.operators import baskets, offsets, reconcile
from tidemark.plans import history_jobs, table_sql
from tidemark.plans.schema_jobs import with_added_fields
from tidemark.plans.state_jobs import purge_tombstones, rebuild_table
from tidemark.sources.topic import TopicLanding, as_changelog, decode
from tidemark.spec import SALES, SALES_WITH_DISCOUNT

LINE = ("l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz")


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="tables-")


def line(order, number, day, part=1, flag="N", quantity=1.0):
    return order, part, 1, number, quantity, 1.0, 0.0, 0.0, flag, "O", None if day is None else dt.datetime(1998, 1, day)


def test_record_found_only_in_the_topic_brings_its_added_field(spark):
    def record(offset, after):
        value = json.dumps({"before": None, "after": after, "op": "u", "ts_ms": T0 + offset}).encode()
        return json.dumps({"ID": after["ID"]}).encode(), value, SALES.topic, 0, offset, dt.datetime(2024, 3, 1)

    records = spark.createDataFrame(
        [record(1, {"ID": 1, "CITY": "new", "DISCOUNT_PCT": 5}), record(2, {"ID": 2, "DISCOUNT_PCT": 2.5}), record(3, {"ID": 3})],
        "key binary, value binary, topic string, kpartition int, koffset long, ktimestamp timestamp")
    log = frame(spark, [event("u", 1, T0 + 1, 7, offset=1), event("c", 9, T0, 7, offset=0)])
    joined = with_added_fields(log, as_changelog(decode(records, SALES_WITH_DISCOUNT)), SALES, SALES_WITH_DISCOUNT)
    from tidemark.operators.apply import current_state
    got = {r.id: (r.city, r.quantity, r.discount_pct) for r in current_state(joined, SALES_WITH_DISCOUNT).collect()}
    assert got == {1: ("Town", 7, 5), 2: (None, None, None), 3: (None, None, None)}


def test_repair_changes_only_listed_ids_and_a_second_finds_nothing(spark):
    old = dt.datetime(2024, 1, 1)
    state = rebuild_table(spark, frame(spark, [event("c", k, T0, k) for k in range(1, 6)]), tempfile.mkdtemp()).read(with_audit=False)
    source = state.where("id != 4")
    replica = state.where("id != 1").unionByName(state.where("id = 2")).withColumn("last_updated", F.lit(old))
    replica = replica.withColumn("city", F.when(F.col("id") == 5, "elsewhere").otherwise(F.col("city")))
    alone = spark.createDataFrame([(5,)], "id long")
    changes = reconcile.corrections(source, replica, alone)
    assert {r.id: (r.action, r.quantity) for r in changes.collect()} == {1: ("insert", 1), 2: ("update", 2), 4: ("delete", None)}
    repaired = reconcile.corrected(
        replica, changes, now=dt.datetime(2024, 2, 2))
    assert {r.id: (r.city, r.last_updated == old) for r in repaired.collect()} == {
        1: ("Town", False), 2: ("Town", False), 3: ("Town", True), 5: ("elsewhere", True)}
    assert reconcile.corrections(source, repaired, alone).count() == 0


def test_rows_changed_and_rewritten_per_run(spark, sf0001):
    got = history_jobs.bucket_write_amplification(spark, sf0001)
    assert_same(got, duck(sf0001), table_sql.ROWS_CHANGED_AND_STORED_SQL, ["run_id", "rows_changed", "rows_stored"])
    assert got.where("rows_changed > rows_rewritten or rows_rewritten > rows_stored or buckets_touched > least(16, rows_changed)").count() == 0
    one = history_jobs.bucket_write_amplification(spark, sf0001, n=1)
    assert one.where("rows_changed > 0 and rows_rewritten != rows_stored").count() == 0


def test_commit_latency_of_overlapping_batches(spark):
    log = frame(spark, [event("c", k, T0 + k, 1, offset=k, arrival=T0 + 100 - k) for k in range(50)])
    at = dt.datetime(2024, 3, 1, 0, 1)
    commits = [(1, SALES.topic, 0, 0, 3, at), (1, SALES.topic, 0, 2, 5, None), (2, SALES.topic, 0, 0, 50, at), (3, SALES.topic, 0, 60, 70, at),
               (4, SALES.topic, 0, 5, 9, None), (5, SALES.topic, 1, 0, 9, at), (6, SALES.topic, 0, 7, 7, at)]
    frame_ = spark.createDataFrame(commits, "batch_id long, topic string, log_partition int, start_offset long, end_offset long, committed_at timestamp")
    got = {r.batch_id: (r.n_records, r.delay_ms) for r in offsets.commit_latency(frame_, log).collect()}
    assert got == {1: (5, 59_900), 2: (50, 59_900), 3: (0, None), 5: (0, None), 6: (0, None)}


@pytest.mark.parametrize("per_block", [2, 500])
def test_product_pairs_do_not_depend_on_blocks(spark, per_block):
    held = spark.range(40).select(F.lit("i").alias("invoice"), F.format_string("p%02d", "id").alias("product"))
    pairs = baskets.product_pairs(held, per_block)
    assert pairs.count() == 40 * 39 // 2 == pairs.where("product_a < product_b").distinct().count()


def test_landing_drops_repeats_within_a_batch(spark, sf0001, root):
    from tidemark.sources.tables import load
    records = load(spark, sf0001, "topic_records")
    landing = TopicLanding(spark, root)
    once = decode(records).count()
    assert landing.land(records.union(records)) == once and landing.land(records) == 0 and landing.read().count() == once


def test_two_purges_with_the_same_cutoff(spark, root):
    table = rebuild_table(spark, frame(spark, [event("c", 1, T0, 5), event("d", 2, T0)]), root)
    purge_tombstones(table, T0 + 1)
    table.commit(rebuild_table(spark, frame(spark, [event("d", 3, T0)]), tempfile.mkdtemp()).stored())
    purge_tombstones(table, T0 + 1)
    assert [r.id for r in table.stored().collect()] == [1]
