"""The apply rule, batch by batch, and the legacy rule sets, on hand-written event sequences."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from events import event, frame
from tidemark.operators.apply import build_state, current_state, legacy_stream_merge_empty, state_rows
from tidemark.operators.envelope import change_rows
from tidemark.operators.latest import latest_per_key
from tidemark.sources.state_table import StateTable


def apply_batches(spark, batches):
    """Commit each batch into a new table the way the streaming merge does; return {id: quantity}."""
    table = StateTable(spark, tempfile.mkdtemp(prefix="apply-"))
    for i, rows in enumerate(batches):
        incoming = state_rows(latest_per_key(change_rows(frame(spark, rows))))
        table.refresh().commit(incoming, run_id=f"b{i}")
    live = table.refresh().read().select("id", "quantity").collect()
    return {r.id: r.quantity for r in live}


# (name, batches of events for key 1, expected {id: quantity} under our rule)
CASES = [
    ("insert", [[event("c", 1, 1, 5)]], {1: 5}),
    ("update", [[event("c", 1, 1, 5)], [event("u", 1, 2, 6)]], {1: 6}),
    ("delete", [[event("c", 1, 1, 5)], [event("d", 1, 2, 5)]], {}),
    ("create and delete together", [[event("c", 1, 1, 5), event("d", 1, 2, 5)]], {}),
    ("delete of an unknown key", [[event("d", 1, 1, 5)]], {}),
    ("snapshot row", [[event("r", 1, 1, 5)]], {1: 5}),
    ("create and update together", [[event("c", 1, 1, 5), event("u", 1, 2, 6)]], {1: 6}),
    ("delete and re-create", [[event("c", 1, 1, 5)], [event("d", 1, 2, 5), event("c", 1, 3, 9)]], {1: 9}),
    ("update to null", [[event("c", 1, 1, 5)], [event("u", 1, 2, None)]], {1: None}),
    ("tied times, rising offsets", [[event("c", 1, 1, 5)], [event("u", 1, 2, 6, offset=10), event("u", 1, 2, 7, offset=11)]],
     {1: 7}),
    ("late update", [[event("c", 1, 1, 5)], [event("u", 1, 3, 7)], [event("u", 1, 2, 6)]], {1: 7}),
    ("create redelivered after delete", [[event("c", 1, 1, 5)], [event("d", 1, 3, 5)], [event("c", 1, 1, 5)]], {}),
    ("key change", [[event("c", 1, 1, 5)], [event("u", 2, 2, 5, before_key=1)]], {2: 5}),
]


@pytest.mark.parametrize("name,batches,expected", CASES, ids=[c[0] for c in CASES])
def test_apply_rule_batch_by_batch(spark, name, batches, expected):
    assert apply_batches(spark, batches) == expected


@pytest.mark.parametrize("name,batches,expected", CASES, ids=[c[0] for c in CASES])
def test_whole_log_at_once_gives_the_same(spark, name, batches, expected):
    rows = [e for b in batches for e in b]
    got = {r.id: r.quantity for r in current_state(frame(spark, rows)).collect()}
    assert got == expected


def test_invalid_events_are_ignored(spark):
    rows = [
        event("c", 1, 1, 5),
        event(None, 1, 2, 9),
        event("t", 1, 3, 9),
        event("c", None, 4, 9),
        event("u", 1, 5, 9, no_image=True),
        event("u", 1, 6, "99999999999999999999"[:19]),
    ]
    got = {r.id: r.quantity for r in current_state(frame(spark, rows)).collect()}
    assert got == {1: 5}


def test_deletes_are_remembered_with_position(spark):
    rows = [event("c", 1, 1, 5), event("d", 1, 2, 5, offset=7, partition=3)]
    st = build_state(frame(spark, rows)).collect()
    assert [(r.id, r._deleted, r._ts_ms, r._log_offset, r._log_partition) for r in st] == [(1, True, 2, 7, 3)]


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([event("c", 1, 1, 5)], {1: 5}),
        ([event("r", 1, 1, 5)], {}),
        ([event("c", 1, 1, 5), event("u", 1, 2, 6)], {}),
        ([event("c", 1, 1, 5), event("d", 1, 2)], {}),
        ([event("c", 1, 1, 5), event("u", 1, 2, None)], {}),
    ],
)
def test_legacy_stream_merge_on_empty_table(spark, rows, expected):
    got = {r.id: r.quantity for r in legacy_stream_merge_empty(frame(spark, rows)).collect()}
    assert got == expected


def test_legacy_flatten_keeps_old_value_on_update_to_null(spark):
    from tidemark.operators.envelope import coalesce_flatten

    rows = [event("u", 1, 2, None)]
    df = frame(spark, rows).withColumn("before", F.col("after").withField("QUANTITY", F.lit(5).cast("decimal(19,0)")))
    assert coalesce_flatten(df).select("quantity").first()[0] == 5


def test_late_changes_flags_rows_not_newer_than_stored(spark):
    from tidemark.operators.apply import late_changes

    stored = build_state(frame(spark, [event("c", 1, 5, 5), event("c", 2, 5, 5)]))
    incoming = build_state(frame(spark, [event("u", 1, 3, 6), event("u", 2, 9, 6), event("c", 3, 1, 1)]))
    got = {r.id: r._late for r in late_changes(stored, incoming).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_delete_then_insert_keeps_duplicates(spark):
    from tidemark.operators.apply import legacy_batch_apply

    target = current_state(frame(spark, [event("c", 1, 1, 5), event("c", 2, 1, 5)]), with_audit=False)
    out = legacy_batch_apply(target, frame(spark, [event("c", 1, 2, 7), event("u", 2, 2, 8), event("d", 3, 2, 1)]))
    assert sorted((r.id, r.quantity) for r in out.collect()) == [(1, 5), (1, 7), (2, 8)]


def test_versions_and_commit_times(spark):
    import datetime as dt

    table = StateTable(spark, tempfile.mkdtemp(prefix="versions-"))
    t1 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 3, 2, 12, tzinfo=dt.timezone.utc)
    for i, (rows, at) in enumerate([([event("c", 1, 1, 5), event("c", 2, 1, 6)], t1), ([event("u", 1, 2, 7)], t2)]):
        incoming = state_rows(latest_per_key(change_rows(frame(spark, rows))))
        table.refresh().commit(incoming, run_id=f"v{i}", stats={"committed_at": at})
    table.refresh()

    def q(df):
        return sorted((r.id, r.quantity) for r in df.collect())

    assert q(table.read(1)) == [(1, 5), (2, 6)]
    assert q(table.read(2)) == [(1, 7), (2, 6)]
    assert q(table.read_as_of(t1 + dt.timedelta(hours=1))) == [(1, 5), (2, 6)]
    assert q(table.read_as_of(t2)) == [(1, 7), (2, 6)]
    assert table.read_as_of(t1 - dt.timedelta(seconds=1)).count() == 0


def test_a_run_rewrites_only_the_buckets_it_touches(spark):
    from tidemark.functions.conform import key_bucket

    table = StateTable(spark, tempfile.mkdtemp(prefix="buckets-"))
    first = [event("c", i, 1, i) for i in range(1, 200)]
    table.commit(state_rows(latest_per_key(change_rows(frame(spark, first)))), run_id="all")
    before = table.refresh().layout()
    table.commit(state_rows(latest_per_key(change_rows(frame(spark, [event("u", 7, 2, 70)])))), run_id="one")
    after = table.refresh().layout()
    b7 = spark.range(1).select(key_bucket(F.lit(7).cast("bigint"), 16)).first()[0]
    assert table.last_commit().buckets == [b7]
    assert {b: p for b, p in after.items() if b != b7} == {b: p for b, p in before.items() if b != b7}
    assert after[b7] != before[b7]
    assert {r.id: r.quantity for r in table.read().collect()}[7] == 70
