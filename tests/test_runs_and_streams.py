"""Run-by-run and stream behaviour checked against direct simulations and laws."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.operators.apply import current_state
from tidemark.operators.envelope import coalesce_flatten
from tidemark.operators.runs import legacy_batch_replay, legacy_stream_replay
from tidemark.plans.state_jobs import compact_changelog
from tidemark.sources.tables import changelog, load
from tidemark.spec import SALES

COLS = SALES.state_columns


def _flat_rows(spark, tables_dir):
    flat = coalesce_flatten(changelog(spark, tables_dir), keep=["log_offset", "log_partition", "log_time"])
    return [r.asDict() for r in flat.collect()]


def _runs(spark, tables_dir):
    runs = load(spark, tables_dir, "apply_runs").where("status = 'success'").select(
        "run_id", F.unix_micros("started_at").alias("s")
    )
    return sorted(((r.s, r.run_id) for r in runs.collect()))


def _last_per_id(rows):
    best = {}
    for r in rows:
        k = (r["ts_ms"], r["log_offset"], r["log_partition"])
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, r)
    return {i: v[1] for i, v in best.items()}


def _us(ts):
    import datetime as dt

    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) if ts.tzinfo is None else int(ts.timestamp() * 1e6)


def _key(r):
    return tuple(r[c] for c in COLS)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_legacy_batch_replay_matches_run_by_run(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = _flat_rows(spark, tables)
    table, w, prev = [], 0, None
    for s, _ in _runs(spark, tables):
        taken = [r for r in rows if _us(r["log_time"]) <= s and r["ts_ms"] > w]
        kept = _last_per_id(taken)
        gone = {i for i, r in kept.items() if r["op"] in ("d", "u")}
        table = [r for r in table if r["id"] not in gone]
        table += [r for r in kept.values() if r["op"] in ("c", "u")]
        if taken:
            w = max(w, max(r["ts_ms"] for r in taken))
    want = sorted(_key(r) for r in table)
    got = sorted(_key(r.asDict()) for r in legacy_batch_replay(changelog(spark, tables), load(spark, tables, "apply_runs")).collect())
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_legacy_stream_replay_matches_run_by_run(spark, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [r for r in _flat_rows(spark, tables) if r["op"] in ("c", "u", "d")]
    table, prev = {}, None
    for s, _ in _runs(spark, tables):
        batch = [r for r in rows if _us(r["log_time"]) <= s and (prev is None or _us(r["log_time"]) > prev)]
        for i, r in _last_per_id(batch).items():
            if r["op"] == "d":
                table.pop(i, None)
            elif r["op"] == "u" and i in table:
                table[i] = r
            elif r["op"] == "c" and i not in table:
                table[i] = r
        prev = s
    want = sorted(_key(r) for r in table.values())
    got = sorted(_key(r.asDict()) for r in legacy_stream_replay(changelog(spark, tables), load(spark, tables, "apply_runs")).collect())
    assert got == want


def _state_keys(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.select(*COLS).collect())


def test_compacted_log_replays_to_the_same_state(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="compact-"), "log")
    events = changelog(spark, sf0001)
    compact_changelog(events, out).count()
    assert _state_keys(current_state(spark.read.parquet(out))) == _state_keys(current_state(events))


def test_plans_stay_on_the_jvm(spark, sf0001):
    df = current_state(changelog(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("chunk_ms", [60_000, 3_600_000, 86_400_000 * 30])
def test_chunked_key_windows_do_not_depend_on_chunk_size(spark, odd, chunk_ms):
    from compare import assert_same, duck
    from tidemark.operators.history import key_versions
    from tidemark.operators.profile import late_change_flags
    from tidemark.plans import history_sql, log_sql

    events = changelog(spark, odd)
    assert_same(key_versions(events, chunk_ms=chunk_ms), duck(odd), history_sql.SCD2_KEY_HISTORY_SQL)
    assert_same(late_change_flags(events, chunk_ms=chunk_ms), duck(odd), log_sql.LATE_CHANGE_FLAGS_SQL)


@pytest.mark.parametrize("offsets", [None, {0: 100, 1: 40, 3: 10**9}])
def test_replay_from_offsets_equals_the_rebuild(spark, sf0001, offsets):
    from tidemark.streaming.jobs import changelog_replay_from_offset

    got = changelog_replay_from_offset(spark, sf0001, offsets)
    assert _state_keys(got) == _state_keys(current_state(changelog(spark, sf0001)))
