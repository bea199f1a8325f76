"""Jobs over whole row images: what a task holds must not grow with its input.  The rows are made up for the tests."""

from __future__ import annotations

import tempfile

from events import T0, event, frame
from tidemark.operators.apply import current_state
from tidemark.operators.envelope import change_rows
from tidemark.operators.erasure import erase_deleted
from tidemark.operators.gap_repair import missed_changes
from tidemark.operators.latest import latest_per_key, latest_wide_rows
from tidemark.plans.state_jobs import compact_changelog
from tidemark.sources.tables import load


def some_log(spark):
    again = event("u", 1, T0 + 5, 7)
    return frame(spark, [event("c", 1, T0, 5), again, again, event("c", 2, T0 + 1, 3), event("d", 2, T0 + 9, 3),
                         event("u", 4, T0 + 3, 1, before_key=3)])


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_newest_wide_rows_equal_the_newest_rows(spark):
    rows = change_rows(some_log(spark))
    got, want = latest_wide_rows(rows), latest_per_key(rows)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_erasure_does_not_sort_the_log(spark, capsys):
    log = some_log(spark)
    plan = plan_of(erase_deleted(log, current_state(log, with_audit=False)), capsys)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_gap_repair_ranks_positions_without_images(spark, sf0001, capsys):
    assert "LeftSemi" in plan_of(missed_changes(some_log(spark), load(spark, sf0001, "source_snapshots")), capsys)


def test_compaction_ranks_positions_without_images(spark, capsys):
    compacted = compact_changelog(some_log(spark), f"{tempfile.mkdtemp(prefix='compact-')}/log")
    assert "LeftSemi" in plan_of(compacted, capsys)
    assert sorted((r.id, r.op) for r in compacted.collect()) == [(1, "u"), (2, "d"), (3, "u"), (4, "u")]
