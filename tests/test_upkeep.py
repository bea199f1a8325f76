"""Log upkeep, restated sales and wide order lines on made-up rows: what must hold after a second run, late records or a retry."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from events import T0, event, frame, write_files
from tidemark.operators.apply import current_state
from tidemark.operators.erasure import erase_deleted
from tidemark.operators.gap_repair import as_log_records, missed_changes
from tidemark.operators.restatement import restated_sales
from tidemark.operators.spellings import spellings, with_standard_spellings
from tidemark.sources.snapshots import conform_snapshot
from tidemark.sources.tables import changelog, load
from tidemark.streaming.day_log import DayLog

DAY = 86_400_000


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="upkeep-")


def rows(df):
    return sorted(df.collect(), key=str)


def test_day_log_takes_each_record_once_whatever_its_day(spark, root):
    landed = [[event("c", k, T0 + k * DAY) for k in range(3)], [event("u", 1, T0 + 5), event("c", 0, T0)], [event("d", 2, T0 + 6)]]
    log = DayLog(spark, f"{root}/days", records_per_file=2, merge_after=2)
    for i, files in enumerate(landed):
        write_files(spark, f"{root}/landed", [files])
        log.follow(f"{root}/landed/*", f"{root}/checkpoint")
        assert log.read().count() == (3, 4, 5)[i]
    before = log.commits().count()
    log.follow(f"{root}/landed/*", f"{root}/checkpoint")
    log.add(frame(spark, landed[0]), "copies that arrive again")
    assert log.commits().count() == before
    first = dt.date(2024, 3, 1)
    assert {day: len(paths) for day, paths in log.folders().items()} == {first + dt.timedelta(n): 1 for n in range(3)}
    assert {r.log_offset for r in log.read([first]).collect()} == {T0, T0 + 5, T0 + 6}


def test_busy_day_is_split_into_files_by_its_size(spark, root):
    log = DayLog(spark, root, records_per_file=25)
    log.add(frame(spark, [event("c", k, T0, offset=k) for k in range(100)]).repartition(40), "one busy day")
    assert 3 <= log.read().select(F.input_file_name()).distinct().count() <= 5


def test_erasure_keeps_codes_of_live_keys_only_and_the_table_as_it_was(spark):
    moved = event("u", 3, T0 + 2, 1, before_key=2)
    log = frame(spark, [event("c", 1, T0, 1), event("d", 1, T0 + 1, 1), event("c", 2, T0, 1), moved, event("c", None, T0, 1), event("d", 3, T0, 1),
                        event("x", 3, T0 + 3, no_image=True)])
    once = erase_deleted(log, current_state(log))
    codes = sorted((r.op, r.ts_ms - T0, *[None if i is None else i.NCODE_MASKED for i in (r.before, r.after)]) for r in once.where("op != 'c'").collect())
    assert codes == [("d", 0, "***1      ", None), ("d", 1, None, None), ("u", 2, None, "***1      "), ("x", 3, None, None)]
    assert not once.where("op = 'c' AND after.NCODE_MASKED IS NOT NULL").count()
    assert rows(current_state(once, with_audit=False)) == rows(current_state(log, with_audit=False))
    assert rows(erase_deleted(once, current_state(once))) == rows(once) and once.schema == log.schema


def test_repaired_log_gives_the_source_table(spark, odd):
    log, snapshots = changelog(spark, odd), load(spark, odd, "source_snapshots")
    events = missed_changes(log, snapshots)
    last = log.agg(F.max("log_offset")).first()[0]
    new = as_log_records(events, last + 1)
    offsets = [r.log_offset for r in new.select("log_offset").collect()]
    assert offsets and sorted(offsets) == list(range(last + 1, last + 1 + len(offsets)))
    repaired = log.unionByName(new)
    assert missed_changes(repaired, snapshots).count() == 0
    touched = events.select("id")
    state = current_state(repaired, with_audit=False).join(touched, "id", "left_semi")
    assert rows(state) == rows(conform_snapshot(snapshots, 2).select(*state.columns).join(touched, "id", "left_semi"))
    assert missed_changes(log, snapshots.where("SNAPSHOT_ID = 1")).count() == 0


def test_restated_units_add_up_by_cause(spark):
    made = "id long, province string, city string, year long, month long, quantity long"
    old = spark.createDataFrame([(1, "N", None, 1, 1, 5), (2, "N", None, 1, 1, 7), (3, "N", None, 1, 1, None), (4, "S", "a", 1, 1, 2)], made)
    new = spark.createDataFrame([(1, "N", None, 1, 1, 6), (2, "S", "a", 1, 1, 9), (3, "N", None, 1, 1, 4), (5, "S", "a", 1, 1, None)], made)
    got = {r.province: tuple(r)[4:] for r in restated_sales(old, new).collect()}
    assert got == {"N": (12, 0, 0, 5, 0, 7, 10), "S": (2, 0, 2, 0, 9, 0, 9)}


def test_standard_spelling_is_the_most_common_one(spark):
    names = ["Tehran"] * 2 + [" Tehran"] + ["TEHRAN"] * 2 + ["b", "B", "É", "é ", "E", "", " ", None]
    state = spark.createDataFrame([(n,) for n in names], "city string")
    found = spellings(state, ["city"])
    assert {r.value: r.standard for r in found.collect()} == {
        "Tehran": "Tehran", " Tehran": "Tehran", "TEHRAN": "Tehran", "b": "B", "B": "B", "É": "É", "é ": "É", "E": "E", "": "", " ": ""}
    assert found.agg(F.sum("lines")).first()[0] == len(names) - 1
    after = with_standard_spellings(state, found, ["city"])
    assert after.count() == len(names) and spellings(after, ["city"]).where("value != standard").count() == 0
