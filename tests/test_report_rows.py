"""Reports and histories against results worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from events import T0, event, frame
from tidemark.operators.history import key_versions, province_units_daily_asof
from tidemark.operators.profile import duplicate_delivery_report, late_change_flags, tied_timestamp_report
from tidemark.plans.state_jobs import province_sales_now

DAY = 86_400_000


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_ties_and_copies(spark):
    created = event("c", 1, T0, 1, offset=1)
    log = frame(spark, [created, created, event("u", 1, T0, 2, offset=2),  # one row written twice, two events at one time
                        event("c", 2, T0, 9, offset=3), event("c", 2, T0, 9, offset=4)])  # one event sent again
    assert rows_of(tied_timestamp_report(log), "id", "ts_ms", "n_records", "winner_offset") == [(1, T0, 2, 2)]
    assert rows_of(duplicate_delivery_report(log), "log_partition", "n_rows", "exact_dups", "resent") == [(0, 5, 1, 1)]


def test_null_and_moved_values_are_different_events(spark):
    first, second = event("c", 1, T0, 1, offset=1), event("c", 1, T0, 1, offset=2)
    first["after"].update(GD_CAT="x", GD_BRAND=None)
    second["after"].update(GD_CAT=None, GD_BRAND="x")
    log = frame(spark, [first, second])
    assert tied_timestamp_report(log).count() == 1
    assert rows_of(duplicate_delivery_report(log), "resent") == [(0,)]


def test_late_changes_across_hours(spark):
    log = frame(spark, [event("c", 1, T0 + 1000, 1, offset=1), event("u", 1, T0 + 500, 2, offset=2, arrival=T0 + 7_200_000),
                        event("u", 1, T0 + 2000, 3, offset=3, arrival=T0 + 7_300_000)])
    got = {r.log_offset: (r.is_late, r.lateness_ms) for r in late_change_flags(log).collect()}
    assert got == {1: (False, None), 2: (True, 500), 3: (False, None)}


def test_key_versions_merge_equal_rows_and_follow_key_changes(spark):
    log = frame(spark, [event("c", 1, T0, 5), event("u", 1, T0 + DAY, 5), event("d", 1, T0 + 2 * DAY, 5),
                        event("c", 3, T0, 7), event("u", 4, T0 + DAY, 7, offset=T0 + DAY + 1, before_key=3)])
    got = rows_of(key_versions(log).na.fill(-1), "id", "version_no", "valid_from_ms", "valid_to_ms", "deleted", "quantity")
    assert got == [(1, 1, T0, T0 + 2 * DAY, False, 5), (1, 2, T0 + 2 * DAY, -1, True, -1),
                   (3, 1, T0, T0 + DAY, False, 7), (3, 2, T0 + DAY, -1, True, -1), (4, 1, T0 + DAY, -1, False, 7)]


def test_units_at_the_end_of_each_day(spark):
    log = frame(spark, [event("c", 1, T0, 5), event("c", 2, T0 + DAY, 3), event("d", 1, T0 + 2 * DAY, 5)])
    day = dt.date(2024, 3, 1)
    assert rows_of(province_units_daily_asof(log), "day", "province", "lines", "units") == [
        (day, "North", 1, 5), (day + dt.timedelta(1), "North", 2, 8), (day + dt.timedelta(2), "North", 1, 3)]


def test_state_reports_read_the_log_once_and_only_their_fields(spark, sf0001, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    province_sales_now(spark, sf0001).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "PROVINCE:string" in plan and "GD_NAME" not in plan
