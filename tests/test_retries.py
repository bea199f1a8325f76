"""Late events, repeated runs and crashes between two writes, on made-up change logs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from events import T0, event, frame
from tidemark.operators.history import version_diff
from tidemark.plans.state_jobs import rebuild_table
from tidemark.sources.state_table import StateTable
from tidemark.sources.topic import TopicLanding
from tidemark.sources.tables import load


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="retries-")


def quantities(df):
    return {r.id: r.quantity for r in df.select("id", "quantity").collect()}


def test_second_rebuild_replaces_the_table(spark, root):
    rebuild_table(spark, frame(spark, [event("c", k, T0 + k, k) for k in range(1, 40)]), root)
    assert quantities(rebuild_table(spark, frame(spark, [event("c", 77, T0, 3)]), root).read()) == {77: 3}


def test_table_can_become_empty(spark, root):
    table = rebuild_table(spark, frame(spark, [event("c", 1, T0, 5)]), root)
    table.replace_all(table.stored().where(F.lit(False)))
    assert StateTable(spark, root).read().count() == 0


def test_landing_interrupted_before_its_offsets_is_not_read(spark, sf0001, root):
    records = load(spark, sf0001, "topic_records")
    landing = TopicLanding(spark, root)
    n = landing.land(records)
    stray = landing.read().limit(3).withColumn("topic", F.lit("x"))
    stray.write.partitionBy("topic", "log_partition").parquet(f"{landing.data_path}/run=interrupted")
    assert landing.read().count() == n


def test_version_diff_leads_from_old_to_new(spark, root):
    old = rebuild_table(spark, frame(spark, [event("c", 1, T0, 5), event("c", 2, T0, 6), event("c", 3, T0, None)]), f"{root}/a")
    new = rebuild_table(spark, frame(spark, [event("c", 2, T0, 9), event("c", 3, T0, None), event("c", 4, T0, 1)]), f"{root}/b")
    found = {r.id: (r.change, r.changed_columns) for r in version_diff(old.read(), new.read()).collect()}
    assert found == {1: ("delete", []), 2: ("update", ["quantity"]), 4: ("insert", [])}
