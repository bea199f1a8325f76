"""Builders for small hand-made change logs used by the tests.

The rows are invented for the tests: only the key, op, times, position and
quantity carry meaning; other payload fields get simple fixed values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid

from tidemark.spec import SALES

T0 = 1_709_251_200_000  # 2024-03-01 00:00 UTC in epoch ms


def image(key, qty, city="Town"):
    if key is None and qty is None and city is None:
        return None
    row = {f.name: None for f in SALES.fields}
    row.update(ID=key, PROVIDER="Provider A", CITY=city, PROVINCE="North", P_DATE="2024/03/01",
               YEAR=decimal.Decimal(2024), MONTH=decimal.Decimal(3), DAY=decimal.Decimal(1), M_DATE=T0,
               NCODE_MASKED="***1      ", QUANTITY=None if qty is None else decimal.Decimal(qty))
    return row


def event(op, key, ts, qty=None, offset=None, partition=0, before_key=None, arrival=None, no_image=False):
    """One change_log row; ``before_key`` makes an update change its key."""
    img = None if no_image else image(key, qty)
    before = after = None
    if op == "d":
        before = img
    elif op == "u":
        after = img
        before = image(before_key if before_key is not None else key, None)
    else:
        after = img
    log_time = dt.datetime.fromtimestamp((arrival if arrival is not None else ts) / 1000, dt.timezone.utc)
    return {
        "before": before, "after": after, "op": op, "ts_ms": ts, "topic": SALES.topic,
        "log_partition": partition, "log_offset": offset if offset is not None else ts, "log_time": log_time,
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, SALES.envelope_schema())


def write_files(spark, root, batches):
    """Write each batch as its own file folder under ``root``; returns the folder list."""
    paths = []
    for i, rows in enumerate(batches):
        p = os.path.join(root, f"batch-{i:03d}-{uuid.uuid4().hex[:6]}")
        frame(spark, rows).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths
