"""Scalar column functions used by the operators.

All are compositions of Spark built-ins, so they stay inside whole-stage
codegen.  None depends on the session time zone: dates and hours are computed
from epoch arithmetic in UTC.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.spec import BIGINT, EPOCH_DATE, TRIM, WHOLE, Field

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def first_non_null(*cols: Column) -> Column:
    """First argument that is not null."""
    return F.coalesce(*cols)


def trim_padding(c: Column) -> Column:
    """Strip CHAR padding: leading and trailing spaces only; all blanks give ''."""
    return F.trim(c)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, with floor for negatives."""
    day = F.lit(MS_PER_DAY)
    return F.date_from_unix_date(((ms - F.pmod(ms, day)) / day).cast("int"))


# Bounds of bigint, as decimals; range tests compare against them directly
# (an ``isnull(try_cast(...))`` test can be simplified away by the optimizer).
BIGINT_MIN = decimal.Decimal(-(2**63))
BIGINT_MAX = decimal.Decimal(2**63 - 1)


def in_bigint_range(c: Column) -> Column:
    return (c >= F.lit(BIGINT_MIN)) & (c <= F.lit(BIGINT_MAX))


def fits_bigint(c: Column) -> Column:
    """True when a decimal value is null or inside the bigint range."""
    return c.isNull() | in_bigint_range(c)


def cast_field(c: Column, f: Field) -> Column:
    """Convert an image field to its state column type.

    Out-of-range decimals become null; callers that must reject them check
    ``fits_bigint`` first (see the validity rules in ``operators.envelope``).
    """
    if f.kind == BIGINT:
        return F.when(in_bigint_range(c), c.cast("bigint"))
    if f.kind == WHOLE:
        number = c.try_cast("decimal(38,10)")
        return F.when(in_bigint_range(number) & (number == F.floor(number)), number.cast("bigint"))
    if f.kind == TRIM:
        return trim_padding(c)
    if f.kind == EPOCH_DATE:
        return epoch_ms_to_date(c)
    return c


def audit_stamp(now=None) -> Column:
    """Value of ``last_updated``: an injected timestamp or the current time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def lookback_cutoff(now: Column, lookback_seconds: int) -> Column:
    """Epoch ms of ``now`` in whole seconds minus a lookback, as in 'now - interval'."""
    return (F.unix_seconds(now) - F.lit(lookback_seconds)) * F.lit(1000)


def key_bucket(key: Column | list[str], n: int) -> Column:
    """Stable bucket 0..n-1 of a key (one column or several) from its value alone (xxhash64, seed fixed)."""
    return F.pmod(F.xxhash64(*key) if isinstance(key, list) else F.xxhash64(key), F.lit(n)).cast("int")


def wall_clock_ms(ts: Column) -> Column:
    """Epoch milliseconds of a time without zone, read as UTC whatever the session's zone is."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    ms = F.floor(F.date_part(F.lit("SECOND"), ts) * 1000)
    return (F.unix_date(ts.cast("date")).cast("bigint") * F.lit(MS_PER_DAY) + seconds * 1000 + ms).cast("bigint")


def ts_to_epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (floor for sub-millisecond parts)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def utc_day_of_ts(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """Timestamp of the start of the UTC hour holding an epoch-ms value."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_hour_of_ts(ts: Column) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def day_start_ms(day: Column) -> Column:
    """Epoch ms of midnight UTC at the start of a date."""
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)
