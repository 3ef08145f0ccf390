"""Parsing of raw ad-log messages.

A message value is ``<epoch_ms> <area> <city> <user_id> <ads_id>`` with
single blanks.  It is split at every blank, so a doubled blank makes an
empty field.  A message is valid when it has at least five fields, the
first five are non-empty and the first is all ASCII digits; extra fields
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_EMPTY_FIELD = "empty_field"
REASON_BAD_TS = "bad_ts"

# Seconds per arrival interval: the fraud job counts in 5-second batches.
ARRIVAL_BATCH_SECONDS = 5


def fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def reject_reason(value: Column) -> Column:
    """Why a message cannot be parsed, or null when it is valid."""
    parts = fields(value)
    first_five = F.slice(parts, 1, 5)
    return (
        F.when(F.size(parts) < 5, F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.array_contains(first_five, ""), F.lit(REASON_EMPTY_FIELD))
        .when(~F.get(parts, 0).rlike(r"^[0-9]+\z"), F.lit(REASON_BAD_TS))
    )


def parsed_fields(value: Column) -> dict[str, Column]:
    """Typed fields of a message; meaningful only where ``reject_reason`` is null."""
    parts = fields(value)
    return {
        "ts": F.get(parts, 0).try_cast("long"),
        "area": F.get(parts, 1),
        "city": F.get(parts, 2),
        "user_id": F.get(parts, 3),
        "ads_id": F.get(parts, 4),
    }


def utc_day(ts_ms: Column) -> Column:
    """``yyyy-MM-dd`` UTC date of an epoch-millisecond instant, independent of session zone.

    Null for an instant beyond the calendar (from 18 digits on).
    """
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(86_400_000)).try_cast("int")).cast("string")


def zoned_day(ts_ms: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd`` date of an epoch-millisecond instant in ``zone``.

    ``zone`` is a region id (``Asia/Shanghai``) or a fixed offset (``+08:00``).
    The wall clock is built as a zone-less timestamp, so the session time
    zone never enters the result.
    """
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_day(ts_ms)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Timestamps count microseconds in 64 bits; later instants have no wall clock.
    in_range = F.when(F.abs(ts_ms) < F.lit(9_000_000_000_000_000), ts_ms)
    utc_wall = F.timestamp_add("MILLISECOND", in_range, epoch)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local, "yyyy-MM-dd")


def arrival_batch(arrival_ts: Column, seconds: int = ARRIVAL_BATCH_SECONDS) -> Column:
    """Number of the ``seconds``-long arrival interval holding an instant."""
    return F.floor(F.unix_micros(arrival_ts) / F.lit(seconds * 1_000_000)).cast("long")


def batch_start_day(batch: Column, seconds: int = ARRIVAL_BATCH_SECONDS) -> Column:
    """UTC date of the first second of an arrival interval."""
    return utc_day(batch * F.lit(seconds * 1000))


def publish_line(value: Column) -> Column:
    """A valid message written back as a topic line: its five fields, joined by single blanks.

    The time is written as the number it stands for; one beyond 64 bits keeps its digits.
    """
    parts = fields(value)
    return F.concat_ws(" ", F.coalesce(F.get(parts, 0).try_cast("long").cast("string"), F.get(parts, 0)), F.slice(parts, 2, 4))
