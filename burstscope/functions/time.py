"""Time expressions: the wire time form, UTC hour buckets and hour indexes.

Hour keys and days are always rendered in UTC whatever the session time
zone is, by converting the instant to a UTC wall clock first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations of the wire form
# 'EEE MMM dd HH:mm:ss Z yyyy', e.g. 'Tue Jun 05 21:03:11 +0000 2029'.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WIRE_TIME_REGEX = (r"^(?:" + "|".join(WEEKDAYS) + r") (?:" + "|".join(MONTHS)
                   + r") \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
HOUR_KEY_FORMAT = "yyyyMMddHH"
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wire_time(col: Column | str) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss Z yyyy' into an instant; null otherwise.

    The shape (names, widths, numeric offset) is checked by a regular
    expression, then the part after the weekday is parsed; Spark's parser
    does not accept a weekday field.  Impossible dates give null.
    """
    c = _c(col)
    return F.when(
        c.rlike(WIRE_TIME_REGEX),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_wall(ts: Column | str, zone: str = "UTC") -> Column:
    """The instant as a wall-clock ``timestamp_ntz`` in ``zone`` (UTC by default).

    It is counted from the epoch, not converted from the session's local time,
    in which one hour occurs twice when clocks go back.
    """
    seconds = (F.unix_micros(_c(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def hour_key(ts: Column | str, zone: str = "UTC") -> Column:
    """Hour bucket 'yyyyMMddHH' in ``zone``."""
    return F.date_format(utc_wall(ts, zone), HOUR_KEY_FORMAT)


def utc_hour(ts: Column | str, zone: str = "UTC") -> Column:
    """Hour of day, 0-23, in ``zone``."""
    return F.hour(utc_wall(ts, zone))


def utc_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date in ``zone``."""
    return F.to_date(utc_wall(ts, zone))


def in_hour_range(hour: Column, start_hour: int, end_hour: int) -> Column:
    """``start <= hour < end``; when start > end the range wraps midnight."""
    if start_hour <= end_hour:
        return (hour >= start_hour) & (hour < end_hour)
    return (hour >= start_hour) | (hour < end_hour)


def hour_index(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start_from_index(idx: Column | str) -> Column:
    """The instant an hour index starts at."""
    return F.timestamp_seconds(_c(idx) * F.lit(3600))


def hour_key_from_index(idx: Column | str) -> Column:
    return hour_key(hour_start_from_index(idx))


def hour_index_from_key(key: Column | str) -> Column:
    """Hour index of a UTC 'yyyyMMddHH' key; null when it does not parse."""
    ts = F.try_to_timestamp(F.concat(_c(key), F.lit("+0000")),
                            F.lit(HOUR_KEY_FORMAT + "Z"))
    return hour_index(ts)
