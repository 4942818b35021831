"""Poll stamps: text to instants and UTC calendar days.

Status polls carry the stamp ``yyyyMMdd-HHmmss`` in UTC.  The expressions
below parse it as an absolute instant and derive the UTC date from the epoch,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLL_STAMP_PATTERN = "yyyyMMdd-HHmmss"
MICROS_PER_DAY = 86_400_000_000


def poll_time(stamp: Column) -> Column:
    """Parse a UTC poll stamp ``yyyyMMdd-HHmmss``; unreadable text gives NULL.

    Reading by a pattern takes most of the time of a scan of the status history.
    Stamps of 14 digits and a hyphen are cast instead, which is much cheaper; the
    pattern decides about any other text.
    """
    def part(start: int, size: int = 2) -> Column:
        return F.substring(stamp, start, size)

    plain = _plain_digits(stamp).isNotNull()
    iso = F.concat(part(1, 4), F.lit("-"), part(5), F.lit("-"), part(7), F.lit("T"),
                   part(10), F.lit(":"), part(12), F.lit(":"), part(14), F.lit("Z"))
    return F.when(plain, iso.try_cast("timestamp")).otherwise(
        F.try_to_timestamp(F.concat(stamp, F.lit("+0000")), F.lit(POLL_STAMP_PATTERN + "xx")))


def _plain_digits(stamp: Column) -> Column:
    """The 14 digits of a stamp as a number; NULL if it is anything but 14 digits and a hyphen."""
    digits = F.concat(F.substring(stamp, 1, 8), F.substring(stamp, 10, 6)).try_cast("long")  # 14 of them only from 10^13 on
    return F.when((F.length(stamp) == 15) & (F.substring(stamp, 9, 1) == "-") & (digits >= 10 ** 13), digits)


def poll_digits(stamp: Column) -> Column:
    """A UTC poll stamp as a number yyyymmddhhmmss, for scans of many rows; NULL if it is
    unreadable.

    Most stamps are only 14 digits to take over, which is much cheaper than making an
    instant of each.  So a day or time that doesn't exist may come through.
    """
    instant = poll_time(stamp)
    second = F.pmod(F.unix_seconds(instant), F.lit(86400))
    time = F.floor(second / 3600) * 10000 + F.floor(second % 3600 / 60) * 100 + second % 60
    return F.coalesce(_plain_digits(stamp), F.date_format(utc_date(instant), "yyyyMMdd").cast("long") * 1000000 + time)


def day_date(day: Column) -> Column:
    """The date of a number yyyymmdd; NULL if there is no such day."""
    text = F.lpad(day.cast("string"), 8, "0")
    return F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def stamp_in_file_name(path: Column, prefix: str = "status_") -> Column:
    """The 15-character stamp that follows ``prefix`` in a landed file's name.

    Empty text when the name holds no stamp.
    """
    return F.regexp_extract(path, prefix + r"(\d{8}-\d{6})", 1)
