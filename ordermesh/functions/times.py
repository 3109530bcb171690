"""Timestamp parsing and calendar parts.

The time rule accepts, on trimmed text:

* ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm``, ``HH:mm:ss`` or
  ``HH:mm:ss`` with a dot and 1 to 6 fraction digits;
* ``a/b/yyyy`` with an optional ``H:mm[:ss]`` and an optional AM/PM marker (12-hour clock),
  read month/day first and day/month when that is no valid date.

A date alone means midnight; any other text or an impossible date gives null. Every value
is parsed on its own, so one column may mix formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermesh.functions.text import col_of, strip

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
SLASH_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    r"(?:\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\s*([AaPp][Mm]))?)?$"
)
# A UTC offset (Z, +hh:mm or +hhmm) right after the last digit of a date-time.
OFFSET_PATTERN = r"(?<=[0-9])(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _iso_text(y, m, d, hh, mi, ss) -> Column:
    return F.concat(
        y, F.lit("-"), F.lpad(m, 2, "0"), F.lit("-"), F.lpad(d, 2, "0"), F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"), mi, F.lit(":"), ss,
    )


def _slash(t: Column) -> Column:
    """A validated ``a/b/yyyy [H:mm[:ss]] [AM|PM]`` text as a timestamp."""
    parts = F.split(t, "[^0-9]+")
    a, b, y = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    h = F.get(parts, 3)
    mi = F.get(parts, 4)
    s = F.get(parts, 5)
    has_time = F.coalesce(h != "", F.lit(False))
    hour = h.try_cast("int")
    upper = F.upper(t)
    hour24 = (
        F.when(~has_time, F.lit(0))
        .when(~(upper.endswith("AM") | upper.endswith("PM")), hour)
        .when((hour < 1) | (hour > 12), F.lit(None).cast("int"))
        .when(upper.endswith("AM"), F.when(hour == 12, F.lit(0)).otherwise(hour))
        .otherwise(F.when(hour == 12, F.lit(12)).otherwise(hour + 12))
    )
    minute = F.when(has_time, mi).otherwise(F.lit("00"))
    second = F.when(F.coalesce(s != "", F.lit(False)), s).otherwise(F.lit("00"))
    month_first = _iso_text(y, a, b, hour24, minute, second).try_cast("timestamp_ntz")
    day_first = _iso_text(y, b, a, hour24, minute, second).try_cast("timestamp_ntz")
    return F.coalesce(month_first, day_first)


def parse_time_text(t: Column) -> Column:
    """The time rule on already trimmed text."""
    return (
        F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(SLASH_PATTERN), _slash(t))
    )


def parse_time(c) -> Column:
    """The time rule: mixed-format text to a zone-less timestamp, null on failure."""
    return parse_time_text(strip(c))


def parse_time_commas(c) -> Column:
    """The time rule after turning every comma into a dot (comma before microseconds)."""
    return parse_time(F.translate(col_of(c), ",", "."))


def parse_instant_utc(c) -> Column:
    """An instant as zone-less UTC: a trailing Z or +hh:mm offset is applied, none means UTC."""
    t = strip(c)
    offset = F.regexp_extract(t, OFFSET_PATTERN, 1)
    has_offset = offset != ""
    local = F.left(t, F.length(t) - F.length(offset))
    digits = F.regexp_replace(offset, "[^0-9]", "")
    minutes = F.when(
        has_offset & (offset != "Z"),
        (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int"))
        * F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    return parse_time_text(local) - F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def local_to_utc(ts: Column, offset: str) -> Column:
    """Shift a zone-less local time at a fixed UTC offset (like '+05:30') to UTC."""
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset[1:].split(":")
    minutes = sign * (int(hh) * 60 + int(mm))
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def calendar(ts: Column, prefix: str) -> dict[str, Column]:
    """Date, hour, month, full month name and full day name of a timestamp."""
    return {
        f"{prefix}_date": F.to_date(ts),
        f"{prefix}_hour": F.hour(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_month_name": F.date_format(ts, "MMMM"),
        f"{prefix}_dow": F.date_format(ts, "EEEE"),
    }
