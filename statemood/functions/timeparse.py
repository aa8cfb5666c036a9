"""Parsing scraper date strings into local wall-clock time.

Scraper dates come in three shapes: 'Fri Nov 24 17:49:36 +0000 2023', ISO
8601 ('2023-12-31T20:00:00.987Z', '...+02:00') and plain dates. Any written
offset is ignored: the written clock is taken as UTC and converted to the
target zone, whole seconds. Anything else, or an impossible date, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the wall clock the archive stores dates in (UTC+7, no daylight saving).
DEFAULT_ZONE = "Asia/Ho_Chi_Minh"

# English month abbreviations, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# 'EEE MMM d HH:mm:ss Z yyyy'; the weekday is not checked.
TEXT_DATE = (r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{1,2}) "
             r"([0-9]{2}):([0-9]{2}):([0-9]{2}) [+-][0-9]{4} ([0-9]{4})\z")
# ISO date-time with optional fraction and optional 'Z' or numeric offset.
ISO_DATE_TIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
                 r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _int(c: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(c, pattern, group).try_cast("int")


def parse_scraper_clock(c: Column | str) -> Column:
    """The written wall clock of a scraper date as TIMESTAMP_NTZ, or null."""
    s = F.col(c) if isinstance(c, str) else c
    is_text = s.rlike(TEXT_DATE)
    is_iso = s.rlike(ISO_DATE_TIME)
    is_date = s.rlike(ISO_DATE)
    month_of_text = F.array_position(
        F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(s, TEXT_DATE, 1)).cast("int")
    year = (F.when(is_text, _int(s, TEXT_DATE, 6))
            .when(is_iso, _int(s, ISO_DATE_TIME, 1))
            .when(is_date, _int(s, ISO_DATE, 1)))
    month = (F.when(is_text, month_of_text)
             .when(is_iso, _int(s, ISO_DATE_TIME, 2))
             .when(is_date, _int(s, ISO_DATE, 2)))
    day = (F.when(is_text, _int(s, TEXT_DATE, 2))
           .when(is_iso, _int(s, ISO_DATE_TIME, 3))
           .when(is_date, _int(s, ISO_DATE, 3)))
    hour = (F.when(is_text, _int(s, TEXT_DATE, 3))
            .when(is_iso, _int(s, ISO_DATE_TIME, 4))
            .when(is_date, F.lit(0)))
    minute = (F.when(is_text, _int(s, TEXT_DATE, 4))
              .when(is_iso, _int(s, ISO_DATE_TIME, 5))
              .when(is_date, F.lit(0)))
    second = (F.when(is_text, _int(s, TEXT_DATE, 5))
              .when(is_iso, _int(s, ISO_DATE_TIME, 6))
              .when(is_date, F.lit(0)))
    # make_timestamp turns second 60 into the next minute; treat it as invalid.
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def to_local_time(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Scraper date string to wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), parse_scraper_clock(c))
