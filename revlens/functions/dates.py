"""Date parsing for the review feed's ``date`` column.

Accepted shapes, all read as UTC wall-clock: ``YYYY-MM-DD HH:MM:SS``,
``YYYY-MM-DD`` (midnight) and ``MM/DD/YYYY`` (midnight). Anything else, or a
time that is not on the calendar (``2021-02-30``), gives NULL. The parse pins
the zone inside the value, so the result does not depend on the session's
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_FORMAT = "yyyy-MM-dd HH:mm:ssX"


def parse_written_at(raw: Column) -> Column:
    """The review's writing time as a timestamp, or NULL when it does not parse."""
    iso = (F.when(raw.rlike(_DATETIME), raw)
           .when(raw.rlike(_DATE), F.concat(raw, F.lit(" 00:00:00")))
           .when(raw.rlike(_US_DATE),
                 F.concat(F.regexp_replace(raw, _US_DATE, "$3-$1-$2"), F.lit(" 00:00:00"))))
    return F.try_to_timestamp(F.concat(iso, F.lit("Z")), F.lit(_FORMAT))


MICROS_PER_DAY = 86_400 * 1_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, computed from epoch microseconds.

    Going through the epoch keeps the result independent of the session time
    zone, including instants that fall in a local daylight-saving gap.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp in UTC."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_year(ts: Column) -> Column:
    return F.year(utc_day(ts))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` of a timestamp in UTC."""
    of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return F.concat(
        F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "),
        _two(F.floor(of_day / 3_600_000_000)), F.lit(":"),
        _two(F.floor(of_day / 60_000_000) % 60), F.lit(":"),
        _two(F.floor(of_day / 1_000_000) % 60), F.lit("."),
        F.lpad((of_day % 1_000_000).cast("string"), 6, "0"))
