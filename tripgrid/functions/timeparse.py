"""Date and time parsing from free-form feed text, entirely with built-ins.

Review times accept ISO-8601 dates with an optional time and zone; stay dates
come from the `start_date` / `end_date` query parameters of a snapshot URL.
Anything malformed or naming an impossible calendar day becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date `YYYY-MM-DD` or `YYYYMMDD`; optional `T`/space and `HH[:MM[:SS[.f{1,6}]]]`;
# optional `Z` or `+HH:MM` / `-HH:MM` after the time.
ISO_TIME = (r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))"
            r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|[+-]\d{2}:\d{2})?)?\z")


def parse_iso_time(text: Column) -> Column:
    """The UTC instant of an ISO time text, or NULL when it is not one."""
    def grp(i: int) -> Column:
        return F.regexp_extract(text, ISO_TIME, i)

    matched = text.rlike(ISO_TIME)
    year = F.when(grp(1) != "", grp(1)).otherwise(grp(4)).cast("int")
    month = F.when(grp(2) != "", grp(2)).otherwise(grp(5)).cast("int")
    day = F.when(grp(3) != "", grp(3)).otherwise(grp(6)).cast("int")
    hour = F.when(grp(7) != "", grp(7)).otherwise(F.lit("0")).cast("int")
    minute = F.when(grp(8) != "", grp(8)).otherwise(F.lit("0")).cast("int")
    second = F.when(grp(9) != "", grp(9)).otherwise(F.lit("0")).cast("int")
    frac = F.rpad(grp(10), 6, "0")
    seconds = (second.cast("decimal(16,6)")
               + F.when(grp(10) != "", frac.cast("int")).otherwise(F.lit(0)).cast("decimal(16,6)") / F.lit(1000000))
    zone = grp(11)
    # Offsets go up to 23:59 here, beyond what zone names allow.
    ahead = F.substring(zone, 2, 2).cast("long") * 60 + F.substring(zone, 5, 2).cast("long")
    ahead = F.when((zone == "") | (zone == "Z"), F.lit(0)).when(zone.startswith("-"), -ahead).otherwise(ahead)
    valid_zone = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59) & valid_zone
    ts = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("+00:00"))
    return F.when(matched & in_range, F.timestamp_micros(F.unix_micros(ts) - ahead * 60_000_000))


def url_query(url: Column) -> Column:
    """Text after the first `?` up to any `#`; NULL without a query."""
    return F.when(url.contains("?"), F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1))


def query_param(query: Column, name: str) -> Column:
    """First non-empty value of an exact parameter name, percent-decoded."""
    values = F.regexp_extract_all(query, F.lit(r"(?:^|&)" + name + r"=([^&]+)"), 1)
    return F.try_url_decode(F.get(values, 0))


def calendar_date(value: Column) -> Column:
    """A real `year-month-day` date (one or two digit month and day), else NULL."""
    shaped = value.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z")
    return F.when(shaped, F.try_to_date(value, "yyyy-M-d"))


def stay_date(url: Column, name: str) -> Column:
    return calendar_date(query_param(url_query(url), name))
