"""Time keys and local calendar labels as built-in column expressions.

Keys are UTC instants; calendar labels are wall-clock fields in a named zone.
The session zone is UTC (see ``loadlens.session.use_utc``), so a cast of an
instant to ``timestamp_ntz`` yields its UTC wall clock exactly, and
``convert_timezone`` moves that wall clock into the local zone. Local time is
never used as a key: local hour 2 repeats in autumn and is absent in spring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadlens.config import LOCAL_ZONE

# ISO-8601 date-time with a numeric offset or `Z`, as the feeds usually send it.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
# Every other way to write one: seconds and their fraction may be absent, and so may the colon of the offset.
ISO_PARTS = r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d)(?::(\d\d)(?:[.,](\d{1,9}))?)?(?:([Zz])|([+-]\d\d)(?::?(\d\d))?)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: str | Column) -> Column:
    """The UTC hour an instant falls in."""
    return F.date_trunc("HOUR", col_(ts))


def local_wall_clock(ts: str | Column, zone: str | Column = LOCAL_ZONE) -> Column:
    """Wall-clock time of an instant in `zone`, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col_(ts).cast("timestamp_ntz"))


def calendar_columns(ts: str | Column, zone: str = LOCAL_ZONE) -> list[Column]:
    """Local hour, day of week (Sunday = 1), month, date and weekend flag."""
    wall = local_wall_clock(ts, zone)
    dow = F.dayofweek(wall).cast("bigint")
    return [
        F.hour(wall).cast("bigint").alias("hour_of_day_local"),
        dow.alias("day_of_week_local"),
        F.month(wall).cast("bigint").alias("month_local"),
        F.to_date(wall).alias("date_local"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def utc_stamp(ts: str | Column, fmt: str) -> Column:
    """An instant formatted in UTC, for surrogate keys (yyyyMMddHHmm, yyyyMMddHH)."""
    return F.date_format(col_(ts), fmt)


def pipe_key(*parts: Column) -> Column:
    """Pipe-joined surrogate key; null when any part is null."""
    items: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            items.append(F.lit("|"))
        items.append(p)
    return F.concat(*items)


def parse_iso_instant(text: str | Column) -> Column:
    """The instant an ISO date-time text with offset or Z denotes; null if it does not parse."""
    t = col_(text)

    def part(i: int, absent: str) -> Column:
        found = F.regexp_extract(t, ISO_PARTS, i)
        return F.when(found == "", F.lit(absent)).otherwise(found)

    rewritten = F.concat(
        part(1, ""), F.lit("T"), part(2, ""), F.lit(":"), part(3, "00"), F.lit("."), part(4, "0"), part(6, "+00"), F.lit(":"), part(7, "00")
    )
    return F.coalesce(
        F.try_to_timestamp(t, F.lit(ISO_OFFSET_FORMAT)), F.when(t.rlike(ISO_PARTS), rewritten.try_cast("timestamp"))
    )


def iso_offset_minutes(text: str | Column) -> Column:
    """The UTC offset written in an ISO text, in minutes; 0 for Z; null if it does not parse."""
    t = col_(text)
    hours = F.regexp_extract(t, ISO_PARTS, 6)
    minutes = F.regexp_extract(t, ISO_PARTS, 7)
    sign = F.when(hours.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when(
        parse_iso_instant(t).isNotNull(),
        F.when(hours == "", F.lit(0).cast("bigint")).otherwise(
            sign * (F.abs(hours.cast("bigint")) * 60 + F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("bigint")))
        ),
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, truncated toward zero (negative when end is earlier)."""
    return F.timestamp_diff("HOUR", col_(start), col_(end))


def fractional_hours(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end as a double."""
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))) / F.lit(3.6e9)


def local_day_hours(date: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Number of hours a local date has in `zone`: 23, 24 or 25 around clock changes."""
    d = col_(date)
    start = F.to_utc_timestamp(d.cast("timestamp"), zone)
    end = F.to_utc_timestamp(F.date_add(d, 1).cast("timestamp"), zone)
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("bigint")


def url_date(url: str | Column, name: str) -> Column:
    """A yyyy-MM-dd query parameter (start, end) of a request URL, as a date."""
    return F.try_to_date(F.regexp_extract(col_(url), rf"[?&]{name}=(\d{{4}}-\d{{2}}-\d{{2}})", 1), "yyyy-MM-dd")


def calendar_sql(col: str, zone: str = LOCAL_ZONE) -> str:
    """DuckDB select-list of the local calendar of an instant column, for reference SQL."""
    local = f"timezone('{zone}', {col})"
    return (
        f"hour({local})::BIGINT AS hour_of_day_local, (dayofweek({local}) + 1)::BIGINT AS day_of_week_local, "
        f"month({local})::BIGINT AS month_local, CAST({local} AS DATE) AS date_local, "
        f"dayofweek({local}) IN (0, 6) AS is_weekend"
    )
