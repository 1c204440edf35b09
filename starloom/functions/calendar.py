"""Calendar column expressions over wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts) -> Column:
    """The day of ``ts`` as the integer yyyymmdd."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def sale_date(ts) -> Column:
    """Calendar day of a zone-less timestamp (no zone conversion)."""
    return F.to_date(_col(ts))


def day_name(ts, style: str = "padded") -> Column:
    """English day name. ``padded``: full name blank-padded to 9 characters;
    ``short``: the three-letter form."""
    t = _col(ts)
    if style == "padded":
        return F.rpad(F.date_format(t, "EEEE"), 9, " ")
    if style == "short":
        return F.date_format(t, "EEE")
    raise ValueError(f"unknown day name style {style!r}")


def weekday_indicator(ts) -> Column:
    """'Weekend' on Saturday and Sunday, else 'Weekday'.

    Spark numbers days Sunday=1 .. Saturday=7.
    """
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def month_period(year, month) -> Column:
    """First day of the month."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def calendar_columns(ts, day_names: str = "padded") -> list[Column]:
    """The calendar attributes of the date dimension, derived from ``ts``;
    ``day_names`` is the style of :func:`day_name`."""
    t = _col(ts)
    return [
        date_key(t).alias("date_id"),
        sale_date(t).alias("date"),
        day_name(t, day_names).alias("day_of_week"),
        F.month(t).cast("int").alias("calendar_month"),
        F.year(t).cast("int").alias("calendar_year"),
        weekday_indicator(t).alias("weekday_indicator"),
    ]


_DAY_MICROS = 86_400_000_000


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less wall-clock time,
    computed from its date and time-of-day parts, so no session time zone
    (and no daylight-saving gap) enters the arithmetic."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), t)
    return (
        days * F.lit(_DAY_MICROS)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def wall_clock_as_instant(ts) -> Column:
    """A zone-less wall-clock timestamp as the instant with the same reading
    in UTC, whatever the session time zone (for APIs such as watermarks that
    need an instant)."""
    return F.timestamp_micros(wall_micros(ts))


def instant_as_wall_clock(ts) -> Column:
    """Inverse of :func:`wall_clock_as_instant`: the UTC reading of an
    instant as a zone-less timestamp."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("bigint")
    rest = micros - days * F.lit(_DAY_MICROS)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    seconds = (rest % F.lit(60_000_000)).cast("decimal(18,6)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / F.lit(3_600_000_000)).cast("int"),
        ((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )
