"""Market-clock time arithmetic that never depends on the session time zone.

Wall-clock values are TIMESTAMP_NTZ throughout; instants are converted at the
edge through epoch microseconds, so no step goes through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_literal(value) -> Column:
    """A wall-clock ``datetime`` (or ISO text) as a TIMESTAMP_NTZ literal.

    Built from text, so neither the Python process's zone nor the session's
    zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def instant_to_wall(col: Column, time_zone: str) -> Column:
    """An instant (TIMESTAMP) as wall-clock time in ``time_zone``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall)


def wall_to_instant(col: Column, time_zone: str) -> Column:
    """Wall-clock time in ``time_zone`` as an instant (TIMESTAMP)."""
    utc_wall = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), col)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), utc_wall))


def floor_minute(col: Column) -> Column:
    """Drop seconds and fractions of a wall-clock time."""
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), F.lit(0)
    )


def midnight(col: Column) -> Column:
    """Start of the wall-clock day."""
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.lit(0), F.lit(0), F.lit(0)
    )


def minute_of_day(col: Column) -> Column:
    return F.hour(col) * 60 + F.minute(col)


def add_minutes(col: Column, minutes) -> Column:
    qty = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_add("MINUTE", qty, col)


def bucket_label(minute: Column, width: int = 5) -> Column:
    """Right-closed, right-labelled bucket of a floored minute.

    Label T owns minutes T-(width-1) .. T, counted from midnight, so 09:01 to
    09:05 belong to 09:05 and 23:56 to 00:00 of the next day.
    """
    return add_minutes(minute, F.pmod(-minute_of_day(minute), F.lit(width)))


def hhmm(col: Column) -> Column:
    return F.format_string("%02d:%02d", F.hour(col), F.minute(col))


def hhmmss(col: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", F.hour(col), F.minute(col), F.second(col))


def days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


# ISO 8601 in its extended and basic forms: a date, or a date with a time of hours,
# minutes or seconds, an optional fraction and an optional offset.
_ISO = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(?:Z|([+-])([0-9]{2})(?::?([0-9]{2}))?)?)?$"
)
_ISO_OFFSET = r"[T ].*(Z|[+-][0-9:]+)$"


def iso_time(text: Column, zone: str = "+09:00") -> Column:
    """ISO 8601 text as wall-clock time; null when it is none or no real time.

    A date is its midnight.  A time with an offset is converted to ``zone``;
    others are wall-clock times already.  Fractions keep six digits.
    """

    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(text, _ISO, group).try_cast("int"), F.lit(0))

    y, mo, d, h, mi, s = (part(g) for g in (1, 3, 4, 5, 7, 8))
    micros = F.rpad(F.substring(F.regexp_extract(text, _ISO, 9), 1, 6), 6, "0").cast("int")
    off_h, off_m = part(11), part(12)
    real = (
        text.rlike(_ISO) & (y >= 1) & mo.between(1, 12) & (d >= 1) & (d <= days_in_month(y, mo))
        & (h <= 23) & (mi <= 59) & (s <= 59) & (off_h <= 23) & (off_m <= 59)
    )
    wall = F.timestamp_add("MICROSECOND", micros, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))
    sign = F.when(F.regexp_extract(text, _ISO, 10) == "-", 1).otherwise(-1)
    utc = add_minutes(wall, sign * (off_h * 60 + off_m))
    moved = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.when(real, F.when(text.rlike(_ISO_OFFSET), moved).otherwise(wall))


def compact_time(text: Column) -> dict[str, Column]:
    """``timed``, ``bad`` (digits that are no real date-time) and ``time`` of trimmed ``yyyyMMddHHmmss`` text.

    The digits are spelled as a standard date-time and cast once.  A filter on
    the time is pushed below the step that reads it, so the expression must
    stay as small as this.
    """
    timed = text.rlike("^[0-9]{14}")
    marks = ("", "-", "-", " ", ":", ":")
    starts = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    pieces = [c for mark, (pos, length) in zip(marks, starts) for c in (F.lit(mark), F.substring(text, pos, length))]
    time = F.when(timed & ~text.startswith("0000"), F.concat(*pieces[1:]).try_cast("timestamp_ntz"))
    return {"timed": timed, "bad": timed & time.isNull(), "time": time}


def parse_compact_time(df, column: str, prefix: str = "_ct"):
    """Add ``{prefix}_timed``, ``{prefix}_bad`` and ``{prefix}_time`` for a text column.

    Rows without 14 leading ASCII digits after trimming are not timed; digits
    that form no real date-time are ``bad`` with a null time.
    """
    from tickbar.functions.text import strip

    staged = df.withColumn(f"{prefix}_text", strip(F.coalesce(F.col(column), F.lit(""))))
    v = compact_time(F.col(f"{prefix}_text"))
    return (
        staged.withColumn(f"{prefix}_timed", v["timed"])
        .withColumn(f"{prefix}_bad", v["bad"])
        .withColumn(f"{prefix}_time", v["time"])
        .drop(f"{prefix}_text")
    )
