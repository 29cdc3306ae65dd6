"""Time-of-day parsing and the time buckets derived from it.

``time`` is clock text without a date. It is read after trimming white space
when it is H:MM:SS or HH:MM:SS with hour 0-23 and minute and second 0-59;
seconds are dropped. Anything else (empty, missing seconds, fractions, hour 24)
gives null hour and minute rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_FORMAT = "H:mm:ss"
# White space trimmed from both ends: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
MINUTES_PER_DAY = 1440


def _trimmed(time: Column) -> Column:
    return F.btrim(time, F.lit(WHITE_SPACE))


def clock_time(time: Column) -> Column:
    """Clock text as a time on the epoch day, or null when it is not a valid clock.

    One formatter parse (hour 1-2 digits, minute and second 2 digits, ranges
    checked, nothing left over) replaces several regular expressions; the
    length guard rejects a zero-padded three-digit hour the formatter allows.
    """
    text = _trimmed(time)
    return F.when(F.length(text) <= 8, F.try_to_timestamp(text, F.lit(CLOCK_FORMAT)))


def clock_parts(time: Column) -> tuple[Column, Column]:
    """(hour, minute) of clock text, both null when the text is not a valid time."""
    ts = clock_time(time)
    return F.hour(ts), F.minute(ts)


def day_part(hour: Column) -> Column:
    """Uneven four-part day: hours 0-6 -> 1, 7-12 -> 2, 13-18 -> 3, 19-23 -> 4."""
    return (F.when(hour.between(0, 6), 1)
            .when(hour.between(7, 12), 2)
            .when(hour.between(13, 18), 3)
            .when(hour.between(19, 23), 4))


def day_slot(day: Column, hour_period: Column) -> Column:
    """Numbered quarter-day slot across the month: (day - 1) * 4 + hour_period."""
    return (day - 1) * 4 + hour_period


def minute_index(day: Column, hour: Column, minute: Column) -> Column:
    """Minutes since the start of day 0: day * 1440 + hour * 60 + minute."""
    return day * MINUTES_PER_DAY + hour * 60 + minute


def with_time_fields(df, time_col: str = "time", day_col: str = "day"):
    """Add hour, minute, hour_period, hour_period_as and minute_index columns.

    The clock is parsed once into its own column so every derived field
    reads it instead of repeating the parse.
    """
    df = df.withColumn("_clock", clock_time(F.col(time_col)))
    df = df.withColumns({"hour": F.hour("_clock"), "minute": F.minute("_clock")}).drop("_clock")
    hp = day_part(F.col("hour"))
    df = df.withColumn("hour_period", hp)
    return df.withColumns({
        "hour_period_as": day_slot(F.col(day_col), F.col("hour_period")).cast("int"),
        "minute_index": minute_index(F.col(day_col), F.col("hour"), F.col("minute")).cast("int"),
    })
