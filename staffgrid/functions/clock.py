"""Clock text: formatting of times of day and parsing of typed times.

A time of day is an INT of seconds since midnight. Formatting is pure
arithmetic so it does not depend on the session time zone; nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgrid.functions.text import col_of, utrim


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def tod_hhmm(c: Column | str) -> Column:
    """Seconds since midnight as zero-padded 'HH:mm'; seconds are cut."""
    s = col_of(c)
    return F.when(s.isNotNull(),
                  F.concat(_two(F.floor(s / 3600)), F.lit(":"), _two(F.floor((s % 3600) / 60))))


def tod_hhmmss(c: Column | str) -> Column:
    """Seconds since midnight as zero-padded 'HH:mm:ss'."""
    s = col_of(c)
    return F.when(s.isNotNull(),
                  F.concat(_two(F.floor(s / 3600)), F.lit(":"), _two(F.floor((s % 3600) / 60)),
                           F.lit(":"), _two(s % 60)))


def ts_hhmm(c: Column | str) -> Column:
    """A zone-less timestamp's own clock time as 'HH:mm'."""
    return F.date_format(col_of(c), "HH:mm")


def minutes_of(hhmm: Column | str) -> Column:
    """Minutes since midnight of a clock text 'HH:mm'."""
    t = col_of(hhmm)
    return F.substring(t, 1, 2).cast("int") * 60 + F.substring(t, 4, 2).cast("int")


def planned_span(start: Column | str, end: Column | str) -> Column:
    """Minutes from one 'HH:mm' to the next; an end not after the start is on the next day."""
    span = minutes_of(end) - minutes_of(start)
    return F.when(span > 0, span).otherwise(span + 1440)


def whole_minutes(interval: Column | str) -> Column:
    """A day-time interval that isn't negative, cut to whole minutes."""
    i = col_of(interval)
    return (F.extract(F.lit("DAY"), i) * 1440 + F.extract(F.lit("HOUR"), i) * 60 + F.extract(F.lit("MINUTE"), i)).cast("bigint")


# Typed time of day: H:m, H:m:s or H:m:s.f with one- or two-digit parts; the
# fraction digits are dropped.
TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.[0-9]+)?)?$"
BREAK_TEXT = r"^[+-]?[0-9]+$"


def parse_time_text(c: Column | str) -> Column:
    """Typed time of day to seconds since midnight, or null when it does not parse.

    Hours must be 0-23 and minutes and seconds 0-59; '24:00' and a bare '9' fail.
    """
    t = utrim(c)
    ok = t.rlike(TIME_TEXT)
    # try_cast: a text that does not match gives empty captures, and ANSI
    # casts of '' would fail the whole job.
    h = F.regexp_extract(t, TIME_TEXT, 1).try_cast("int")
    m = F.regexp_extract(t, TIME_TEXT, 2).try_cast("int")
    s_txt = F.regexp_extract(t, TIME_TEXT, 3)
    s = F.when(F.length(s_txt) > 0, s_txt.try_cast("int")).otherwise(F.lit(0))
    return F.when(ok & (h <= 23) & (m <= 59) & (s <= 59), h * 3600 + m * 60 + s)


def parse_break_text(c: Column | str) -> Column:
    """Typed break minutes: an optional sign and digits within SMALLINT, else null."""
    t = utrim(c)
    digits = F.regexp_replace(t, r"^\+", "")
    v = F.when(t.rlike(BREAK_TEXT), digits.try_cast("bigint"))
    return F.when(v.between(-32768, 32767), v.cast("smallint"))
