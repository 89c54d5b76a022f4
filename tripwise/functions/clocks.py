"""Clock arithmetic on ``HH:mm`` text.

Trip clocks are stored as text because arrivals are not wrapped at midnight:
``25:05`` means 01:05 on the next day.  Every function here works on integer
minute counts so that hours of 24 and above never reach Spark's time parsers
(which reject them under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable clock: one or two hour digits, a colon, minutes 00-59, nothing else.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])\z"
# The same clock limited to hours 0-23, as a time-of-day parser accepts it.
DAY_CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"

MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_clock(c: Column | str, pattern: str = CLOCK_PATTERN) -> Column:
    """True when ``c`` is ``h:mm`` or ``hh:mm`` with minutes 00-59; false for junk; null for null."""
    return _col(c).rlike(pattern)


def clock_minutes(c: Column | str, pattern: str = CLOCK_PATTERN) -> Column:
    """Hours * 60 + minutes of a valid clock, without wrapping; null if null or unreadable.

    One regular-expression test validates the text; the numbers are then cut
    out by position (hours before the colon, minutes in the last two
    characters), which is cheaper than extracting regex groups.
    """
    s = _col(c)
    hours = F.substring_index(s, ":", 1).cast("int")
    minutes = F.substring(s, -2, 2).cast("int")
    return F.when(s.rlike(pattern), hours * 60 + minutes)


def minute_of_day(c: Column | str) -> Column:
    """Minute count of a valid clock brought into the day (0-1439)."""
    return F.pmod(clock_minutes(c), F.lit(MINUTES_PER_DAY))


def clock_hour(c: Column | str) -> Column:
    """Hour bucket 0-23 of a valid clock, wrapping hours past midnight; null if unreadable."""
    return F.floor(minute_of_day(c) / 60).cast("int")


def format_clock(minutes: Column) -> Column:
    """Zero-padded ``HH:mm`` of a minute count; hours are not wrapped.  Null stays null."""
    hours = F.floor(minutes / 60).cast("int").cast("string")
    mins = F.pmod(minutes, F.lit(60)).cast("string")
    return F.concat(F.lpad(hours, 2, "0"), F.lit(":"), F.lpad(mins, 2, "0"))


def add_minutes(clock: Column | str, minutes: Column) -> Column:
    """Clock plus a number of minutes, written unwrapped (``22:50`` + 135 is ``25:05``)."""
    return format_clock(clock_minutes(clock) + minutes)


def normalize_clock(c: Column | str, mode: str = "corrected") -> Column:
    """Bring an arrival clock back into the day.

    ``corrected``: a valid clock becomes its minute count modulo 1440 as ``HH:mm``
    (``25:05`` gives ``01:05``); unreadable or null text is kept as it was.
    ``as_coded``: a leading ``24:`` or ``25:`` is replaced by ``00:`` and all other
    text is kept, which is how the legacy job rewrote arrivals.
    """
    s = _col(c)
    if mode == "as_coded":
        return F.regexp_replace(s, r"^2[45]:", "00:")
    return F.when(is_valid_clock(s), format_clock(minute_of_day(s))).otherwise(s)


def trip_duration(departure: Column | str, arrival: Column | str, mode: str = "corrected") -> Column:
    """Minutes from departure to arrival, delay included.

    ``corrected``: arrival minus departure minute counts, plus a day if negative;
    null if either clock is unreadable.
    ``as_coded``: both clocks must be day clocks (hours 0-23) after the arrival was
    rewritten by :func:`normalize_clock`; a negative difference gets 12 hours added.
    """
    if mode == "as_coded":
        arr = clock_minutes(normalize_clock(arrival, "as_coded"), DAY_CLOCK_PATTERN)
        dep = clock_minutes(departure, DAY_CLOCK_PATTERN)
        d = arr - dep
        return F.when(d < 0, d + 720).otherwise(d).cast("int")
    d = clock_minutes(arrival) - clock_minutes(departure)
    return F.when(d < 0, d + MINUTES_PER_DAY).otherwise(d).cast("int")


def departure_hour(departure: Column | str, arrival: Column | str | None = None, mode: str = "corrected") -> Column:
    """Hour bucket used by the peak-hour table.

    ``corrected``: the departure clock's hour of day.  ``as_coded``: the hour of the
    rewritten arrival clock, null unless it is a day clock.
    """
    if mode == "as_coded":
        rewritten = normalize_clock(arrival, "as_coded")
        return F.floor(clock_minutes(rewritten, DAY_CLOCK_PATTERN) / 60).cast("int")
    return clock_hour(departure)
