"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark built-ins, so the work
stays in whole-stage generated code and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart names by hour of day: 0-5 night, 6-11 morning, 12-17 afternoon, 18-23 evening.
DAYPART_BOUNDS = [(0, 5, "night"), (6, 11, "morning"), (12, 17, "afternoon"), (18, 23, "evening")]

# Integer codes of the dayparts used when dayparts are redrawn.
DAYPART_CODES = ["morning", "afternoon", "evening", "night"]

_TWO_POW_53 = 9007199254740992


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_time(c: str | Column) -> Column:
    """``H:mm`` becomes ``HH:mm``; anything else is left as written."""
    return F.regexp_replace(_col(c), r"^(\d):", "0$1:")


def hour_of(c: str | Column) -> Column:
    """The integer before the first ``:`` of a clock time; null when unreadable."""
    return F.substring_index(_col(c), ":", 1).try_cast("int")


def daypart(c: str | Column) -> Column:
    """Daypart name of an ``HH:mm`` or ``H:mm`` time; null from hour 24 up or when unreadable."""
    h = hour_of(c)
    out = None
    for lo, hi, name in DAYPART_BOUNDS:
        cond = h.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def parse_flight_date(c: str | Column) -> Column:
    """A ``dd/MM/yy`` date as scraped (years 20yy); null when it is not a real date."""
    return F.try_to_date(_col(c), "dd/MM/yy")


def weekday_sunday0(c: str | Column) -> Column:
    """Weekday of a date with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def lead_bin_start(c: str | Column, size: int = 5) -> Column:
    """Zero-based bin start, rounding down also for negative lead times."""
    return (F.floor(_col(c) / F.lit(size)) * size).cast("int")


def lead_bin_label(start: str | Column, size: int = 5) -> Column:
    """Label ``start-end`` of a zero-based bin, e.g. ``35-39`` or ``-5--1``."""
    s = _col(start)
    return F.concat_ws("-", s.cast("string"), (s + (size - 1)).cast("string"))


def lead_band_upper(c: str | Column, size: int = 3, cap: int | None = None) -> Column:
    """Upper bound of a one-based band: ``ceil(d / size) * size``.

    With ``cap`` every lead time above it falls into one open band whose
    upper bound is null (for example width 5 with an open band from 51).
    """
    upper = (F.ceil(_col(c) / F.lit(size)) * size).cast("int")
    if cap is None:
        return upper
    return F.when(_col(c) <= cap, upper)


def keyed_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a hash of seed, purpose and row key.

    The value depends only on the inputs, never on partitioning or retries,
    so a recomputed task draws the same numbers.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(k) for k in keys])
    return (F.pmod(h, F.lit(_TWO_POW_53)).cast("double") + F.lit(0.5)) / F.lit(float(_TWO_POW_53))


def keyed_int(seed: int, purpose: str, low: int, high: int, *keys: str | Column) -> Column:
    """A repeatable uniform integer in [low, high]."""
    u = keyed_uniform(seed, purpose, *keys)
    return (F.floor(u * (high - low + 1)) + low).cast("int")


def keyed_normal(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A repeatable standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = keyed_uniform(seed, purpose + ":u1", *keys)
    u2 = keyed_uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)


# A long scraped place form: city, no-break space, airport code, the city again,
# a parenthesised long name, the code again and a flight number.
LONG_PLACE = r"^(\S+)\x{00A0}([A-Z]{3})\1 \(.*\) \2 \S+$"


def short_place(c: str | Column) -> Column:
    """``City CODE`` for a long scraped place form; other places are returned as written."""
    return F.regexp_replace(_col(c), LONG_PLACE, "$1 $2")
