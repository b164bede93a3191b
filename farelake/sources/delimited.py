"""Delimited trip files, read and written, and the scraper's link list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import hour_of
from farelake.schemas import TRIP_COLUMNS, TRIP_TYPES

_INTS = {"lead_days", "stay_days"}


def read_trips(spark: SparkSession, paths: str | list[str], sep: str = ";") -> DataFrame:
    """The 32-column trip table from delimited text with a header, typed by position.

    Scrape time is reduced to its hour, ids and day counts become integers,
    the five prices decimals; unreadable values become null.  Sentinels
    (``none``, price 0) are left for ``normalize_trips``.
    """
    schema = ", ".join(f"c{i} string" for i in range(len(TRIP_COLUMNS)))
    raw = spark.read.option("sep", sep).option("header", True).schema(schema).csv(paths)
    cols = []
    for i, name in enumerate(TRIP_COLUMNS):
        c = F.col(f"c{i}")
        if name == "scrape_date":
            c = F.try_to_date(c, "yyyy-MM-dd")
        elif name == "scrape_hour":
            c = F.when(c.contains(":"), hour_of(c)).otherwise(c.try_cast("int"))
        elif name == "offer_id":
            c = c.try_cast("bigint")
        elif name in _INTS:
            c = c.try_cast("int")
        elif name.startswith("price") or name == "full_price":
            c = c.try_cast("decimal(12,2)")
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_links(spark: SparkSession, paths: str | list[str], sep: str = ";") -> DataFrame:
    """Headerless ``from;to;url`` rows of the scraper's link list."""
    return (spark.read.option("sep", sep).option("header", False)
            .schema("country_from string, country_to string, url string").csv(paths))


# Written for a null, and for the characters that part fields and lines; the percent sign comes first.
_NULL = "%00"
_ESCAPES = {"%": "%25", ";": "%3B", "\n": "%0A", "\r": "%0D"}


def write_trip_lines(trips: DataFrame, path: str) -> None:
    """Write trips as text, one ``;``-separated line of all columns each, no header, so that nothing is lost."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        for plain, code in _ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(code))
        return F.coalesce(text, F.lit(_NULL))

    trips.select(F.concat_ws(";", *[field(c) for c in TRIP_COLUMNS]).alias("value")).write.mode("errorifexists").text(path)


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Trips from files of ``write_trip_lines``, with ``line`` and, for malformed lines, ``reject_reason``."""
    types = dict(TRIP_TYPES)
    rows = spark.read.text(path).select(F.col("value").alias("line"), F.split("value", ";", -1).alias("fields"))

    def text(i: int) -> Column:
        value = F.get("fields", F.lit(i))
        for plain, code in reversed(_ESCAPES.items()):
            value = F.replace(value, F.lit(code), F.lit(plain))
        return F.when(F.get("fields", F.lit(i)) != _NULL, value)

    values = {c: text(i) if types[c] == "string" else text(i).try_cast(types[c]) for i, c in enumerate(TRIP_COLUMNS)}
    unreadable = [F.when(text(i).isNotNull() & values[c].isNull(), c) for i, c in enumerate(TRIP_COLUMNS) if types[c] != "string"]
    reason = F.when(F.size("fields") != len(TRIP_COLUMNS), F.lit("wrong number of fields")).otherwise(
        F.concat(F.lit("unreadable "), F.coalesce(*unreadable)))
    return rows.select("line", *[v.alias(c) for c, v in values.items()], reason.alias("reject_reason"))
