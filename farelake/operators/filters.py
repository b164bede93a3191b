"""Saved leg filters: JSON objects of file column names to values."""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File column names of a leg filter and the leg columns they bind to.
FILTER_COLUMNS = {
    "Scrap_date": "scrape_date",
    "Scrap_time": "scrape_time",
    "Country_from": "country_from",
    "Country_to": "country_to",
    "Flight_id": "offer_id",
    "Flight_date": "flight_date",
    "Airline": "airline",
    "Change": "has_change",
    "Price": "price",
    "There_back": "direction",
    "Depart_hour": "depart_time",
    "Depart_from": "depart_from",
    "Arrival_hour": "arrival_time",
    "Arrive_to": "arrive_to",
    "Journey_from": "depart_from",
    "Journey_to": "arrive_to",
}

# The value that switches a filter entry off.
OFF = "None"

_PRICE_RE = re.compile(r"^\s*(>=|<=|>|<)?\s*(-?\d+(?:\.\d+)?)\s*$")


class UnknownFilterColumn(ValueError):
    pass


def entry_predicate(name: str, value: str) -> Column:
    """Predicate of one active entry: text equality, or a comparison for Price."""
    if name not in FILTER_COLUMNS:
        raise UnknownFilterColumn(name)
    col = F.col(FILTER_COLUMNS[name])
    if name == "Price":
        m = _PRICE_RE.match(value)
        if not m:
            raise ValueError(f"unreadable price filter {value!r}")
        op, num = m.group(1) or "=", F.lit(m.group(2)).cast("decimal(24,10)")
        return {"=": col == num, ">": col > num, "<": col < num, ">=": col >= num, "<=": col <= num}[op]
    if name == "Scrap_date":
        return F.date_format(col, "yyyy-MM-dd") == F.lit(value)
    return col.cast("string") == F.lit(value)


def config_predicate(body: str | dict, match: str = "any") -> Column:
    """One predicate for a whole filter: OR (``any``) or AND (``all``) of its active entries.

    With nothing active, ``any`` keeps no row and ``all`` keeps every row.
    """
    entries = json.loads(body) if isinstance(body, str) else body
    preds = [F.coalesce(entry_predicate(k, str(v)), F.lit(False))
             for k, v in entries.items() if str(v) != OFF]
    for k in entries:
        if k not in FILTER_COLUMNS:
            raise UnknownFilterColumn(k)
    if match == "all":
        return reduce(lambda a, b: a & b, preds, F.lit(True))
    if match == "any":
        return reduce(lambda a, b: a | b, preds, F.lit(False))
    raise ValueError(f"unknown match {match!r}")


def filter_by_config(legs: DataFrame, body: str | dict, match: str = "any") -> DataFrame:
    """Legs kept by one saved filter."""
    return legs.where(config_predicate(body, match))


def count_by_configs(legs: DataFrame, configs: list[tuple[int, str, str]]) -> list[tuple[int, str, int | None]]:
    """Kept-leg counts of many filters from a single scan of the legs.

    ``configs`` holds (config_id, match, body) settings; a filter naming an
    unknown column is reported with status ``error``.
    """
    aggs, status = [], {}
    for cid, match, body in configs:
        try:
            pred = config_predicate(body, match)
        except (UnknownFilterColumn, ValueError):
            status[cid] = "error"
            continue
        status[cid] = "ok"
        aggs.append(F.count_if(pred).alias(f"c{cid}"))
    counts = legs.agg(*aggs).first().asDict() if aggs else {}
    return [(cid, status[cid], counts.get(f"c{cid}") if status[cid] == "ok" else None)
            for cid, _, _ in configs]
