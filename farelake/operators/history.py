"""One leg history from several sources, offer ids mended, and alerts on saved filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import pad_time, parse_flight_date
from farelake.operators.filters import UnknownFilterColumn, config_predicate
from farelake.operators.legs import sum_or_null
from farelake.schemas import BACK, LEG_COLUMNS, OFFER_KEY, ROUTE, SNAPSHOT, THERE

HISTORY_COLUMNS = [*OFFER_KEY, "direction", "leg_seq", "flight_date", "airline", "has_change", "price", "depart_time",
                   "depart_from", "arrival_time", "arrive_to"]


def repair_offer_ids(legs: DataFrame) -> DataFrame:
    """Legs with ``old_offer_id`` and a ``new_offer_id`` that no two offers of a scrape date share.

    Lines of a file that follow each other without a gap and agree in snapshot,
    route and id belong to one offer, until a There leg comes right after a Back
    leg. Offers with the same legs in the same order are re-scrapes, of which the
    first counts. Legs are dealt out once, by snapshot and route: all further
    steps stay within such a group.
    """
    group = [*SNAPSHOT, *ROUTE]
    lines = legs.withColumns({"scrape_time": pad_time("scrape_time"), "airline": F.trim("airline")}).repartition(
        *group).dropDuplicates(["src_file", *OFFER_KEY, "line_no"])
    shared_id = Window.partitionBy("src_file", *OFFER_KEY).orderBy("line_no")
    follows = F.lag("line_no").over(shared_id) == F.col("line_no") - 1
    turns = (F.lag("direction").over(shared_id) == BACK) & (F.col("direction") == THERE)
    begins = ~F.coalesce(follows, F.lit(False)) | F.coalesce(turns, F.lit(False))
    first = F.max(F.when(F.col("begins"), F.col("line_no"))).over(shared_id.rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("begins", begins).withColumn("first_line", first)

    own = [c for c in LEG_COLUMNS if c not in OFFER_KEY]
    offers = placed.groupBy("src_file", *OFFER_KEY, "first_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", F.struct(*own).alias("leg")))).alias("legs"))
    scrapes = Window.partitionBy(*OFFER_KEY, F.col("legs.leg")).orderBy("src_file", "first_line")
    counting = offers.withColumn("scrape", F.row_number().over(scrapes)).where("scrape = 1").drop("scrape")
    # numbers within each snapshot and route, on top of the offers of the day's groups before it
    before = Window.partitionBy("scrape_date").orderBy(*[F.col(c).cast("binary") for c in group[1:]]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counting.groupBy(*group).agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = Window.partitionBy(*group).orderBy(F.col("src_file").cast("binary"), "first_line")
    numbered = counting.withColumn("place", F.row_number().over(within)).join(offsets, group)
    journey = Window.partitionBy(*group, "src_file", "first_line", "leg.direction").orderBy("line_no")
    return numbered.select("*", F.inline("legs")).withColumn("leg_seq", F.row_number().over(journey).cast("int")).select(
        "src_file", "line_no", *group, F.col("offer_id").alias("old_offer_id"),
        (F.col("place") + F.col("before")).cast("long").alias("new_offer_id"), "leg.direction", "leg_seq",
        *[f"leg.{c}" for c in own if c != "direction"])


def _stripped(text: str) -> Column:
    """Text with no-break spaces as spaces and no white space at its ends."""
    return F.regexp_replace(F.translate(text, "\u00a0", " "), r"^\s+|\s+$", "").alias(text)


def in_common_form(stored: DataFrame) -> DataFrame:
    """Legs of the daily store in the form of parsed files: dates, flags and the place of each leg in its journey."""
    journey = Window.partitionBy(*OFFER_KEY, "direction").orderBy("src_file", "line_no")
    return stored.withColumns({
        "leg_seq": F.row_number().over(journey).cast("int"), "flight_date": parse_flight_date("flight_date"),
        "has_change": F.col("has_change") == 1})


def merge_histories(sources: dict[str, DataFrame]) -> DataFrame:
    """One history of legs: each snapshot and route is taken whole from the first source that has it.

    All sources have ``HISTORY_COLUMNS``; ``source`` names where a leg comes from.
    """
    texts = ["airline", "depart_from", "arrive_to"]
    group = [*SNAPSHOT, *ROUTE]
    merged = None
    for rank, (name, legs) in enumerate(sources.items()):
        part = legs.withColumn("scrape_time", pad_time("scrape_time")).select(
            F.lit(name).alias("source"), F.lit(rank).alias("rank"), *[_stripped(c) if c in texts else c for c in HISTORY_COLUMNS])
        merged = part if merged is None else merged.unionByName(part)
    chosen = merged.groupBy(*group).agg(F.min("rank").alias("rank"))
    return merged.join(chosen, [*group, "rank"], "left_semi").select("source", *HISTORY_COLUMNS)


def watchlist_alerts(legs: DataFrame, configs: list[tuple[int, str, str]]) -> DataFrame:
    """Per saved filter, the snapshots that bring its lowest round-trip price so far.

    ``configs`` as for ``count_by_configs``; unreadable ones give no alerts. An
    offer matches a filter if one of its legs passes. All filters are judged in
    one pass over the legs.
    """
    passed = []
    for config_id, match, body in configs:
        try:
            passed.append(F.when(config_predicate(body, match), F.lit(config_id).cast("long")))
        except (UnknownFilterColumn, ValueError):
            continue
    hits = F.array_compact(F.array(*passed)) if passed else F.array().cast("array<bigint>")
    once = legs.select(*LEG_COLUMNS, hits.alias("hits")).withColumn("scrape_time", pad_time("scrape_time")).groupBy(*LEG_COLUMNS).agg(
        F.flatten(F.collect_set("hits")).alias("hits"))
    offers = once.groupBy(*OFFER_KEY).agg(
        sum_or_null().alias("price"), F.count_distinct("direction").alias("directions"),
        F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits")).where("price is not null and directions = 2")
    best = offers.select("*", F.explode("hits").alias("config_id")).groupBy("config_id", *SNAPSHOT).agg(
        F.min(F.struct("price", *ROUTE, "offer_id")).alias("best"))
    earlier = Window.partitionBy("config_id").orderBy(*SNAPSHOT).rowsBetween(Window.unboundedPreceding, -1)
    return best.withColumn("previous_low", F.min("best.price").over(earlier)).where("best.price < previous_low").select(
        "config_id", *SNAPSHOT, *[f"best.{c}" for c in (*ROUTE, "offer_id", "price")], "previous_low")
