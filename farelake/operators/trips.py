"""Round trips: fold legs into journeys and trips, clean stored trip rows, stack slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import daypart, hour_of, parse_flight_date
from farelake.operators.legs import stored_legs
from farelake.schemas import (
    BACK, JOURNEY_KEY, OFFER_KEY, SLOT_FIELDS, SLOTS, THERE, TRIP_COLUMNS, TRIP_KEY, slot_col,
)

_LEG_FIELDS = ["flight_date", "airline", "price", "depart_time", "arrival_time", "depart_from", "arrive_to"]

# Output fields of one folded leg, in journey-table order.
_FOLD_FIELDS = ["airline", "price", "depart_part", "arrival_part", "depart_from", "arrive_to"]


def _leg_aggregates(prefix: str = "", direction: str | None = None) -> list[Column]:
    """Aggregates that fold legs into one journey, optionally only those of one direction.

    Leg order is the landing order (src_file, line_no): the first leg is the
    smallest, the last the largest.  ``n_bad_dates`` and ``n_null_prices``
    count unreadable dates and missing prices over all legs of the journey.
    """
    def of(c: Column) -> Column:
        return F.when(F.col("direction") == direction, c) if direction else c

    leg = of(F.struct("src_file", "line_no", *_LEG_FIELDS))
    return [
        F.count(of(F.lit(1))).alias(f"{prefix}n_legs"),
        F.count(of(F.when(parse_flight_date("flight_date").isNull(), 1))).alias(f"{prefix}n_bad_dates"),
        F.count(of(F.when(F.col("price").isNull(), 1))).alias(f"{prefix}n_null_prices"),
        F.min(leg).alias(f"{prefix}l1"),
        F.max(leg).alias(f"{prefix}ln"),
    ]


def _journey_fields(prefix: str = "") -> dict[str, Column]:
    """The fields of a folded journey's first and second leg, by name.

    A second leg exists when the first and last departure places differ.
    """
    first, last = f"{prefix}l1", f"{prefix}ln"
    has_second = ~F.col(f"{first}.depart_from").eqNullSafe(F.col(f"{last}.depart_from"))
    fields = {}
    for n, leg in ((1, first), (2, last)):
        for field in _FOLD_FIELDS:
            value = F.col(f"{leg}.{field.replace('_part', '_time')}")
            value = daypart(value) if field.endswith("_part") else value
            fields[f"{field}{n}"] = F.when(has_second, value) if n == 2 else value
    return fields


def fold_journeys_with_rejects(stored: DataFrame) -> DataFrame:
    """One row per offer and direction, with ``reject_reason`` set for journeys over two legs."""
    return stored.groupBy(*JOURNEY_KEY).agg(*_leg_aggregates()).select(
        *JOURNEY_KEY,
        F.datediff(parse_flight_date("l1.flight_date"), "scrape_date").cast("int").alias("lead_days"),
        F.col("l1.flight_date").alias("flight_date"),
        *[value.alias(name) for name, value in _journey_fields().items()],
        F.when(F.col("n_legs") > 2, F.lit("journey over two legs")).alias("reject_reason"),
    )


JOURNEY_COLUMNS = (
    JOURNEY_KEY + ["lead_days", "flight_date"]
    + [f"{f}1" for f in _FOLD_FIELDS] + [f"{f}2" for f in _FOLD_FIELDS]
)


def fold_journeys(stored: DataFrame) -> DataFrame:
    """Journeys of one or two legs; longer ones are left to the rejects."""
    return fold_journeys_with_rejects(stored).where(F.col("reject_reason").isNull()).select(*JOURNEY_COLUMNS)


def build_trips_with_rejects(legs: DataFrame) -> DataFrame:
    """Fold raw legs into one 32-column trip per offer, plus ``reject_reason``.

    An offer becomes a trip when it has exactly one outbound and one return
    journey, each of one or two legs, with readable dates and prices.  Both
    journeys are folded in one ``groupBy`` with map-side partial aggregation,
    so a hot route or an id reused across many legs is combined before it is
    shuffled.
    """
    g = stored_legs(legs, trim_airline=True).groupBy(*OFFER_KEY).agg(
        *_leg_aggregates("t_", THERE), *_leg_aggregates("b_", BACK))
    t_date = parse_flight_date("t_l1.flight_date")
    b_date = parse_flight_date("b_l1.flight_date")
    reason = (
        F.when(F.greatest("t_n_legs", "b_n_legs") > 2, F.lit("journey over two legs"))
        .when(F.least("t_n_legs", "b_n_legs") == 0, F.lit("not one outbound and one return journey"))
        .when((F.col("t_n_bad_dates") + F.col("b_n_bad_dates")) > 0, F.lit("unreadable flight date"))
        .when((F.col("t_n_null_prices") + F.col("b_n_null_prices")) > 0, F.lit("missing price"))
    )
    there, back = _journey_fields("t_"), _journey_fields("b_")
    slot_src = {"1_there": (there, 1), "1_back": (back, 1), "2_there": (there, 2), "2_back": (back, 2)}
    cols: list[Column] = [
        F.col("scrape_date"),
        hour_of("scrape_time").alias("scrape_hour"),
        F.col("country_from"), F.col("country_to"), F.col("offer_id"),
        F.datediff(t_date, "scrape_date").cast("int").alias("lead_days"),
        F.datediff(b_date, t_date).cast("int").alias("stay_days"),
    ]
    for field in SLOT_FIELDS:
        for slot in SLOTS:
            side, n = slot_src[slot]
            cols.append(side[f"{field}{n}"].alias(slot_col(field, slot)))
    full = sum((F.coalesce(side[f"price{n}"], F.lit(0)) for side, n in slot_src.values()), F.lit(0))
    cols.append(full.cast("decimal(12,2)").alias("full_price"))
    return g.select(*cols, reason.alias("reject_reason"), F.col("scrape_time"))


def build_trips(legs: DataFrame) -> DataFrame:
    """The 32-column trip table from raw legs (rejected offers left out)."""
    return build_trips_with_rejects(legs).where(F.col("reject_reason").isNull()).select(*TRIP_COLUMNS)


def _is_none(c: Column) -> Column:
    return c == F.lit("none")


def normalize_trips_with_rejects(trips: DataFrame) -> DataFrame:
    """Typed, cleaned trip rows with ``reject_reason`` for old-style one-way rows.

    Exact repeats count once.  A row with stay 0 whose return slots copy its
    outbound slots is a one-way offer written the old way.  In kept rows an
    empty slot (airline ``none``) becomes entirely null, other ``none``
    sentinels become null, text is trimmed and ``full_price`` is re-summed.
    """
    rows = trips.dropDuplicates()

    def same(a: str, b: str) -> Column:
        return F.col(a).eqNullSafe(F.col(b))

    copies = F.lit(True)
    for field in SLOT_FIELDS:
        copies = copies & same(slot_col(field, "1_back"), slot_col(field, "1_there"))
        copies = copies & same(slot_col(field, "2_back"), slot_col(field, "2_there"))
    one_way = (F.col("stay_days") == 0) & copies

    cols: list[Column] = [F.col(c) for c in ["scrape_date", "scrape_hour", "country_from", "country_to",
                                              "offer_id", "lead_days", "stay_days"]]
    for field in SLOT_FIELDS:
        for slot in SLOTS:
            name = slot_col(field, slot)
            empty = _is_none(F.trim(slot_col("airline", slot)))
            if field == "price":
                value = F.col(name)
            else:
                value = F.trim(name)
                value = F.when(~_is_none(value), value)
            cols.append(F.when(~empty, value).alias(name))
    out = rows.select(*cols, F.when(one_way, F.lit("one-way row written the old way")).alias("reject_reason"))
    full = sum((F.coalesce(F.col(slot_col("price", s)), F.lit(0)) for s in SLOTS), F.lit(0))
    return out.withColumn("full_price", full.cast("decimal(12,2)")).select(*TRIP_COLUMNS, "reject_reason")


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Cleaned trip rows; old-style one-way rows are left out."""
    return normalize_trips_with_rejects(trips).where(F.col("reject_reason").isNull()).drop("reject_reason")


def trip_slots(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stack the four slots of each trip into one leg row per filled slot.

    One scan feeds all four slots through ``inline`` of an array of structs,
    in place of a four-way union that would read the table four times.
    """
    keep = keep if keep is not None else TRIP_KEY + ["full_price"]
    structs = [
        F.struct(
            F.lit(slot).alias("slot"),
            *[F.col(slot_col(f, slot)).alias(f) for f in SLOT_FIELDS],
        )
        for slot in SLOTS
    ]
    return (
        trips.select(*keep, F.inline(F.array(*structs)))
        .where(F.col("airline").isNotNull() & (F.col("airline") != F.lit("none")))
    )


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips over all columns but scrape date and offer id, with copy counts."""
    cols = [c for c in TRIP_COLUMNS if c not in ("scrape_date", "offer_id")]
    return trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
