"""Column lists and keys shared by the jobs."""

from __future__ import annotations

# Columns of a stored leg, in the order of the directed delimited layout.
LEG_COLUMNS = [
    "scrape_date", "scrape_time", "country_from", "country_to", "offer_id",
    "direction", "flight_date", "airline", "has_change", "price",
    "depart_time", "depart_from", "arrival_time", "arrive_to",
]

# Where a leg line was landed: file and 1-based line number.
LEG_LOCATION = ["src_file", "line_no"]

SNAPSHOT = ["scrape_date", "scrape_time"]
ROUTE = ["country_from", "country_to"]

# An offer is one round trip of one snapshot and route; ids restart daily,
# so the id is only meaningful together with snapshot and route.
OFFER_KEY = SNAPSHOT + ROUTE + ["offer_id"]
JOURNEY_KEY = OFFER_KEY + ["direction"]

THERE, BACK = "There", "Back"

# The four slots of a trip row: leg 1 or 2 of the outbound (there) or return (back) journey.
SLOTS = ["1_there", "1_back", "2_there", "2_back"]

# Per-slot fields of a trip row, in table order.
SLOT_FIELDS = ["airline", "price", "depart_part", "depart_from", "arrival_part", "arrive_to"]

TRIP_KEY = ["scrape_date", "scrape_hour", "country_from", "country_to", "offer_id"]


def slot_col(field: str, slot: str) -> str:
    """Name of a slot column, e.g. ``price1_there``."""
    return f"{field}{slot}"


def trip_columns() -> list[str]:
    """The 32 trip columns in table order."""
    cols = TRIP_KEY[:2] + TRIP_KEY[2:] + ["lead_days", "stay_days"]
    for field in ["airline", "price", "depart_part", "depart_from", "arrival_part", "arrive_to"]:
        cols += [slot_col(field, s) for s in SLOTS]
    return cols + ["full_price"]


TRIP_COLUMNS = trip_columns()

_TYPES = {"scrape_date": "date", "scrape_hour": "int", "offer_id": "bigint", "lead_days": "int", "stay_days": "int"}
# Each trip column with its type: all but the key, the day counts and the prices are text.
TRIP_TYPES = [(c, _TYPES.get(c) or ("decimal(12,2)" if "price" in c else "string")) for c in TRIP_COLUMNS]
