"""The scraper's work list: usable search links, the route matrix and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.ordering import global_row_number

# Search URL left behind by a failed search: the bare home page.
HOME_URL = "https://search.fares.example/"


def trimmed_url(c: str = "url"):
    """URL without surrounding white space or line breaks."""
    return F.regexp_replace(F.col(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def usable_search_links(links: DataFrame, home_url: str = HOME_URL) -> DataFrame:
    """Distinct routes and trimmed URLs, skipping failed searches."""
    return (
        links.select("country_from", "country_to", trimmed_url().alias("url"))
        .where(F.col("url") != F.lit(home_url))
        .distinct()
    )


def route_matrix(links: DataFrame, home_url: str = HOME_URL) -> DataFrame:
    """All ordered country pairs, self-pairs included, with whether a usable link exists.

    The distinct country list (one row per country) is gathered into an
    array and exploded twice, so the n x n pairs are generated from one
    small row instead of a join of the link table with itself.
    """
    countries = links.select(
        F.explode(F.array(F.trim("country_from"), F.trim("country_to"))).alias("c")
    ).distinct()
    pairs = countries.agg(F.collect_list("c").alias("cs")).select(
        F.explode("cs").alias("country_from"), F.col("cs")
    ).select("country_from", F.explode("cs").alias("country_to"))
    linked = (
        links.select(F.trim("country_from").alias("country_from"), F.trim("country_to").alias("country_to"),
                     (trimmed_url() != F.lit(home_url)).alias("ok"))
        .groupBy("country_from", "country_to")
        .agg(F.max("ok").alias("has_link"))
    )
    return pairs.join(linked, ["country_from", "country_to"], "left").select(
        "country_from", "country_to", F.coalesce(F.col("has_link"), F.lit(False)).alias("has_link")
    )


def shard_routes(links: DataFrame, n: int = 4) -> DataFrame:
    """Contiguous shards of equal size in (from, to, url) order, remainder in the last shard."""
    rows = links.select("country_from", "country_to", "url").distinct()
    order = [F.col(c).cast("binary") for c in ("country_from", "country_to", "url")]
    numbered = global_row_number(rows, order, "_rn", total="_total")
    size = F.greatest(F.floor(F.col("_total") / n), F.lit(1))
    return numbered.select(
        "country_from", "country_to", "url",
        (F.col("_rn") - 1).cast("int").alias("row_number"),
        F.least(F.floor((F.col("_rn") - 1) / size), F.lit(n - 1)).cast("int").alias("shard"),
    )
