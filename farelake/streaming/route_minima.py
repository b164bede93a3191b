"""Route minima kept up to date as legs arrive.

Each micro-batch: pad scrape times, keep each leg content once, skip
contents already stored, append the rest to the leg store (partitioned by
scrape date), then work out the route minima of every snapshot the batch
touched from the store and add them as a new version.  Readers take each
snapshot's latest complete version, so nothing stored is ever replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.legs import normalize_legs, route_minima
from farelake.schemas import LEG_COLUMNS
from farelake.sources.run_store import RunStore
from farelake.streaming.common import null_safe_on, read_if_exists, run_available

MINIMA = "run string, scrape_time string, country_from string, country_to string, price decimal(22,2), scrape_date date"


def upsert_batch(batch: DataFrame, store: str) -> None:
    """Apply one micro-batch of legs to the leg store and the route minima."""
    spark = batch.sparkSession
    legs_path = os.path.join(store, "legs")
    fresh = normalize_legs(batch).select(*LEG_COLUMNS).dropDuplicates().cache()
    snaps = [(r[0], r[1]) for r in fresh.select("scrape_date", "scrape_time").distinct().collect()]
    dates = sorted({d for d, _ in snaps})
    if not dates:
        fresh.unpersist()
        return
    stored = read_if_exists(spark, legs_path)
    new = fresh
    if stored is not None:
        old = stored.where(F.col("scrape_date").isin(dates)).select(*LEG_COLUMNS)
        new = fresh.join(old, null_safe_on(fresh, old, LEG_COLUMNS), "left_anti")
    new.write.mode("append").partitionBy("scrape_date").parquet(legs_path)
    fresh.unpersist()
    # The batch's snapshots are a short list; they select the store rows to re-aggregate.
    snapshots = spark.createDataFrame(snaps, "scrape_date date, scrape_time string")
    touched = (spark.read.parquet(legs_path).where(F.col("scrape_date").isin(dates))
               .join(snapshots, ["scrape_date", "scrape_time"], "left_semi"))
    versions = RunStore(spark, store)
    version, attempt = f"{versions.runs().count():015d}", versions.attempt()
    minima = route_minima(touched.select(*LEG_COLUMNS)).withColumn("run", F.lit(version))
    versions.append(minima, "minima", attempt, ("scrape_date",))
    versions.complete([version], attempt)


def read_minima(spark: SparkSession, store: str) -> DataFrame:
    """The route minima of each snapshot's latest version."""
    rows = RunStore(spark, store).read("minima", MINIMA)
    latest = rows.groupBy("scrape_date", "scrape_time").agg(F.max("run").alias("run"))
    return rows.join(latest, ["scrape_date", "scrape_time", "run"], "left_semi").select(
        "scrape_date", "scrape_time", "country_from", "country_to", "price")


def run(legs_stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Consume the stream until no input is left; return the route-minima table."""
    writer = legs_stream.writeStream.foreachBatch(lambda df, _id: upsert_batch(df, store))
    run_available(writer, checkpoint)
    return read_minima(legs_stream.sparkSession, store)
