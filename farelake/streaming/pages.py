"""Legs extracted from result pages as they are fetched.

Pages may arrive up to ``lateness`` after later fetches, and a snapshot and
route counts only its earliest fetch.  Each micro-batch therefore holds its
pages back and extracts a snapshot and route only once it is final: when pages
fetched more than ``lateness`` after its earliest fetch have been seen, no
earlier fetch of it can still arrive.  What is held back stays in the store
between runs, until the caller says that the input has ended.

Tables only grow.  Every micro-batch, and every flush after one, is a run of a
``RunStore``: its rows count once it is complete, and a replay of a complete
run does nothing.  A page held back is stored once; later batches read just the
held pages fetched since the last horizon, before which all groups are final.
New offers are numbered above the largest offer id already stored for their
scrape date.  The store and the stream's checkpoint belong together.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources import pages as PG
from farelake.sources.page_store import PAGE_LEGS, PAGE_REJECTS
from farelake.sources.run_store import RunStore
from farelake.streaming.common import run_available

PAGE_COLUMNS = ["page_id", "scrape_date", "scrape_time", "country_from", "country_to", "fetched_at", "html"]
HELD_PAGES = ("run string, page_id bigint, scrape_date date, scrape_time string, country_from string, "
              "country_to string, fetched_at timestamp, html string, fetched_on date")
EMITTED = "run string, scrape_date date, scrape_time string, country_from string, country_to string"
PROGRESS = "run string, seen timestamp, horizon timestamp"


def _run_name(batch_id: int, flushed: bool = False) -> str:
    """Runs sort by name: each micro-batch, then the flush after it."""
    return f"{2 * batch_id + flushed:015d}"


def _progress(store: RunStore) -> tuple[datetime.datetime | None, datetime.datetime | None]:
    """The latest fetch time seen, and the horizon of the last micro-batch."""
    last = store.read("progress", PROGRESS).agg(F.max_by(F.struct("seen", "horizon"), "run")).first()[0]
    return (last.seen, last.horizon) if last else (None, None)


def _held(store: RunStore, horizon: datetime.datetime | None) -> DataFrame:
    """Stored pages that may still be waiting: those fetched since the horizon, or at an unknown time."""
    held = store.read("held", HELD_PAGES)
    if horizon is not None:
        since = F.lit(horizon)
        held = held.where(F.col("fetched_on").isNull() | (F.col("fetched_on") >= F.to_date(since)) & (F.col("fetched_at") >= since))
    return held.select(*PAGE_COLUMNS)


def _not_emitted(pages: DataFrame, store: RunStore) -> DataFrame:
    """Pages with markup whose snapshot and route was not extracted before."""
    pages = pages.where(F.col("html").isNotNull()).dropna(subset=PG.PAGE_GROUP)
    return pages.join(store.read("emitted", EMITTED).select(*PG.PAGE_GROUP), PG.PAGE_GROUP, "left_anti")


def _emit(pages: DataFrame, store: RunStore, run: str, attempt: str) -> None:
    """Store the legs of final pages, and note their snapshots and routes as done."""
    legs = PG.extract_legs(pages, existing=store.read("legs", PAGE_LEGS))
    store.append(legs.withColumn("run", F.lit(run)), "legs", attempt, ("scrape_date",))
    store.append(pages.select(*PG.PAGE_GROUP).distinct().withColumn("run", F.lit(run)), "emitted", attempt)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, lateness: datetime.timedelta) -> None:
    """Record one micro-batch's rejects, extract the groups now final and hold the other pages back."""
    store = RunStore(batch.sparkSession, path)
    run, attempt = _run_name(batch_id), store.attempt()
    if not store.runs().where(F.col("run") == run).isEmpty():
        return
    batch = batch.select(*PAGE_COLUMNS).persist()
    store.append(PG.page_rejects(batch, "html").withColumn("run", F.lit(run)), "rejects", attempt, ("scrape_date",))

    seen, horizon = _progress(store)
    seen = max(filter(None, [seen, batch.agg(F.max("fetched_at")).first()[0]]), default=None)
    pages = batch.withColumn("new", F.lit(True)).unionByName(_held(store, horizon).withColumn("new", F.lit(False)))
    horizon = seen - lateness if seen else None
    waiting = _not_emitted(pages, store).persist()
    first = waiting.groupBy(*PG.PAGE_GROUP).agg(F.min("fetched_at").alias("first"))
    final = first.where(F.col("first") < F.lit(horizon).cast("timestamp"))
    held = waiting.where("new").join(final, PG.PAGE_GROUP, "left_anti").drop("new")
    store.append(held.withColumns({"run": F.lit(run), "fetched_on": F.to_date("fetched_at")}), "held", attempt, ("fetched_on",))
    _emit(waiting.join(final, PG.PAGE_GROUP, "left_semi").drop("new"), store, run, attempt)
    progress = store.spark.createDataFrame([(run, seen, horizon)], PROGRESS).coalesce(1)
    store.append(progress, "progress", attempt)
    store.complete([run], attempt)
    waiting.unpersist()
    batch.unpersist()


def flush(store: RunStore) -> None:
    """Extract every group still held back, once the input has ended."""
    last = store.runs().agg(F.max("run")).first()[0]
    if last is None or int(last) % 2:  # nothing has arrived, or nothing since the last flush
        return
    run, attempt = _run_name(int(last) // 2, flushed=True), store.attempt()
    _emit(_not_emitted(_held(store, _progress(store)[1]), store), store, run, attempt)
    store.complete([run], attempt)


def read_legs(spark: SparkSession, store: str) -> DataFrame:
    """The stored legs of all complete runs."""
    return RunStore(spark, store).read("legs", PAGE_LEGS).drop("run")


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The failed, empty and cut-short pages, with a reason and their markup."""
    return RunStore(spark, store).read("rejects", PAGE_REJECTS).drop("run")


def run(pages_stream: DataFrame, store: str, checkpoint: str, input_ended: bool = False,
        lateness: datetime.timedelta = datetime.timedelta(hours=48)) -> tuple[DataFrame, DataFrame]:
    """Consume what has arrived; return (legs, rejects) as stored.

    With ``input_ended`` the pages still held back are extracted too. Leave it
    off while an earlier fetch may still arrive in a later run.
    """
    spark = pages_stream.sparkSession
    run_available(pages_stream.writeStream.foreachBatch(
        lambda df, batch_id: upsert_batch(df, batch_id, store, lateness)), checkpoint)
    if input_ended:
        flush(RunStore(spark, store))
    return read_legs(spark, store), read_rejects(spark, store)
