"""Streaming versions of the ingest and report jobs, run over all available input.

Each job keeps its tables and its checkpoint in the folder ``store``. Run again
with the same folder, it goes on where it stopped and reads only new files;
without one it starts afresh in the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.source_jobs import INGEST_LEG_FILES_SQL
from farelake.session import work_dir
from farelake.streaming import leg_files as SL
from farelake.streaming import pages as SP
from farelake.streaming import route_minima as SM
from farelake.streaming.common import table_stream


def stream_route_minima(spark: SparkSession, data_dir: str, max_files: int | None = None,
                        store: str | None = None) -> DataFrame:
    """Route minima maintained from a stream of legs."""
    base = store or work_dir(spark, "stream-minima")
    stream = table_stream(spark, data_dir, "fare_legs", max_files)
    return SM.run(stream, os.path.join(base, "store"), os.path.join(base, "checkpoint"))


def stream_leg_file_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None,
                           store: str | None = None) -> DataFrame:
    """Typed legs from a stream of leg-file lines, each line written once."""
    base = store or work_dir(spark, "stream-leg-files")
    stream = table_stream(spark, data_dir, "leg_files", max_files)
    legs, _rejects = SL.run(stream, os.path.join(base, "store"), os.path.join(base, "checkpoint"))
    first = ["file_path", "line_no", "scrape_date", "offer_id", "direction", "leg_seq", "price"]
    return legs.select(*first, *[c for c in legs.columns if c not in first])


def stream_page_extraction(spark: SparkSession, data_dir: str, max_files: int | None = None,
                           store: str | None = None, input_ended: bool = True) -> DataFrame:
    """Legs extracted from a stream of fetched result pages.

    Set ``input_ended`` to False while earlier fetches may still arrive: pages
    that these could replace then wait in the store for the next run.
    """
    base = store or work_dir(spark, "stream-pages")
    stream = table_stream(spark, data_dir, "result_pages", max_files)
    legs, _rejects = SP.run(stream, os.path.join(base, "store"), os.path.join(base, "checkpoint"), input_ended)
    return legs.select("page_id", "scrape_date", "scrape_time", "country_from", "country_to", "offer_id",
                       "direction", "leg_seq", "airline", "price")


# The streamed leg-file ingest ends equal to the batch ingest over the same lines.
STREAM_LEG_FILE_INGEST_SQL = f"""
SELECT file_path, line_no, scrape_date, offer_id, direction, leg_seq, price,
       * EXCLUDE (file_path, line_no, scrape_date, offer_id, direction, leg_seq, price)
FROM ({INGEST_LEG_FILES_SQL})
"""
