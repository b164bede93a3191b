"""Streaming jobs end in the same tables as their batch versions, for any batching and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from farelake.operators.legs import route_minima, stored_legs
from farelake.streaming import route_minima as SM
from farelake.streaming.common import table_stream
from tests.compare import same_rows


def _split_table(src: str, name: str, folder: str, parts: int) -> None:
    table = pq.read_table(src)
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_route_minima_stream_matches_batch_and_restarts(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd", "fare_legs.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_table(src, "fare_legs", str(feed), 4)
    pq.write_table(pq.read_table(src).slice(0, 1), str(feed / "fare_legs.parquet"))
    stream = table_stream(spark, str(feed), "fare_legs", max_files=1)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    got = SM.run(stream, store, ckpt)
    want = route_minima(stored_legs(spark.read.parquet(src)))
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    again = SM.run(table_stream(spark, str(feed), "fare_legs", max_files=1), store, ckpt)
    same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in want.collect()], got.columns)
