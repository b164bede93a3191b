"""Row-wise numpy functions over Arrow batches, added as columns to a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.llm.shipping import ship_library
from farelake.llm.words import SLICE_BYTES, slices


def add_columns(df: DataFrame, text: str, make: Callable[[object, object], dict], added: T.StructType,
                drop: tuple[str, ...] = (), slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from a text column, a few megabytes of text at a time.

    ``make`` gets the UTF-8 bytes of some rows and the rows' offsets, and
    returns one array for each added column. Columns named in ``drop``, and
    former columns with an added name, are left out of the result.
    """
    ship_library(df.sparkSession)
    out_names = [c for c in df.columns if c not in drop and c not in added.names]
    schema = T.StructType([f for f in df.schema.fields if f.name in out_names] + added.fields)
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(text), slice_bytes):
                new = make(data, offsets)
                kept = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [kept.column(f.name).cast(f.type) if f.name in out_names else pa.array(new[f.name]).cast(f.type)
                     for f in target], schema=target)

    return df.mapInArrow(run, schema)
