"""Product codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers, so that every sum and distance is exact and
results don't depend on how rows are dealt to tasks. The nearest entry is found
by equal-average search: entries are sorted by the sum of their components, and
a part looks at entries outward from its own sum. A gap between sums of g means
a squared distance of at least g squared over the number of components, so the
search ends once that exceeds the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.shipping import ship_library
from farelake.sources.store import staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors searched at a time in a task.
ROWS_AT_ONCE = 4096
#: Steps of one in 256; the largest component whose squared distances still fit into 64 bits.
_SCALE = 256
_LARGEST = 2.0**16


@dataclass
class Codebooks:
    """Integer entries by part, entry and position in the part, with their order by component sum."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        sums = self.entries.sum(2)
        self.order = np.argsort(sums, axis=1, kind="stable")
        self.sums = np.take_along_axis(sums, self.order, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each part of each vector (rows, parts, positions).

        Of entries at the same distance the one with the lowest number counts.
        """
        rows, parts, width = vectors.shape
        size = self.entries.shape[1]
        flat = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), rows)
        total = flat.sum(1)
        above = np.empty(len(flat), np.int64)  # next entry to look at with a sum of at least the part's own
        for p in range(parts):
            above[p::parts] = np.searchsorted(self.sums[p], total[p::parts])
        below = above - 1
        best = np.full(len(flat), np.iinfo(np.int64).max)
        code = np.full(len(flat), size, np.int64)
        left = np.arange(len(flat))
        for _ in range(size):
            up, down, own = above[left], below[left], part[left]
            far = np.iinfo(np.int64).max
            gap_up = np.where(up < size, self.sums[own, np.minimum(up, size - 1)] - total[left], far)
            gap_down = np.where(down >= 0, total[left] - self.sums[own, np.maximum(down, 0)], far)
            gap = np.minimum(gap_up, gap_down)
            # strictly farther: an entry at the same distance may have a lower number
            near = gap <= np.sqrt(best[left].astype(float) * width) + 1
            near[near] = gap[near] ** 2 <= np.minimum(best[left][near], far // width) * width
            left, own, up, down = left[near], own[near], up[near], down[near]
            if not len(left):
                break
            goes_up = gap_up[near] <= gap_down[near]
            entry = self.order[own, np.where(goes_up, up, down)]
            above[left] += goes_up
            below[left] -= ~goes_up
            distance = ((flat[left] - self.entries[own, entry]) ** 2).sum(1)
            better = (distance < best[left]) | ((distance == best[left]) & (entry < code[left]))
            best[left[better]], code[left[better]] = distance[better], entry[better]
        return code.reshape(rows, parts), best.reshape(rows, parts)

    def as_text(self) -> str:
        """All components in order, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """The integer vectors of an Arrow column, cut into parts."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), parts, -1)
    if values.size and np.abs(values).max() > _LARGEST:
        raise ValueError(f"vector components must lie within {_LARGEST:.0f} of zero")
    return np.floor(values * _SCALE).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Entries moved to the mean of their parts, rounded down; entries without parts stay."""
    parts, size, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in _slices(batches):
            cut = _parts(batch.column("vector"), parts)
            code, _ = books.nearest(cut)
            at = (code + np.arange(parts) * size).ravel()
            np.add.at(sums, at, cut.reshape(-1, width))
            counts += np.bincount(at, minlength=parts * size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), *[pa.array(c) for c in sums[used].T]],
            names=["entry", "n", *[f"sum{i}" for i in range(width)]])

    columns = [f"sum{i}" for i in range(width)]
    sums = vectors.select("vector").mapInArrow(add_up, "entry int, n long, " + ", ".join(f"{c} long" for c in columns))
    moved = books.entries.reshape(-1, width).copy()
    # one row for each entry of the codebooks
    for row in sums.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).collect():
        moved[row["entry"]] = [row[c] // row["n"] for c in columns]
    return Codebooks(moved.reshape(books.entries.shape))


def compress_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Rows without a vector, or with a missing or non-finite component, are left
    out. Each part's codebook starts from the vectors with the least ids (ties
    by vector; missing ids last) and is improved ``rounds`` times over all
    vectors. The other columns are kept; added are code (two hexadecimal digits
    for each part) and error (squared distance to the coded vector, in steps of
    1/256), which replace columns of these names. All vectors need the same
    length, a multiple of ``parts``, and components within 65,536 of zero.
    An empty table gives an empty result and codebooks without entries.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits tell at most 256 entries apart")
    ship_library(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() not in (vector.lower(), "code", "error")]
    table = staged(rows.where(usable(vector)).select(F.struct(*kept).alias("row"), F.col(vector).alias("vector")), "vectors")
    first = table.orderBy(F.col(f"row.{vec_id}").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = first["vector"].combine_chunks()
    start = start.chunk(0) if isinstance(start, pa.ChunkedArray) else start
    if not len(start):
        books = Codebooks(np.zeros((parts, 0, 1), np.int64))
    else:
        books = Codebooks(_parts(start, parts).transpose(1, 0, 2).copy())
        for _ in range(rounds):
            books = _improved(table, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(256)])
        for batch in _slices(batches):
            code, distance = books.nearest(_parts(batch.column("vector"), parts))
            text = digits[code].view(f"U{2 * parts}").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.string()), pa.array(distance.sum(1))],
                                             names=["row", "code", "error"])

    schema = T.StructType([table.schema["row"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return table.mapInArrow(encode, schema).select("row.*", "code", "error"), books
