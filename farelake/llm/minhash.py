"""Document fingerprints by MinHash, and near-duplicates through their bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelake.llm.near_copies import SHINGLE_WORDS, SIMILARITY, class_report, classes
from farelake.llm.shipping import ship_library
from farelake.llm.words import SLICE_BYTES, segment_min, shingles, split_words, text_bytes

BANDS, BAND_ROWS = 25, 5
HASHES = BANDS * BAND_ROWS

#: Universal hashing of 64-bit values: multiply by an odd number and add, modulo 2**64; the high bits count.
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = np.random.default_rng(8).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2)


def signatures(data: np.ndarray, offsets: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The least hash of each text's shingles under every hash function: one row per text.

    A text without words has the largest value everywhere.
    """
    grams, first = shingles(split_words(data, offsets), shingle_words)
    out = np.empty((len(first) - 1, HASHES), np.uint64)
    hashed = np.empty_like(grams)
    for k in range(HASHES):
        np.multiply(grams, _FACTORS[k], out=hashed)
        hashed += _TERMS[k]
        out[:, k] = segment_min(hashed, first, np.uint64(2**64 - 1))
    return out


def _short(signature: np.ndarray) -> np.ndarray:
    """The bits kept in a fingerprint: one byte from each minimum, mixed first."""
    return ((signature * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def _hex(short: np.ndarray) -> pa.Array:
    text = np.frombuffer(b"0123456789abcdef", np.uint8)[np.stack([short >> 4, short & 15], -1)].reshape(len(short), -1)
    return pa.array([row.tobytes().decode() for row in text], pa.string())


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of two texts: the share of equal bytes, less what chance makes equal."""
    return np.maximum(0.0, ((a == b).mean(1) - 1 / 256) / (1 - 1 / 256))


def add_fingerprints(df: DataFrame, text: str, compared: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``fingerprint`` of a text column, and for each compared one its fingerprint and likeness.

    ``compared`` maps text columns to a name: it gives the columns
    ``<name>_fingerprint`` and ``near_<name>`` (0 to 1). Equal texts have equal
    fingerprints; missing texts count as empty, and empty texts are alike.
    Columns in ``drop``, and former ones with an added name, are left out.
    """
    ship_library(df.sparkSession)
    added = [T.StructField("fingerprint", T.StringType())]
    for name in compared.values():
        added += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"near_{name}", T.DoubleType())]
    names = {f.name for f in added} | set(drop)
    kept = [f for f in df.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = np.max([np.diff(text_bytes(batch.column(c))[1]) for c in (text, *compared)], axis=0)
            group = np.cumsum(longest) // SLICE_BYTES
            for row, end in _runs(group):
                part = batch.slice(row, end - row)
                own = _short(signatures(*text_bytes(part.column(text))))
                columns = [part.column(f.name) for f in kept] + [_hex(own)]
                for column in compared:
                    other = _short(signatures(*text_bytes(part.column(column))))
                    columns += [_hex(other), pa.array(likeness(own, other))]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [f.name for f in added])

    return df.mapInArrow(run, T.StructType(kept + added))


def _runs(group: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end position of each run of equal values."""
    cuts = np.flatnonzero(np.diff(group)) + 1
    yield from zip([0, *cuts], [*cuts, len(group)]) if len(group) else []


def bands(data: np.ndarray, offsets: np.ndarray) -> dict:
    """Each text's signature in bands: one hash for every few minima; none for texts without words."""
    signature = signatures(data, offsets)
    filled = (signature != np.uint64(2**64 - 1)).any(1)
    joined = np.zeros((int(filled.sum()), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        joined = (joined ^ signature[filled, k::BAND_ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    cuts = np.append(0, np.cumsum(filled)) * BANDS
    return {"tokens": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(joined.ravel().view(np.int64)))}


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id and links, as in ``chosen_path.similarity_join``.

    Texts that agree in a band are candidates; their Jaccard similarity is then
    computed from the shingles themselves. At similarity 0.8 a pair agrees in
    some band with a probability of 0.9999.
    """
    return class_report(classes(docs, bands, BANDS, 1, similarity))
