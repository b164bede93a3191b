"""Set similarity join along chosen paths.

In each run a text picks one of its word shingles by a hash that all texts
share, so two texts pick the same one with a probability equal to their
Jaccard similarity. Texts with the same pick share a bucket; large buckets are
split by further picks, small ones compared text by text. Runs repeat with
new hashes until a similar pair is missed with less than the allowed
probability.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.near_copies import SHINGLE_WORDS, SIMILARITY, class_report, classes
from farelake.llm.words import segment_min, shingles, split_words

DEPTH = 3
RECALL = 0.999


def runs_needed(similarity: float, depth: int, recall: float) -> int:
    """Runs after which a pair of the given similarity has met with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def picks(n: int, shingle_words: int = SHINGLE_WORDS, seed: int = 41):
    """A function that picks n shingles of each text: those with the least value of n hashes."""
    odd = np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def pick(data: np.ndarray, offsets: np.ndarray) -> dict:
        grams, first = shingles(split_words(data, offsets), shingle_words)
        filled = np.diff(first) > 0
        least = np.stack([segment_min(grams * factor, first, np.uint64(0)) for factor in odd], 1)[filled]
        cuts = np.append(0, np.cumsum(filled)) * n
        return {"tokens": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(least.ravel().view(np.int64)))}

    return pick


def similar_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    depth: int = DEPTH, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Classes of similar documents, with keys _id and _th, head and links (see ``near_copies.classes``)."""
    runs = runs_needed(similarity, depth, recall)
    return classes(docs, picks(runs * depth, shingle_words), runs, depth, similarity, shingle_words)


def similarity_join(docs: DataFrame, **options) -> DataFrame:
    """One row per document: doc_id, class_id and links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when the Jaccard similarity of their word shingles
    is at least ``similarity``; links counts a document's partners, class_id is
    the least id of those it hangs together with, a missing id first. Missing,
    empty and blank texts link to nothing. Texts shorter than a shingle link
    when equal. Rows equal in id and text count as copies of each other.
    """
    return class_report(similar_classes(docs, **options))
