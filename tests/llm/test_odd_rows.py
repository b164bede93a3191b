"""Every corpus operator on missing, empty, very long and repeated texts, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest

from farelake.llm.chosen_path import similarity_join
from farelake.llm.decontamination import drop_contaminated, find_benchmark_passages
from farelake.llm.exact_dedup import deduplicate_alone
from farelake.llm.line_dedup import remove_repeated_lines
from farelake.llm.manifest import audit
from farelake.llm.minhash import add_fingerprints, near_duplicates
from farelake.llm.mixing import Mixture, mix_documents
from farelake.llm.pitman_yor import score_texts
from farelake.llm.sharding import interleave
from farelake.llm.tables import DOCUMENT_COLUMNS
from farelake.llm.token_counts import count_tokens
from farelake.llm.toxicity import fit, score_documents
from farelake.llm.vector_codes import compress_vectors
from farelake.llm.warc import archive_round_trip
from tests.llm.texts import ODD, documents

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _benchmark(spark):
    return spark.createDataFrame([(1, "a b c d e"), (2, None), (3, "one"), (None, "x x x x x x x")], "item_id long, text string")


def _examples(df):
    from pyspark.sql import functions as F

    return df.select("text", (F.col("doc_id") % 2).alias("toxic"))


OPERATORS = {
    "lines": remove_repeated_lines,
    "similar": similarity_join,
    "near": near_duplicates,
    "toxic": lambda df: score_documents(df, fit(_examples(df))),
    "prints": lambda df: add_fingerprints(df, "text", {"text": "same"}),
    "passages": lambda df: drop_contaminated(df, _benchmark(df.sparkSession)),
    "pages": lambda df: archive_round_trip(df.selectExpr("doc_id page_id", "source url", "text html", "lang payload")),
    "mixture": lambda df: Mixture(df).taken(),
    "model": lambda df: score_texts(df.selectExpr("*", "doc_id % 5 = 1 held_out")),
    "shards": interleave,
    "manifest": audit,
    "copies": deduplicate_alone,
    "vectors": lambda df: compress_vectors(df.selectExpr("*", "array(1.0 * doc_id, 2.0) v", "text code"), "doc_id", "v", parts=2)[0],
    "tokens": pytest.param(count_tokens, marks=needs_vocabulary),
}


@pytest.mark.parametrize("operator", [
    pytest.param(*v.values, id=k, marks=v.marks) if hasattr(v, "marks") else pytest.param(v, id=k) for k, v in OPERATORS.items()])
def test_odd_rows_keep_their_place(spark, operator):
    docs = documents(spark, ODD, extra=True)
    rows = docs.unionByName(docs.where("doc_id in (4, 8)"))  # repeated rows
    result = operator(rows).collect()
    contaminated = 6 if operator is OPERATORS["passages"] else 0
    assert len(result) == len(ODD) + 2 - contaminated
    assert operator(docs.limit(0)).collect() == []


def test_missing_ids_and_sources_are_handled(spark):
    docs = spark.createDataFrame([(None, "p q r s t u", None, None, None), (None, "other", None, None, None),
                                  (3, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    for operator in (remove_repeated_lines, similarity_join, interleave, audit, deduplicate_alone, lambda d: Mixture(d).taken(),
                     lambda d: score_texts(d.selectExpr("*", "cast(null as boolean) held_out"))):
        assert operator(docs).count() == 3
    assert mix_documents(docs, DOCUMENT_COLUMNS).columns == DOCUMENT_COLUMNS


def test_passages_of_short_items(spark):
    docs = documents(spark, ODD)
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, _benchmark(spark)).collect()}
    assert found == {(4, 3), (6, 1), (7, 1), (8, None)}
