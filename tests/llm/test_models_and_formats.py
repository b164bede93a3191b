"""Models on held-out rows; archives, token counts, mixture and shards by exact rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.mixing import Mixture, mix_documents, source_targets
from farelake.llm.pitman_yor import Shared, _seated, score_texts
from farelake.llm.sharding import interleave
from farelake.llm.tables import DOCUMENT_COLUMNS
from farelake.llm.token_counts import TokenTree, count_tokens, encoder, pieces, recount_after_edits
from farelake.llm.toxicity import Chain, fit, score_documents
from farelake.llm.warc import archive_round_trip, make_record, parse_record
from tests.llm.texts import documents, sentence


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    chain = Chain(rng.normal(size=9), -0.3, 0.4, -0.7, 1.1)
    feats = rng.integers(0, 9, (7, 2))
    got = chain.marginals(feats, np.array([0, 4]))
    for a, b in ((0, 4), (4, 7)):
        push = chain.weights[feats[a:b]].sum(1) + chain.bias
        total, toxic = 0.0, np.zeros(b - a)
        for way in np.ndindex(*[2] * (b - a)):
            moves = sum({(0, 1): chain.enter, (1, 0): chain.leave, (1, 1): chain.stay}.get(m, 0.0) for m in zip(way, way[1:]))
            weight = np.exp(np.dot(push, way) + moves)
            total, toxic = total + weight, toxic + weight * np.array(way)
        assert np.allclose(got[a:b], toxic / total)


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(2)  # "vile0" to "vile4" are invented insults
    texts = []
    for i in range(600):
        words = sentence(rng, 60).split()
        for _ in range(3 if i % 4 == 0 else 0):
            words[rng.randrange(60)] = f"vile{rng.randrange(5)}"
        texts.append(" ".join(words))
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    rows = score_documents(docs.where("doc_id >= 400"), fit(docs.where("doc_id < 400"))).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.97
    spans = [r.text[s.start: s.end] for r in rows for s in r.toxic_spans]
    assert spans and np.mean([s.startswith("vile") for s in spans]) > 0.97


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(8)
    follows = {w: [rng.randrange(200) for _ in range(3)] for w in range(200)}
    texts = []
    for _ in range(400):
        word, out = rng.randrange(200), []
        for _ in range(40):
            out.append(f"w{word}")
            word = rng.choice(follows[word])
        texts.append(" ".join(out))
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows = [r for r in score_texts(docs, bucket_bytes=9_000).collect() if r.held_out]
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)
    assert all(r.n_tokens == 41 and r.train_tokens == 320 * 41 for r in rows)


def test_archives_return_every_page(spark):
    big = "<p>" + "é" * 700 + "</p>"
    pages = spark.createDataFrame([(1, "http://a/ b", big), (2, "http://c", big), (3, None, None), (4, "u", "x"), (5, "u", "x")],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive_round_trip(pages).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in rows.items()} == {
        1: ("revisit", 2, 1407), 2: ("response", None, 1407), 3: ("response", None, 0), 4: ("response", None, 1), 5: ("response", None, 1)}


def test_damaged_records_are_refused():
    record = make_record(1, "http://a", b"abc", "a9993e364706816aba3e25717850c26c9cd0d89d", None, False)
    assert parse_record(record, "x")["payload"] == b"abc"
    for broken in (record[:-1], record.replace(b"abc", b"abd"), record.replace(b"WARC-Date", b"Date"), b""):
        with pytest.raises(ValueError, match="file 7"):
            parse_record(broken, "file 7")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts_follow_any_edit(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = encoder(file.read()).encode_ordinary
    count = lambda t: len(encode(t))
    rng = random.Random(9)
    text = " ".join(rng.choice(["it's", "12", " ", "\n", "word", "é漢", "...", "longerword"]) for _ in range(3000))
    tree = TokenTree(pieces(text), [count(p) for p in pieces(text)], count)
    for _ in range(200):
        start, length = rng.randrange(len(text) + 5), rng.choice([0, 1, 5, 700])
        new = rng.choice(["", " ", "x", "  'll ", "\n\n", "new words " * 300])
        tree.edit(start, length, new)
        start = min(start, len(text))
        text = text[:start] + new + text[start + length:]
        assert tree.total == count(text)
    docs = documents(spark, [text, None]).withColumn("edits", F.array(F.struct(
        F.lit(3).alias("start"), F.lit(2).alias("length"), F.lit(" z").alias("text"))))
    rows = {r.doc_id: r for r in recount_after_edits(count_tokens(docs)).collect()}
    assert rows[0].edited_tokens == count(text[:3] + " z" + text[5:]) and rows[0].encoded_characters < 3000
    assert (rows[1].n_tokens, rows[1].edited_tokens) == (0, count(" z"))


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 900)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # a stops at 300; the other 2700 are shared 2 : 1 : 5
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 300, "b": 675, "c": 337.5, None: 1687.5}


def test_mixture_meets_targets_and_limits(spark):
    rng = random.Random(10)
    docs = documents(spark, [sentence(rng, rng.randrange(300)) for _ in range(300)])
    rows = Mixture(docs, block_words=16).taken().collect()
    assert len(rows) == 300 and all(r.taken <= 3 * r.size for r in rows)
    for source in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if (r.source_size, r.target) == source) - source[1]) <= 16
    texts = mix_documents(docs, DOCUMENT_COLUMNS, block_words=16).groupBy("doc_id").agg(
        F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    assert {r.doc_id: r.n for r in texts} == {r.doc_id: r.taken for r in rows if r.taken}


def test_shards_are_equal_and_mixed(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"))
    rows = interleave(docs, 8, rows_per_bucket=50).collect()
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert len(own) in (125, 126) and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "small" for r in own) - 335 / 8) <= 2


def test_small_sources_stay_in_the_mixture(spark):
    rng = random.Random(10)
    rows = [(1, sentence(rng, 10), "a"), (2, sentence(rng, 3000), "b"), (3, sentence(rng, 3000), "c")]
    taken = {r.doc_id: r.taken for r in Mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).taken().collect()}
    assert taken[1] == 30


def test_sweeps_go_on_from_the_last_seating():
    rng = np.random.default_rng(11)
    counts = rng.integers(1, 40, 400).astype(np.uint32)
    context = np.tile(np.arange(4, dtype=np.uint16), 100)
    row = {"bucket": 0, "words": np.arange(100, dtype=np.uint64).tobytes(), "word_pairs": np.full(100, 4, np.uint32).tobytes(),
           "contexts": context.tobytes(), "trained": counts.tobytes()}
    shared = Shared(np.zeros(0, np.uint64), vocabulary=100.0)
    shared.customers[:4], shared.tables[:4] = np.bincount(context, counts), 100
    bucket, tables = _seated(row, shared, (shared,), 5)
    assert tables.sum() > 400
    assert np.array_equal(bucket.sweep(tables)[0], _seated(row, shared, (shared, shared), 5)[1])


def test_without_both_kinds_of_examples_no_document_is_toxic(spark):
    docs = documents(spark, ["some words", "", "other words"] * 5)
    for label in ("cast(null as int)", "0", "1"):
        model = fit(docs.selectExpr("text", f"{label} toxic"))
        assert {r.score for r in score_documents(docs, model).collect()} == {0.0}


def test_copies_of_a_text_count_once_in_the_training_sample(spark):
    from farelake.llm.tables import share_of_rows

    texts = spark.range(100_000).selectExpr("concat('t', id) text")
    for share in (0.0, 1e-3, 0.25, 1.0, 7.5):
        n = texts.where(share_of_rows(share, 3, "text")).count()
        assert abs(n - min(share, 1) * 100_000) <= 4 * (min(share, 1) * 100_000) ** 0.5
