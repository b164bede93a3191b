"""The corpus pipeline as a whole, over a small folder of made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm.mixing import source_targets
from farelake.llm.tables import DOCUMENT_COLUMNS, WORD
from tests.llm.texts import documents, sentence

TOXIC, COPIES, LEAKS = range(0, 150), range(600, 620), range(620, 630)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)  # "vile0" to "vile4" are invented insults
    texts = [sentence(rng, 60) for _ in range(600)]
    for i in TOXIC:
        words = texts[i].split()
        for at in rng.sample(range(60), 5):
            words[at] = f"vile{rng.randrange(5)}"
        texts[i] = " ".join(words)
    texts += [texts[i - 400] + " more" for i in COPIES]
    item = sentence(rng, 30)
    texts += [f"{sentence(rng, 25)} {item} {sentence(rng, 25)}" for _ in LEAKS]
    texts += [None, "", "\n"]
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, texts).write.parquet(str(path / "documents.parquet"))
    labels = [(i, 1, int(i in TOXIC)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_filter_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = set(range(633))
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, (TOXIC, COPIES, LEAKS)):
        docs = stage(spark, docs, folder)
        kept -= set(dropped)
        assert docs.columns == DOCUMENT_COLUMNS
        assert Counter(r.doc_id for r in docs.select("doc_id").collect()) == Counter(kept), name


def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert not {r.doc_id for r in rows} & {*TOXIC, *COPIES, *LEAKS}
    # every source comes within a block of its target; the last block may be short in each of two repetitions
    clean = spark.read.parquet(f"{folder}/documents.parquet").where(~F.col("doc_id").isin(*TOXIC, *COPIES, *LEAKS))
    size = F.size(F.regexp_extract_all("text", F.lit(f"({WORD})")))
    targets = {r.source: r.target for r in source_targets(clean.where("text is not null").select("source", size.alias("size"))).collect()}
    taken = Counter()
    for r in rows:
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[source] - target) < 2.5 * corpus_pipeline.MIXTURE_BLOCK for source, target in targets.items())
    shards = Counter(r.shard for r in rows)
    assert set(shards) == set(range(8)) and max(shards.values()) - min(shards.values()) <= 1
    again = corpus_pipeline.run(spark, folder).collect()
    assert Counter((r.doc_id, r.text, r.shard, r.slot) for r in again) == Counter((r.doc_id, r.text, r.shard, r.slot) for r in rows)
