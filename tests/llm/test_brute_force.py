"""Corpus operators against plain versions of their rules, on small random tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.decontamination import drop_contaminated, find_benchmark_passages
from farelake.llm.line_dedup import remove_repeated_lines
from farelake.llm.minhash import add_fingerprints
from farelake.llm.mixing import Mixture
from farelake.llm.pitman_yor import score_texts
from tests.llm.texts import documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _grams(words: list[str], size: int = 5) -> list[tuple]:
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _without_repeats(texts: list[str]) -> list[str]:
    """Plain removal: every window whose lines an earlier place holds is cut."""
    def windows(lines):
        for at in range(len(lines)):
            for span in (1, 2, 3):
                held = lines[at:at + span]
                long = sum(len(x.split(" ")) for x in held) >= 50
                if len(held) == span and "".join(held).strip(" ") and (span == 3 or long or len(lines) == span):
                    yield at, tuple(held)

    first, out = {}, []
    for number, text in enumerate(texts):
        lines, cut = text.split("\n"), set()
        for at, held in windows(lines):
            where = first.setdefault(held, (number, at))
            if where[0] != number or at >= where[1] + len(held):
                cut |= set(range(at, at + len(held)))
        out.append("\n".join(x for i, x in enumerate(lines) if i not in cut))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_line_windows(spark, seed):
    rng = random.Random(seed)
    pool = ["", " "] + [sentence(rng, n) for n in (1, 2, 3, 4, 24, 26, 49, 50, 70)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == _without_repeats(texts)


def test_contaminated_documents(spark):
    """Every window of an item's length is compared with it by weighted shingles."""
    rng = random.Random(3)
    items = [sentence(rng, n, 300).split() for n in (8, 15, 15, 40)]
    texts = []
    for _ in range(80):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(4)):
            part[rng.randrange(len(part))] = "new"
        texts.append(" ".join(sentence(rng, rng.randrange(30)).split() + part + sentence(rng, rng.randrange(30)).split()))

    def likeness(a, b):
        a, b = Counter(_grams(a)), Counter(_grams(b))
        return (a & b).total() / (a | b).total()

    expected = set()
    for number, text in enumerate(texts):
        words = text.split()
        for item, wanted in enumerate(items):
            starts = range(max(1, len(words) - len(wanted) + 1))
            if max(likeness(words[s:s + len(wanted)], wanted) for s in starts) >= 0.8:
                expected.add((number, item))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()} == expected
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {number for number, _ in expected} and 0 < len(kept) < len(texts)


def test_fingerprints_estimate_the_similarity_of_texts(spark):
    rng = random.Random(4)
    pairs = []
    for i in range(200):
        words = sentence(rng, 150).split()
        other = words[: 150 - i % 150] + sentence(rng, i % 150).split()
        pairs.append((" ".join(words), " ".join(other)))
    rows = add_fingerprints(spark.createDataFrame(pairs, "text string, other string"), "text", {"other": "other"}).collect()
    errors = []
    for r in rows:
        a, b = set(_grams(r.text.split())), set(_grams(r.other.split()))
        errors.append(r.near_other - len(a & b) / len(a | b))
        assert r.text != r.other or r.fingerprint == r.other_fingerprint
    # 125 minima: a standard error of at most 0.045
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045 and np.abs(errors).max() < 0.2


def test_word_counts_under_the_language_model(spark):
    rng = random.Random(5)
    texts = [None, "", "A a É é\x0bB b", *(sentence(rng, rng.randrange(60), 90).replace("w1", "W1") for _ in range(120))]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 4 == 1)
    # only A to Z are lower-cased
    tokens = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total, known = counts.total(), len(counts)
    rows = score_texts(docs, bucket_bytes=3_000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (known + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-5) and r.score < 0


def test_shards_of_the_mixture_are_drawn_by_block(spark):
    """Each source's blocks are spread over the shards at random, and the shards add up to what is taken."""
    rng = random.Random(6)
    docs = documents(spark, [sentence(rng, rng.randrange(400)) for _ in range(400)])
    mix = Mixture(docs, block_words=16)
    rows = mix.taken().collect()
    assert all(len(r.taken_by_shard) == 8 and sum(r.taken_by_shard) == r.taken for r in rows)
    drawn = Counter((r.source_no, r.shard) for r in mix.slots().collect())
    for source in {s for s, _ in drawn}:
        counts = np.array([drawn[source, k] for k in range(8)])
        mean = counts.mean()
        assert ((counts - mean) ** 2 / mean).sum() < 30  # chi-squared with 7 degrees of freedom: 1 in 10,000
    by_shard = Counter()
    for r in mix.drawn().collect():
        by_shard[r.doc_id, r.shard] += r.words
    assert {(r.doc_id, k): n for r in rows for k, n in enumerate(r.taken_by_shard) if n} == dict(by_shard)
