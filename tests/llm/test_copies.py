"""Near-copy searches and line removal against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from farelake.llm.chosen_path import similarity_join
from farelake.llm.components import components
from farelake.llm.decontamination import drop_contaminated, find_benchmark_passages
from farelake.llm.line_dedup import remove_repeated_lines
from farelake.llm.minhash import near_duplicates
from tests.llm.texts import documents, sentence


def _copies(seed: int) -> list[str]:
    """Documents with exact and near copies: some of a copy's words are replaced."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    for _ in range(80):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    return texts


def _expected(texts: list[str]) -> dict:
    def grams(t):
        w = t.split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    sets = [grams(t) for t in texts]
    near = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    head = list(range(len(texts)))
    for _ in texts:
        head = [min([head[i]] + [head[j] for j in range(len(texts)) if near[i][j]]) for i in range(len(texts))]
    return {i: (head[i], sum(near[i])) for i in range(len(texts))}


def test_both_joins_find_every_link(spark):
    texts = _copies(3)
    for join in (similarity_join, near_duplicates):
        found = {r.doc_id: (r.class_id, r.links) for r in join(documents(spark, texts)).collect()}
        assert found == _expected(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from farelake.llm import near_copies

    texts = _copies(4)
    monkeypatch.setattr(near_copies.link_texts, "__defaults__", (0.8, 5, 4))
    found = {r.doc_id: (r.class_id, r.links) for r in similarity_join(documents(spark, texts)).collect()}
    assert found == _expected(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(
        spark.createDataFrame([(100, 101), (102, 101), (7, 7)], "a long, b long"))
    assert {r.a: r.b for r in components(edges).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}


def test_repeated_windows_are_cut_once(spark):
    rng = random.Random(5)
    shared = [sentence(rng, 12) for _ in range(5)]
    long_line = sentence(rng, 60)
    texts = ["\n".join(["first", *shared, "end of one"]), "\n".join(["second", *shared, "end of two"]),
             "\n".join(["third", *shared[:2], "no window"]), f"a\n{long_line}\nb", f"c\n{long_line}\nd", "short", "short"]
    result = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert result == {0: (texts[0], 0), 1: ("second\nend of two", 5), 2: (texts[2], 0), 3: (texts[3], 0), 4: ("c\nd", 1),
                      5: ("short", 0), 6: ("", 1)}


def test_short_lines_after_a_repeated_long_line_are_cut(spark):
    rng = random.Random(7)
    shared = [sentence(rng, 60), "short one", "short two"]
    texts = ["\n".join(["a", *shared, "b"]), "\n".join(["c", *shared, "d"])]
    result = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert result == {0: (texts[0], 0), 1: ("c\nd", 3)}


def test_benchmark_passages_inside_documents(spark):
    rng = random.Random(6)
    items = [sentence(rng, n) for n in (14, 30, 60)]
    changed = items[2].split()
    changed[2] = "changed"
    texts = [f"{sentence(rng, 50)} {items[0].upper()} tail", f"{items[1]}", sentence(rng, 80),
             f"x\n{' '.join(changed)} y", " ".join(items[1].split()[:15])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 2)}
    assert found[0, 0].first_word == 50 and found[0, 0].similarity == 1.0
    assert round(found[3, 2].similarity, 3) == round(53 / 59, 3)


def test_benchmark_passages_with_moved_parts(spark):
    rng = random.Random(12)
    words = sentence(rng, 90).split()
    moved = " ".join(words[45:] + words[:45])
    texts = [f"{sentence(rng, 30)} {moved} {sentence(rng, 30)}", moved, sentence(rng, 200)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {(r.doc_id, r.first_word) for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert {(0, 30), (1, 0)} <= found and {d for d, _ in found} == {0, 1}


def test_documents_shorter_than_an_item_are_compared(spark):
    words = sentence(random.Random(8), 30).split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (1, " ".join([*words, "more"]))], "item_id long, text string")
    docs = documents(spark, [" ".join(words[:-1]), " ".join(words[:15])])
    found = [(r.doc_id, r.first_word, r.n_words, r.similarity) for r in find_benchmark_passages(docs, benchmark).collect()]
    assert found == [(0, 0, 29, 25 / 26)]
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]


def test_passages_just_similar_enough_are_found(spark):
    rng = random.Random(9)
    items = [sentence(rng, 103, 10**6) for _ in range(300)]
    texts = [" ".join(item.split()[:92] + sentence(rng, 11, 10**6).split()) for item in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(300)}


def test_windows_are_only_compared_with_items_they_share_words_with(spark):
    """With 2,000 items of one length, the join of fingerprints grows with shared shingles, not with items."""
    from farelake.llm import decontamination as D

    rng = random.Random(10)
    items = [sentence(rng, 30, 10**6) for _ in range(2000)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"{sentence(rng, 20)} {items[i]} {sentence(rng, 20)}" for i in range(0, 2000, 40)])
    keyed = docs.select(*D.row_key(), "text")
    table = benchmark.select("item_id", D.words_of("text").alias("words")).withColumns(
        {"item": D.F.xxhash64("item_id", "words"), "n_words": D.F.size("words")})
    windows = D._candidate_windows(keyed, table, 5, 5).distinct()
    assert windows.count() == 50
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()} == {(i, 40 * i) for i in range(50)}
