"""Exact deduplication: white space, ties, and an index that grows from batch to batch."""

from __future__ import annotations

import hashlib

from farelake.llm.exact_dedup import DigestIndex, deduplicate, deduplicate_alone
from farelake.llm.tables import join_groups
from farelake.session import work_dir


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_texts_equal_but_for_white_space(spark):
    rows = [(5, "a b"), (3, "a\n\t b"), (9, "a  b "), (1, "A b"), (4, None), (2, ""), (7, " "), (8, "a b")]
    result = {r.doc_id: r for r in deduplicate_alone(_docs(spark, rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in result.items()} == {
        5: (3, 2, False), 3: (3, 2, True), 9: (9, 1, True), 1: (1, 1, True),
        4: (2, 2, False), 2: (2, 2, True), 7: (7, 1, True), 8: (8, 1, True)}
    assert result[3].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_later_batches_meet_the_index(spark):
    path = work_dir(spark, "test-index")
    first = _docs(spark, [(10, "x"), (11, "y")])
    for _ in range(2):  # adding a batch again changes nothing
        assert deduplicate(first, DigestIndex.open(spark, path)).where("kept").count() == 2
        assert DigestIndex.open(spark, path).rows().count() == 2
    later = deduplicate(_docs(spark, [(1, "x"), (2, "z"), (3, "z")]), DigestIndex.open(spark, path))
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {(1, 10, False), (2, 2, True), (3, 2, False)}
    assert sorted(r.keep_id for r in DigestIndex.open(spark, path).rows().collect()) == [2, 10, 11]


def test_the_index_is_never_shuffled(spark):
    index = DigestIndex.open(spark, work_dir(spark, "test-index"))
    index.add(spark.range(3).selectExpr("unhex(sha2(cast(cast(id as string) as binary), 256)) digest", "id keep_id"))
    new = spark.range(5).selectExpr("unhex(sha2(cast(cast(id as string) as binary), 256)) digest", "id keep_id")
    plan = new.join(index.rows().select("digest").hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan.split("== Physical Plan ==")[1]
    assert physical.count("Exchange") == 1 and "SortMergeJoin" in physical and "Bucketed: true" in physical


def test_large_groups_and_small_ones_are_joined_alike(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 400, 'large', concat('k', id div 2)) key")
    groups = rows.groupBy("key").count()
    joined = join_groups(rows, groups, "key", "count", few=10)
    assert joined.count() == 1000
    assert {r.key: r["count"] for r in joined.collect()} == {r.key: r["count"] for r in groups.collect()}
