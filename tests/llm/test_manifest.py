"""The Merkle manifest against a tree built in plain Python over made-up documents."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from farelake.llm.manifest import audit
from tests.llm.texts import SCHEMA, sentence


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)]
    return _h(*values)


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _path(levels, at):
    for level in levels[:-1]:
        first = at // 3 * 3
        yield level[first:at], level[at + 1:first + 3]
        at //= 3


def _expected(rows, received):
    """doc_id -> leaf, subroot, root, proof, folded root, verified."""
    by_source = {}
    for row in sorted(rows):
        by_source.setdefault(row[3], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([_leaf(r, r[1]) for r in by_source[s]]) for s in names]
    top = _levels([t[-1][0] for t in trees])
    out = {}
    for i, (name, tree) in enumerate(zip(names, trees)):
        for j, row in enumerate(by_source[name]):
            digest, proof = _leaf(row, received[row[0]]), ""
            for left, right in [*_path(tree, j), *_path(top, i)]:
                proof += "".join(left + right)
                digest = _h(*left, digest, *right)
            out[row[0]] = (tree[0][j], tree[-1][0], top[-1][0], _h(proof), digest, digest == top[-1][0])
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 2}, {"a": 1, "b": 1}, {"a": 27, None: 1, "b": 28, "é": 4}, {f"s{i}": i % 4 + 1 for i in range(30)}])
def test_proofs_and_roots(spark, sizes):
    rng = random.Random(3)
    rows, received = [], {}
    for source, n in sizes.items():
        for _ in range(n):
            i = rng.randrange(10**6) * 100 + len(rows)
            text = rng.choice([None, "", "漢字\n" + sentence(rng, 5)])
            rows.append((i, text, rng.choice([None, "en"]), source, rng.choice([None, len(text or "")])))
            received[i] = text.replace("\n", "") if text and rng.random() < 0.5 else text
    docs = spark.createDataFrame(rows, SCHEMA).join(
        spark.createDataFrame(list(received.items()), "doc_id long, received string"), "doc_id")
    result = {r[0]: tuple(r[1:]) for r in audit(docs, "received").collect()}
    assert result == _expected(rows, received)


def test_any_changed_text_is_found(spark):
    docs = spark.range(50).selectExpr("id doc_id", "concat('text ', id) text", "'en' lang", "'s' source", "6L n_chars")
    changed = docs.withColumn("received", F.when(F.col("doc_id") == 17, "text 71").otherwise(F.col("text")))
    assert [r.doc_id for r in audit(changed, "received").where("not verified").collect()] == [17]
