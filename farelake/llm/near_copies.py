"""Links and classes of near-copies from candidate buckets.

Candidate searches differ in how they put texts into buckets; what follows is
the same: oversized buckets are split further, the texts of a bucket are
compared exactly by their word shingles, and linked texts form classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.arrow_map import add_columns
from farelake.llm.components import components
from farelake.llm.tables import id_of, row_key, staged
from farelake.llm.words import shingles, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A bucket is split further while it holds more texts than this.
SMALL_BUCKET = 200
#: Texts compared with each other in one task at a time.
BLOCK = 1000

_NODE = "struct<_id: bigint, _th: bigint>"


def distinct_texts(docs: DataFrame, tokens) -> tuple[DataFrame, DataFrame]:
    """Stage each document's sketch; return the documents and one row per distinct text.

    ``tokens`` computes columns from text bytes (see ``add_columns``): an array
    ``tokens``, empty for texts without words. Documents: _id, _th, text_key.
    Texts: node (key of the first document with that text), copies, tokens.
    """
    keyed = docs.select(*row_key(), F.xxhash64(F.lit(11), F.coalesce("text", F.lit(""))).alias("_t2"), "text")
    added = T.StructType([T.StructField("tokens", T.ArrayType(T.LongType()))])
    sketches = staged(add_columns(keyed, "text", tokens, added, drop=("text",)), "sketches")
    texts = sketches.groupBy("_th", "_t2").agg(
        F.min("_id").alias("_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
    texts = staged(texts.select(F.struct("_id", "_th").alias("node"), "_t2", "copies", "tokens"), "texts")
    return sketches.drop("tokens"), texts


def bucket_texts(texts: DataFrame, runs: int, depth: int, small: int = SMALL_BUCKET) -> DataFrame:
    """Buckets of at least two texts: node, copies, run, key, members.

    ``tokens`` holds ``depth`` tokens for each run. In every run the texts are
    parted by the first token; a bucket with more than ``small`` texts is
    parted again by the next one. Whatever is still large after the last
    token stays together.
    """
    rows = texts.where(F.size("tokens") > 0).select(
        "node", "copies", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice(
            "tokens", r * depth + 1, F.lit(depth)))).alias("run", "path"))
    rows = rows.withColumn("key", F.xxhash64("run", F.get("path", F.lit(0))))
    mark = F.xxhash64("node")
    done = None
    for level in range(1, depth + 1):
        sizes = rows.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(mark).alias("mark"))
        rows = staged(rows.join(sizes.where("members > 1"), "key"), "buckets")
        part = rows if level == depth else rows.where(F.col("members") <= small)
        done = part if done is None else done.unionByName(part)
        rows = rows.where(F.col("members") > small).drop("members", "mark").withColumn(
            "key", F.xxhash64("key", F.get("path", F.lit(min(level, depth - 1)))))
    done = done.select("node", "copies", "run", "key", "members", "mark")
    # runs that gather the same texts again add nothing
    once = done.groupBy("members", "mark").agg(F.min("key").alias("key"))
    return done.join(once.select("key"), "key", "left_semi").drop("mark")


def _grams(data: np.ndarray, offsets: np.ndarray, size: int) -> pa.Array:
    """Each text's distinct shingles as sorted 32-bit hashes."""
    hashes, first = shingles(split_words(data, offsets), size)
    document = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    both = np.unique((document << np.uint64(32)) | (hashes >> np.uint64(32)))
    cuts = np.searchsorted(both >> np.uint64(32), np.arange(len(first)))
    short = both.astype(np.uint32)
    return pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Numbers of common shingles between all texts of two lists."""
    a, b = np.concatenate(left), np.concatenate(right)
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    rows_a = np.repeat(np.arange(len(left)), [len(x) for x in left])
    rows_b = np.repeat(np.arange(len(right)), [len(x) for x in right])
    in_a, in_b = at[: len(a)], at[len(a):]
    common = np.bincount(in_a, minlength=len(values)) * np.bincount(in_b, minlength=len(values)) > 0
    number = np.cumsum(common) - 1
    out = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(common.sum()), 4096):
        parts = []
        for rows, seen, n in ((rows_a, in_a, len(left)), (rows_b, in_b, len(right))):
            here = common[seen] & (number[seen] >= begin) & (number[seen] < begin + 4096)
            part = np.zeros((n, 4096), np.float32)
            part[rows[here], number[seen[here]] - begin] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links within one bucket, or between two blocks of a large one.

    A pair that already met in an earlier run's bucket is not counted again.
    Each linked text is returned once, with the copies it is linked to and
    the least text it hangs together with.
    """
    node = table["node"].combine_chunks()
    ids = np.stack([node.field(k).to_numpy(zero_copy_only=False) for k in ("_id", "_th")], 1)
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    ids, table = ids[order], table.take(pa.array(order))
    left_block, right_block, run = (table[c][0].as_py() for c in ("left", "right", "run"))
    block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    grams = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["grams"]]
    met = np.array(table["keys"].to_pylist(), dtype=object)[:, :run] if run else np.zeros((len(ids), 0))
    left, right = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(left) and len(right):
        shared = _shared([grams[i] for i in left], [grams[i] for i in right])
        size = np.array([len(g) for g in grams])
        near = shared >= similarity * (size[left][:, None] + size[right][None, :] - shared) - 1e-6
        if left_block == right_block:
            near &= left[:, None] < right[None, :]
        a, b = np.nonzero(near)
        a, b = left[a], right[b]
        fresh = np.ones(len(a), bool)
        for r in range(met.shape[1]):
            fresh &= (met[a, r] != met[b, r]) | np.equal(met[a, r], None)
        a, b = a[fresh], b[fresh]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while True:  # spread the least text of what hangs together
            low = root.copy()
            np.minimum.at(low, a, root[b])
            np.minimum.at(low, b, root[a])
            low = low[low]
            if (low == root).all():
                break
            root = low
    linked = np.flatnonzero(links)
    as_node = lambda x: pa.StructArray.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1])], ["_id", "_th"])
    return pa.table({"a": as_node(ids[linked]), "b": as_node(ids[root[linked]]), "links": pa.array(links[linked])})


def link_texts(docs: DataFrame, texts: DataFrame, buckets: DataFrame, runs: int, similarity: float = SIMILARITY,
               shingle_words: int = SHINGLE_WORDS, block: int = BLOCK) -> DataFrame:
    """Links between different texts: rows of a (node), b (a lesser node it hangs together with) and links."""
    buckets = staged(buckets, "candidate-buckets")
    keys = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.get(F.map_values(F.map_filter(
        "met", lambda k, v: k == r)), F.lit(0)))
    nodes = buckets.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("run", "key"))).alias("met"))
    nodes = nodes.select("node", keys.alias("keys"))
    wanted = docs.select(F.struct(*row_key()).alias("node"), "text").join(nodes, "node").dropDuplicates(["node"])
    grams = staged(add_columns(
        wanted, "text", lambda data, offsets: {"grams": _grams(data, offsets, shingle_words)},
        T.StructType([T.StructField("grams", T.BinaryType())]), drop=("text",)), "shingles")

    # a large bucket is compared block by block, each pair of blocks in a group of its own
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64(F.lit(5), "node"), F.col("blocks")).cast("int")
    dealt = (
        buckets.withColumn("blocks", blocks).withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "copies", "run", "key", "block",
                F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    return dealt.join(grams, "node").groupBy("key", "left", "right").applyInArrow(
        lambda table: _compare(table, similarity), f"a {_NODE}, b {_NODE}, links long")


def classes(docs: DataFrame, tokens, runs: int, depth: int, similarity: float = SIMILARITY,
            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: _id, _th, the first document of its class, and its links.

    Classes are the connected groups of equal and similar texts. links counts
    the other documents that are equal or similar to this one.
    """
    documents, texts = distinct_texts(docs, tokens)
    links = staged(link_texts(docs, texts, bucket_texts(texts, runs, depth), runs, similarity, shingle_words), "links")
    heads = components(links.select("a", "b")).select(F.col("a").alias("node"), F.col("b").alias("head"))
    totals = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    by_text = (
        texts.join(heads, "node", "left").join(totals, "node", "left")
        .select(F.col("node._th").alias("_th"), "_t2", F.coalesce("head", "node").alias("head"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.size("tokens").alias("n"))
    )
    # texts without words are no copies of each other
    alone = F.col("n") == 0
    return documents.join(by_text, ["_th", "_t2"]).select(
        "_id", "_th", F.when(alone, F.struct("_id", "_th")).otherwise(F.col("head")).alias("head"),
        F.when(alone, F.lit(0)).otherwise(F.col("links")).alias("links"))


def class_report(found: DataFrame) -> DataFrame:
    """Columns doc_id, class_id (the class's first document) and links."""
    return found.select(id_of().alias("doc_id"), id_of("head._id").alias("class_id"), "links")


def keep_first(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One document of each class: the one with the least id; columns unchanged."""
    firsts = found.where("head._id = _id and head._th = _th").select("_id", "_th")
    keyed = docs.select(*[F.col(c) for c in docs.columns], *row_key())
    return keyed.join(firsts.distinct(), ["_id", "_th"], "left_semi").dropDuplicates(["_id", "_th"]).select(*docs.columns)
