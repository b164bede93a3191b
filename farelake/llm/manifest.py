"""A Merkle manifest of a corpus: one digest vouches for every document.

Each document is a leaf. The leaves of a source, in order of their ids, are
hashed in runs of three, level upon level, until one digest stands for the
source; the sources' digests are hashed in the same way to one root. Every run
is stored as a row that knows its own place in the run above. A recursive query
climbs from all leaves at once: at each level it notes the leaf's siblings,
which make up its proof, and hashes them with what the leaf's own digest has
become. A document that has changed since ends at another root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.tables import join_groups
from farelake.operators.ordering import global_row_number
from farelake.session import work_dir
from farelake.sources.store import staged

#: Nodes that are hashed together, also called a run.
FANOUT = 3
# A run's id is the number of its first leaf (or source) times 64, plus its level;
# the levels above the sources begin here.
_UPPER = 32

_CLIMB = """
WITH RECURSIVE climb (leaf, run, place, digest, siblings, level) AS (
  SELECT number, parent, place, received, CAST('' AS BINARY), 0 FROM {leaves}
  UNION ALL
  SELECT leaf, parent, up, unhex(sha2(CAST(lower(hex(concat(before, digest, after))) AS BINARY), 256)),
         concat(before, after), level + 1
  FROM (
    SELECT c.leaf, n.parent, n.place AS up, c.digest, c.level,
           substring(n.children, 1, 32 * c.place) AS before, substring(n.children, 32 * c.place + 33) AS after
    FROM climb c JOIN {runs} n ON n.run = c.run)
)
SELECT leaf, run IS NULL AS is_top, digest, siblings, level FROM climb
"""


def hashed(data: Column) -> Column:
    """SHA-256 of text or bytes, as 32 bytes."""
    return F.unhex(F.sha2(data.cast("binary"), 256))


def as_text(digest: str | Column) -> Column:
    """A digest in lower-case hexadecimal digits."""
    return F.lower(F.hex(digest))


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document's id, source, language, length and text.

    Each value is preceded by its length in bytes and a colon, so no two
    documents are written alike; a missing value is a hyphen.
    """
    values = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars", text)]
    return hashed(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


@dataclass
class Manifest:
    """The stored tree: its leaves, its runs, each source's digest, and the root (None without documents)."""

    leaves: DataFrame
    runs: DataFrame
    sources: DataFrame
    root: bytes | None


def build_manifest(docs: DataFrame, received: str = "text") -> Manifest:
    """Build and store the tree over all documents.

    ``docs`` needs doc_id, source, lang, n_chars and text. ``received`` names a
    column with the text as it is found now, if that isn't the recorded one;
    leaves keep its digest for ``climb``. Missing ids and sources come first in
    their order. Rows with equal ids are leaves of their own, in order of their
    digests.
    """
    spark = docs.sparkSession
    digests = staged(docs.select("source", "doc_id", leaf_digest().alias("digest"), leaf_digest(received).alias("received")),
                     "document-digests")
    numbered = global_row_number(digests, ["source", "doc_id", "digest", "received"], "number").withColumn(
        "source_key", F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")))
    sources = staged(numbered.groupBy("source_key").agg(F.min("number").alias("first"), F.count("*").alias("size")),
                     "source-sizes")
    n_sources, largest = sources.agg(F.count("*"), F.max("size")).first()
    placed = global_row_number(sources, ["first"], "source_no").withColumn("source_no", F.col("source_no") - 1)
    leaves = staged(
        join_groups(numbered, placed, "source_key", "size")
        .select("doc_id", "number", "digest", "received", "source_no", "first", "size",
                (F.col("number") - F.col("first")).alias("at"))
        .select("*", *_link(n_sources, 0)),
        "manifest-leaves")

    path = work_dir(spark, "manifest-runs")
    below, level = leaves, 0
    while FANOUT**level < (largest or 0):
        level += 1
        below = _store_runs(below, path, n_sources, level)
    tops = leaves.where("size = 1").select("source_no", "digest")
    if level:
        tops = tops.unionByName(spark.read.parquet(path).where("size = 1").select("source_no", "digest"))
    tops = staged(tops, "source-digests")
    below, level = tops.select(F.lit(0).cast("long").alias("source_no"), F.lit(0).cast("long").alias("first"),
                               F.lit(n_sources).alias("size"), F.col("source_no").alias("at"), "digest"), 0
    while FANOUT**level < n_sources:
        level += 1
        below = _store_runs(below, path, 1, _UPPER + level)
    root = below.select("digest").first()
    runs = spark.read.parquet(path) if largest and (largest > 1 or n_sources > 1) else spark.createDataFrame(
        [], "run long, children binary, parent long, place int")
    return Manifest(leaves, runs.select("run", "children", "parent", "place"), tops, bytes(root[0]) if root else None)


def _link(n_sources: int, level: int) -> list[Column]:
    """The run above a node and the node's place in it; none above the root.

    A node that stands for its whole source goes on as one of the sources.
    """
    own, inner = F.col("at"), F.col("size") > 1
    width = FANOUT ** (level % _UPPER + 1)
    above = (F.col("first") + F.expr(f"at div {FANOUT}") * width) * 64 + level + 1
    run = F.when(inner, above)
    place = F.when(inner, own % FANOUT)
    if n_sources > 1:
        run = run.otherwise(F.expr(f"source_no div {FANOUT}") * FANOUT * 64 + _UPPER + 1)
        place = place.otherwise(F.col("source_no") % FANOUT)
    return [run.cast("long").alias("parent"), place.cast("int").alias("place")]


def _store_runs(below: DataFrame, path: str, n_sources: int, level: int) -> DataFrame:
    """Hash each run of nodes of the level below, store the runs and return them."""
    width = FANOUT ** (level % _UPPER)
    runs = (
        below.where("size > 1")
        .groupBy("source_no", "first", F.expr(f"at div {FANOUT}").alias("at"),
                 F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("node"), "digest"))).alias("nodes"))
        .withColumn("children", F.concat(*[
            F.coalesce(F.get("nodes", F.lit(i))["digest"], F.lit(b"")) for i in range(FANOUT)]))
        .select(((F.col("first") + F.col("at") * width) * 64 + level).alias("run"), "children",
                hashed(as_text("children")).alias("digest"), "source_no", "first", "at", "size")
        .select("*", *_link(n_sources, level))
    )
    part = f"{path}/level={level}"
    runs.write.parquet(part)
    return below.sparkSession.read.schema(runs.schema).parquet(part)


@contextmanager
def _no_row_limit(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return any number of rows; by default Spark stops them at a million."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def climb(manifest: Manifest) -> DataFrame:
    """Each leaf's proof and where its received digest leads: leaf (number), proof_sha256 and folded_root (bytes).

    The proof is the leaf's siblings in hexadecimal digits, level by level from
    the leaf to the root and from left to right.
    """
    spark = manifest.leaves.sparkSession
    steps = spark.sql(_CLIMB, leaves=manifest.leaves, runs=manifest.runs)
    proofs = steps.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("level", "siblings"))).alias("steps"),
        F.max(F.when(F.col("is_top"), F.col("digest"))).alias("folded_root"))
    with _no_row_limit(spark):
        return staged(proofs.select("leaf", F.sha2(F.concat_ws("", F.transform(
            "steps", lambda s: as_text(s["siblings"]))).cast("binary"), 256).alias("proof_sha256"), "folded_root"), "proofs")


def audit(docs: DataFrame, received: str = "text") -> DataFrame:
    """Prove every document against a manifest of the recorded ones.

    ``docs`` as for ``build_manifest``. Returns one row per row of ``docs``:
    doc_id, leaf, subroot (its source's digest), root, proof_sha256,
    folded_root and verified (whether the received text leads to the root),
    digests in hexadecimal digits. An empty table gives an empty result.
    """
    manifest = build_manifest(docs, received)
    sizes = manifest.leaves.groupBy("source_no").agg(F.count("*").alias("n"))
    tops = manifest.sources.withColumnRenamed("digest", "subroot").join(sizes, "source_no")
    root = F.lit(manifest.root).cast("binary")
    return (
        join_groups(manifest.leaves.select("doc_id", "number", "digest", "source_no"), tops, "source_no", "n")
        .join(climb(manifest), F.col("number") == F.col("leaf"))
        .select("doc_id", as_text("digest").alias("leaf"), as_text("subroot").alias("subroot"), as_text(root).alias("root"),
                "proof_sha256", as_text("folded_root").alias("folded_root"), (F.col("folded_root") == root).alias("verified"))
    )
