"""Removal of passages that earlier documents already hold, by hashed line windows.

Every three consecutive lines are a window, and so are one or two lines that
hold fifty words by themselves. The first place of each window in the corpus
stays; the lines that later places cover are cut from their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import id_of, row_key

LONG_WORDS = 50


def _windows(lines: DataFrame, long_words: int) -> DataFrame:
    """One row per window: its two hashes and its place (document key, first line, lines)."""
    at, n = F.col("pos"), F.size("lines")

    def line(k: int):
        return F.get("lines", at + k)

    def words(k: int):
        return F.coalesce(F.length(line(k)) - F.length(F.replace(line(k), F.lit(" "), F.lit(""))) + 1, F.lit(0))

    def window(span: int, wanted):
        """Number of lines and hashes of the window, if it is wanted and not blank."""
        held = [line(k) for k in range(span)]
        filled = F.length(F.trim(F.concat_ws("", *held))) > 0
        return F.when(wanted & filled, F.struct(
            F.lit(span).alias("span"), F.xxhash64(F.lit(1), *held).alias("h1"), F.xxhash64(F.lit(2), *held).alias("h2")))

    whole = at == 0
    windows = F.array(
        window(3, at + 3 <= n),
        window(2, (at + 2 <= n) & (words(0) + words(1) >= long_words) | whole & (n == 2)),
        window(1, (words(0) >= long_words) | whole & (n == 1)))
    return (
        lines.select("_id", "_th", "lines", F.posexplode("lines").alias("pos", "line"))
        .select("_id", "_th", "pos", F.explode(F.array_compact(windows)).alias("window"))
        .select("_id", "_th", "pos", "window.*")
    )


def remove_repeated_lines(docs: DataFrame, long_words: int = LONG_WORDS) -> DataFrame:
    """Cut every later occurrence of a repeated line window out of the texts.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per row of
    ``docs``: doc_id, text without the repeated passages, n_lines of the
    original and removed_lines. Documents are taken in the order of their
    ids, a missing id first. A window that overlaps its own first place stays.
    A document of fewer than three lines is one window, so a later exact copy
    ends up with an empty text. A missing text stays missing and an empty one
    empty; windows of blank lines are never cut. Rows equal in id and text
    are one document and keep or lose the same lines.
    """
    keyed = docs.select(*row_key(), F.col("text").cast("string").alias("text"))
    lines = keyed.where(F.col("text").isNotNull()).select("_id", "_th", F.split("text", "\n").alias("lines"))
    windows = _windows(lines, long_words)
    place = F.struct("_id", "_th", "pos")
    # counted per task before the shuffle, however often a window occurs
    firsts = (
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last").select("h1", "h2", "first")
    )
    elsewhere = (F.col("_id") != F.col("first._id")) | (F.col("_th") != F.col("first._th"))
    later = elsewhere | (F.col("pos") >= F.col("first.pos") + F.col("span"))
    covered = (
        windows.join(firsts, ["h1", "h2"]).where(later)
        .groupBy("_id", "_th").agg(F.collect_set(F.struct("pos", "span")).alias("spans"))
        .select("_id", "_th", F.array_distinct(F.flatten(F.transform(
            "spans", lambda s: F.sequence(s["pos"], s["pos"] + s["span"] - 1)))).alias("cut"))
    )
    rows = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut"))
    return (
        keyed.join(covered, ["_id", "_th"], "left")
        .withColumn("lines", F.when(F.col("cut").isNotNull(), rows))
        .select(
            id_of().alias("doc_id"),
            F.when(F.col("cut").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
            F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("cut"), F.lit(0)).alias("removed_lines"))
    )
