"""Shared table helpers: the document key, staged tables, and input checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.store import staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: The characters that part words: space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_NO_ID = -(2**63)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two longs, ``_id`` and ``_th``, that tell documents apart and are never null.

    A missing id counts as the least long. Rows equal in id and text share the
    key, so they are one document stored more than once and fare alike.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("_id"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_th"),
    ]


def id_of(key: str = "_id") -> Column:
    """The document id that a key column stands for; null where it was missing."""
    return F.when(F.col(key) != _NO_ID, F.col(key))


def broadcast_if_small(df: DataFrame, rows: int, limit: int = 200_000) -> DataFrame:
    """Hint a broadcast only when the counted rows stay under the limit."""
    return F.broadcast(df) if rows <= limit else df


def share_of_rows(share: float, seed: int, *key: str) -> Column:
    """Whether a row belongs to a share of all rows, however small, by a hash of its key; rows with equal keys fare alike."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1) < F.lit(min(int(share * 2**63), 2**63 - 1))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, few: int = 50_000) -> DataFrame:
    """Give every row the columns of its group; ``size`` holds how many rows each group has.

    ``key`` must not be null and is unique in ``groups``. Up to ``few`` groups
    are broadcast. Of more groups only those that hold over one in ``few`` of
    all rows are, which can't be more than ``few`` either; the other rows meet
    their groups in a shuffle that no single group can overfill.
    """
    count, total = groups.agg(F.count("*"), F.sum(size)).first()
    if count <= few:
        return rows.join(F.broadcast(groups), key)
    large = F.col(size) > F.lit(total / few)
    heavy = F.broadcast(groups.where(large))
    rest = rows.join(heavy.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(heavy, key).unionByName(rest)
