"""Small invented documents for the corpus tests: made-up words, no real text."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, extra: bool = False):
    """A documents table; ``extra`` adds columns whose names clash with those the operators use."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        from pyspark.sql import functions as F

        for name in ("score", "size", "shard", "slot", "hash", "tokens", "key", "words", "pos", "fingerprint", "links", "target"):
            df = df.withColumn(name, F.lit("kept out"))
    return df


ODD = [None, "", " ", "\n\n\n", "one", "é ü 漢字 \U0001f600", "a b c d e", "a b c d e", "x " * 30_000, "tab\tand\r\nline\n"]
