"""Benchmark passages in documents, found by SimHash and verified exactly.

Documents are compared with a benchmark item in windows of the item's own
number of words. A window is only similar to an item if they share word
shingles, and moving it to the beginning of a run of shared shingles loses
none of them, so windows are laid there. Others are laid where a shared shingle
has the same place in window and item. A document shorter than the item is one
window as a whole. Each window is then compared with the items that it was laid
for, by 64-bit SimHash fingerprints over their words: cut into one block more
than the radius, two fingerprints within the radius must agree in some block, so
an equality join on item and blocks misses none. Candidates are verified by the
weighted similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.tables import broadcast_if_small, id_of, row_key, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of windows just similar enough lie within 20 bits in more than 99.9 % of cases (simulated, up to 200 words).
RADIUS = 20
_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: str) -> Column:
    """Lower-case words between ASCII white space; no empty ones."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE), "")


def simhash(words: str) -> Column:
    """64-bit SimHash of an array of words, repeated words counting each time.

    Sixteen sums each count four bits in lanes of 16 bits; a bit is set when
    more than half of the words have it. Arrays may hold up to 65,535 words.
    """
    def count(shift: int) -> Column:
        one_of_each = F.lit(0x0001000100010001)
        return F.aggregate(words, F.lit(0).cast("long"), lambda total, word: total + F.shiftrightunsigned(
            F.xxhash64(word), shift).bitwiseAND(one_of_each))

    def majority(total: Column, shift: Column, lane: int) -> Column:
        ones = F.shiftrightunsigned(total, 16 * lane).bitwiseAND(F.lit(0xFFFF))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), shift + 16 * lane)
        return F.when(ones > F.size(words) / 2, bit).otherwise(F.lit(0).cast("long"))

    counts = F.array(*[count(shift) for shift in range(16)])
    parts = F.transform(counts, lambda total, shift: _or([majority(total, shift, lane) for lane in range(4)]))
    return F.aggregate(parts, F.lit(0).cast("long"), lambda bits, part: bits.bitwiseOR(part))


def _or(parts: list[Column]) -> Column:
    out = parts[0]
    for part in parts[1:]:
        out = out.bitwiseOR(part)
    return out


def weighted_shingles(words: str, size: int) -> Column:
    """Hashes of the word shingles, the second and later copies of one told apart.

    Intersection and union of two such sets then weigh each shingle by how
    often it occurs. Fewer words than a shingle needs make one shingle.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    plain = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(size))))
    return F.flatten(F.transform(F.array(plain), lambda all_: F.transform(all_, lambda x, i: F.xxhash64(
        x, F.size(F.filter(F.slice(all_, 1, i + 1), lambda y: y == x))))))


def _fingerprint_blocks(df: DataFrame, radius: int) -> DataFrame:
    """One row for each block of the fingerprint: its number and its bits."""
    blocks = radius + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = F.array(*[
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])])
    return df.select("*", F.posexplode(parts).alias("block", "bits"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                            radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document window that repeats a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Returns doc_id, item_id, first_word (position of the window in
    the document's words), n_words, distance of the fingerprints and
    similarity, one row per document, item and window of at least the
    given similarity. Case and the kind of white space don't count. Items
    shorter than a shingle match as a whole. Missing and empty texts match
    nothing; items without words are skipped. Rows of ``docs`` equal in id and
    text give one set of results, and so do repeated benchmark rows.
    """
    # texts of one item that are all longer than the document share its only window
    return (
        _passages(docs, benchmark, similarity, radius, shingle_words)
        .withColumn("n_words", F.size(F.split("window", " ")))
        .groupBy("_id", "_th", "item_id", "first_word", "n_words")
        .agg(F.min("distance").alias("distance"), F.max("similarity").alias("similarity"))
        .select(id_of().alias("doc_id"), "item_id", "first_word", "n_words", "distance", "similarity")
    )


def _passages(docs, benchmark, similarity, radius, shingle_words) -> DataFrame:
    items = staged(
        benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0).distinct()
        .withColumns({"item": F.xxhash64("item_id", "words"), "n_words": F.size("words"), "fingerprint": simhash("words"),
                      "shingles": weighted_shingles("words", shingle_words)}),
        "benchmark-items")
    sizes = [r[0] for r in items.select(F.least("n_words", F.lit(shingle_words)).alias("n")).distinct().collect()]
    keyed = docs.select(*row_key(), "text")
    found = None
    for n in sizes or [shingle_words]:  # one pass, unless some items are shorter than a shingle
        part = _candidate_windows(keyed, items, n, shingle_words)
        found = part if found is None else found.unionByName(part)
    # words are cut out only here, so that no join carries whole texts for every position
    places = staged(found.groupBy("_id", "_th").agg(F.collect_set(F.struct("n_words", "first_word", "item")).alias("places")), "benchmark-places")
    n_places = places.agg(F.sum(F.size("places"))).first()[0] or 0
    windows = staged(
        keyed.join(broadcast_if_small(places, n_places), ["_id", "_th"])
        .select("_id", "_th", "places", words_of("text").alias("words"))
        .select("_id", "_th", F.explode(F.transform("places", lambda at: F.struct(
            at["n_words"].alias("n_words"), at["first_word"].alias("first_word"), at["item"].alias("item"),
            F.array_join(F.slice("words", at["first_word"] + 1, at["n_words"]), " ").alias("window")))).alias("at"))
        .select("_id", "_th", "at.*"),
        "benchmark-windows")

    # a passage that many documents hold is fingerprinted and compared once
    texts = windows.groupBy("window", "n_words").agg(F.collect_set("item").alias("items"))
    printed = texts.withColumn("words", F.split("window", " ")).withColumn("fingerprint", simhash("words"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
    shared, united = F.array_intersect("shingles", "item_shingles"), F.array_union("shingles", "item_shingles")
    item_blocks = _fingerprint_blocks(items.select("item", "fingerprint"), radius).select(
        "item", F.col("fingerprint").alias("item_print"), "block", "bits")
    near = (
        _fingerprint_blocks(printed.select("window", "n_words", F.explode("items").alias("item"), "fingerprint"), radius)
        .join(item_blocks, ["item", "block", "bits"])
        .withColumn("distance", distance).where(F.col("distance") <= radius)
        .select("window", "n_words", "item", "distance").distinct()
    )
    verified = (
        near.join(items.select("item", "item_id", F.col("shingles").alias("item_shingles")), "item")
        .withColumn("shingles", weighted_shingles_of_text("window", shingle_words))
        .withColumn("similarity", F.size(shared) / F.size(united))
        .where(F.col("similarity") >= similarity)
        .groupBy("window", "n_words", "item_id").agg(F.min("distance").alias("distance"), F.max("similarity").alias("similarity"))
    )
    return windows.drop("item").distinct().join(verified, ["window", "n_words"])


def weighted_shingles_of_text(text: str, size: int) -> Column:
    """``weighted_shingles`` of words joined by single spaces."""
    return F.transform(F.array(F.split(text, " ")), lambda w: weighted_shingles(w, size))[0]


def _candidate_windows(keyed: DataFrame, items: DataFrame, n: int, shingle_words: int) -> DataFrame:
    """Where to compare documents with which items: _id, _th, n_words, first_word and item of each window.

    Windows are laid for an item where both share a shingle of n words: one
    where a run of shared shingles begins, and one where the item would begin if
    the shared shingle kept its place.
    """
    def gram(at: Column) -> Column:
        return F.xxhash64(*[F.get("words", at + k) for k in range(n)])

    fitting = items.where(F.least("n_words", F.lit(shingle_words)) == n)
    item_grams = (
        fitting.select("item", "words", "n_words", F.posexplode("words").alias("offset", "word"))
        .where(F.col("offset") + n <= F.col("n_words"))
        .select(gram(F.col("offset")).alias("gram"), "n_words", "offset", "item")
    )
    shared = item_grams.groupBy("gram", "n_words").agg(F.collect_set(F.struct("item", "offset")).alias("at"))
    before = shared.select(F.col("gram").alias("gram_before"), "n_words", F.col("at.item").alias("items_before"))
    count = item_grams.count()
    last = F.col("size") - F.col("n_words")

    def window(item: Column, start: Column) -> Column:
        return F.struct(item.alias("item"), F.greatest(F.least(start, last), F.lit(0)).alias("first_word"))

    begun = F.filter("at", lambda a: ~F.array_contains(F.coalesce("items_before", F.array().cast("array<bigint>")), a["item"]))
    starts = F.concat(F.transform("at", lambda a: window(a["item"], F.col("pos") - a["offset"])),
                      F.transform(begun, lambda a: window(a["item"], F.col("pos"))))
    return (
        keyed.select("_id", "_th", words_of("text").alias("words"))
        .select("_id", "_th", "words", F.posexplode("words").alias("pos", "word"))
        .where(F.col("pos") + n <= F.size("words"))
        .select("_id", "_th", "pos", F.size("words").alias("size"), gram(F.col("pos")).alias("gram"),
                F.when(F.col("pos") > 0, gram(F.col("pos") - 1)).alias("gram_before"))
        .join(broadcast_if_small(shared, count), "gram")
        .join(broadcast_if_small(before, count), ["gram_before", "n_words"], "left")
        .select("_id", "_th", "n_words", F.explode(F.array_distinct(starts)).alias("window"))
        .select("_id", "_th", "n_words", "window.first_word", "window.item")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    found = _passages(docs, benchmark, options.get("similarity", SIMILARITY), options.get("radius", RADIUS),
                      options.get("shingle_words", SHINGLE_WORDS)).select("_id", "_th").distinct()
    keys = row_key()
    return docs.select("*", *keys).join(found, ["_id", "_th"], "left_anti").select(*docs.columns)
