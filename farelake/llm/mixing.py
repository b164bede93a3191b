"""A token mixture with set source weights, packed in blocks of equal length.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. A source gets as many slots in the output as its target
holds blocks, at least one, and all its blocks each time if the target is the
most it may give; every slot draws its output shard at random, so the source
counts of a shard are multinomial while the totals stay on target. Slots are
mapped to blocks through a pseudorandom permutation of the source's block
numbers, a fresh one for each repetition, and joined with the blocks by
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.tables import WORD, broadcast_if_small, id_of, row_key, shuffle_partitions, staged

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
ROUNDS = 24
_RANGE_ROWS = 20_000
_SLOTS_AT_ONCE = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give, from rows of ``source`` and ``size``.

    Sources in code point order, a missing one last, take the weights in turn
    and share the total size. A target stops at ``most`` times its source's
    size, and the excess goes to the others by weight until none is above:
    that is the largest level L at which all targets min(most * size, L * weight)
    add up to the total, found from running sums over the sources in the order
    in which they reach their limit. Columns: source, source_no, source_size, target.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    filled = Window.orderBy(limit / F.col("weight"), "source_no")
    earlier, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        per_source.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_no", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))
    )


def permuted(index: Column, size: Column, *seeds) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. size - 1.

    A swap-or-not shuffle: each round pairs x with k - x and swaps the pair or
    not by a hash that both members share, which is one-to-one for any size.
    """
    def turn(x: Column, i: Column) -> Column:
        other = F.pmod(F.xxhash64(*seeds, i) - x, size)
        swap = F.xxhash64(*seeds, i, F.greatest(x, other)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), turn)


class Mixture:
    """The plan of one mixture: who lies where, and which blocks are drawn.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Missing and empty texts hold no words and give none. Rows equal in
    id and text are laid out as separate copies. Reruns with the same seed
    agree. An empty table gives empty results.
    """

    def __init__(self, docs: DataFrame, seed: int = 29, block_words: int = BLOCK_WORDS,
                 weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, shards: int = 8):
        self.seed, self.block, self.shards = seed, block_words, shards
        # words are counted once; what follows works on a few numbers per document
        sized = staged(
            docs.select(*row_key(), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
            "mixture-sizes")
        targets = staged(source_targets(sized, weights, most), "mixture-targets")
        n_sources, n_docs = targets.count(), sized.count()
        self.targets, self.n_sources = targets, n_sources
        self.most = most
        self.documents = staged(self._laid_out(sized, max(1, -(-n_docs // _RANGE_ROWS))), "mixture-layout")

    def _laid_out(self, sized: DataFrame, ranges: int) -> DataFrame:
        """Each document's first word number in its source, in hashed order.

        A source is split over ranges of the hash, whose sizes are summed
        first, so that no task sorts a whole source.
        """
        spread = F.pmod(F.xxhash64(F.lit(self.seed), "_id", "_th"), F.lit(2**40))
        # the hint stands at this join only: what derives from the targets grows with the data
        targets = broadcast_if_small(self.targets, self.n_sources)
        rows = (
            sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select("_id", "_th", "source_no", "size", "source_size", "target", spread.alias("hash"),
                    (spread * ranges / 2**40).cast("int").alias("range"))
        )
        before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            rows.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
            .select("source_no", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("range_start"))
        )
        order = Window.partitionBy("source_no", "range").orderBy("hash", "_id", "_th").rowsBetween(
            Window.unboundedPreceding, 0)
        return (
            rows.join(starts, ["source_no", "range"])
            .withColumn("start", F.sum("size").over(order) - F.col("size") + F.col("range_start"))
            .drop("hash", "range", "range_start")
        )

    def slots(self) -> DataFrame:
        """One row per output slot: shard, source_no, slot, repeat and the block it holds."""
        blocks = F.ceil(F.col("source_size") / self.block)
        most = blocks * self.most
        # the last block may be short: only whole repetitions give a source at its limit all it has
        wanted = F.when(F.col("target") >= F.col("source_size") * self.most, most).otherwise(
            F.greatest(F.lit(1), F.least(most, F.round(F.col("target") / self.block))))
        per_source = self.targets.where("source_size > 0").select(
            "source_no", blocks.alias("blocks"), wanted.cast("long").alias("slots"))
        # a large source's slots are listed in runs, so that no row grows with the source
        runs = per_source.select(
            "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_SLOTS_AT_ONCE).cast("long"))).alias("first")
        ).repartition(shuffle_partitions(self.targets.sparkSession), "source_no", "first")
        last = F.least(F.col("first") + _SLOTS_AT_ONCE, F.col("slots")) - 1
        numbered = runs.select("source_no", "blocks", F.explode(F.sequence("first", last)).alias("slot"))
        repeat = F.floor(F.col("slot") / F.col("blocks"))
        return numbered.select(
            F.pmod(F.xxhash64(F.lit(self.seed + 1), "source_no", "slot"), F.lit(self.shards)).cast("int").alias("shard"),
            "source_no", "slot", repeat.alias("repeat"),
            permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(self.seed + 2), F.col("source_no"),
                     repeat).alias("block"))

    def pieces(self) -> DataFrame:
        """Documents cut at block borders: each piece's block, first word and number of words."""
        length = F.lit(self.block)
        cut = self.documents.where("size > 0").select(
            "*", F.explode(F.sequence(F.floor(F.col("start") / length),
                                      F.floor((F.col("start") + F.col("size") - 1) / length))).alias("block"))
        begin = F.greatest(F.col("start"), F.col("block") * length)
        end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
        return cut.withColumns({"first_word": begin - F.col("start"), "words": end - begin})

    def drawn(self) -> DataFrame:
        """The mixture itself: every slot's pieces of documents."""
        return self.pieces().join(self.slots().hint("merge"), ["source_no", "block"]).withColumn("doc_id", id_of())

    def taken(self) -> DataFrame:
        """One row per document with the words that the mixture takes from it, repeats counted.

        ``taken_by_shard`` splits them over the output shards that the slots drew.
        """
        shards = range(self.shards)
        times = self.slots().groupBy("source_no", "block").agg(
            *[F.count_if(F.col("shard") == s).alias(f"times_{s}") for s in shards])
        # both sides grow with the corpus, so neither is ever broadcast
        used = self.pieces().join(times.hint("merge"), ["source_no", "block"])
        nothing = F.lit(0).cast("long")
        none = self.documents.withColumns({"words": nothing} | {f"times_{s}": nothing for s in shards})
        # copies of one row differ in their start; rows without words may share it and are numbered apart
        columns = ["_id", "_th", "source_no", "start", "size", "source_size", "target"]
        empty = none.where("size = 0")
        filled = (
            used.select(*columns, "words", *[f"times_{s}" for s in shards]).unionByName(none.where("size > 0"))
            .groupBy(*columns).agg(*[F.sum(F.col("words") * F.col(f"times_{s}")).alias(f"taken_{s}") for s in shards])
        )
        by_shard = F.array(*[F.col(f"taken_{s}") for s in shards])
        return (
            filled.unionByName(empty.select(*columns, *[nothing.alias(f"taken_{s}") for s in shards]))
            .select(id_of().alias("doc_id"), "size", "source_size", "target",
                    F.aggregate(by_shard, nothing, lambda total, n: total + n).alias("taken"), by_shard.alias("taken_by_shard"))
        )


def mix_documents(docs: DataFrame, columns: list[str], **options) -> DataFrame:
    """The mixture as documents: one row for each document and repetition, cut to the words taken.

    ``columns`` names the columns to return, ``text`` and ``n_chars`` among
    them; the two describe the words taken. A document that a repetition takes
    whole keeps its text unchanged; otherwise its taken words are joined by
    single spaces.
    """
    mix = Mixture(docs, **options)
    rows = docs.select(*row_key(), F.struct(*columns).alias("row"))
    rows = rows.dropDuplicates(["_id", "_th"])
    runs = (
        mix.drawn().groupBy("_id", "_th", "start", "size", "repeat")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("runs"), F.sum("words").alias("taken"))
    )
    words = F.regexp_extract_all("row.text", F.lit(f"({WORD})"), F.lit(1))
    chosen = F.flatten(F.transform("runs", lambda r: F.slice("all_words", (r["first_word"] + 1).cast("int"), r["words"].cast("int"))))
    whole = F.col("taken") == F.col("size")
    cut = (
        rows.join(runs, ["_id", "_th"])
        .withColumn("all_words", F.when(~whole, words))
        .withColumn("text", F.when(whole, F.col("row.text")).otherwise(F.array_join(chosen, " ")))
    )
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[made.get(c, F.col(f"row.{c}")).alias(c) for c in columns])
