"""Text probabilities under a hierarchical Pitman-Yor language model.

Every word sits in the restaurant of its context, the word before it; all
contexts share one parent restaurant over single words. Contexts are hashed
into a fixed number of restaurants, so frequent words have one nearly to
themselves and rare ones share. The number of tables that serve a word in a
restaurant is drawn by Gibbs sampling given the parent's probabilities and the
restaurant's other tables; each table is one customer of the parent. A text is
scored with predictive probabilities averaged over several draws.

Words are dealt into buckets by hash, with all their contexts, so a bucket can
seat its words alone; what restaurants share is one pair of sums per context.
Very frequent words are split over the buckets by context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.shipping import ship_library
from farelake.llm.tables import share_of_rows, staged
from farelake.llm.words import mixed, slices, split_words

CONTEXTS = 1 << 16
#: Bytes of text whose words one bucket holds, on average.
BUCKET_BYTES = 3_000_000
#: Documents that are looked at to find words too frequent for one bucket.
SAMPLE_DOCUMENTS = 2_000
SWEEPS, DRAWS = 2, 3

_END, _START = np.uint64(0xE4D), np.uint64(0x57A27)
_ROWS = 30_000
_EXACT = 64

_BUCKET_ROW = "bucket int, number long, slice binary, words binary, word_pairs binary, contexts binary, trained binary, tokens binary, documents binary"


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and document number of each token; every document closes with an end token."""
    words = split_words(data, offsets, lower=True)
    word = np.insert(words.hashes, words.first[1:], _END)
    n = np.diff(words.first) + 1
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[np.cumsum(n) - n] = _START
    return word, (mixed(before) % np.uint64(CONTEXTS)).astype(np.uint16), np.repeat(np.arange(len(n)), n)


def _frequent(docs: DataFrame, buckets: int) -> np.ndarray:
    """Words that would fill much of a bucket, judged by a bounded sample; only the dealing depends on them."""
    sizes = docs.select(F.octet_length("text").alias("n")).where("n > 0").count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(sizes, 1))
    sample = docs.where(share_of_rows(share, 42, "text")).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                word, n = np.unique(_tokens(data, offsets)[0], return_counts=True)
                keep = n * (8 * buckets) >= n.sum()
                yield pa.RecordBatch.from_pydict({"word": word[keep].view(np.int64), "n": n[keep], "total": np.full(keep.sum(), n.sum())})

    found = sample.mapInArrow(count, "word long, n long, total long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "word").limit(20_000).toArrow()
    return np.sort(rows["word"].to_numpy().view(np.uint64))


def _deal(buckets: int, frequent: np.ndarray):
    """Turn documents (id, held_out, text) into rows for the buckets, and one row listing the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                held = np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), bool)
                ids = batch.column("doc_id")
                for row, end, data, offsets in slices(batch.column("text")):
                    word, context, document = _tokens(data, offsets)
                    split = np.isin(word, frequent)
                    place = np.where(split, mixed(word + context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), word)
                    bucket = (place % np.uint64(buckets)).astype(np.int32)
                    order = np.lexsort((context, word, bucket))
                    bucket, word, context = bucket[order], word[order], context[order]
                    mark = (document * 2 + ~held[row:end][document])[order].astype(np.uint16)
                    new_word = np.append(True, (word[1:] != word[:-1]) | (bucket[1:] != bucket[:-1]))
                    starts = np.flatnonzero(new_word)
                    used, first = np.unique(bucket, return_index=True)
                    edges, cuts = np.append(first, len(bucket)), np.searchsorted(starts, np.append(first, len(bucket)))
                    lengths = np.diff(np.append(starts, len(word))).astype(np.uint32)
                    name = np.int64(number).tobytes()
                    rows = {k: [] for k in ("slice", "words", "word_pairs", "contexts", "documents")}
                    for a, b, c, d in zip(edges, edges[1:], cuts, cuts[1:]):
                        rows["slice"].append(name)
                        rows["words"].append(word[starts[c:d]].tobytes())
                        rows["word_pairs"].append(lengths[c:d].tobytes())
                        rows["contexts"].append(context[a:b].tobytes())
                        rows["documents"].append(mark[a:b].tobytes())
                    # the list of documents travels under a negative bucket number
                    kept = ids.slice(row, end - row)
                    present = np.asarray(kept.is_valid())
                    rows["slice"].append(name)
                    rows["words"].append(kept.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
                    rows["word_pairs"].append(np.bincount(document, minlength=end - row).astype(np.uint32).tobytes())
                    rows["contexts"].append(present.astype(np.uint8).tobytes())
                    rows["documents"].append(held[row:end].astype(np.uint8).tobytes())
                    none = pa.nulls(len(used) + 1, pa.binary())
                    yield pa.RecordBatch.from_pydict({
                        "bucket": np.append(used, -1 - (number >> 32) % buckets).astype(np.int32),
                        "number": np.full(len(used) + 1, number), "slice": rows["slice"], "words": rows["words"],
                        "word_pairs": rows["word_pairs"], "contexts": rows["contexts"], "trained": none, "tokens": none,
                        "documents": rows["documents"]})
                    number += 1
    return run


def _join_bucket(table: pa.Table) -> pa.Table:
    """One row per bucket: its words, their contexts with counts, and the tokens' documents.

    words: hashes; word_pairs: contexts of each word; contexts, trained,
    tokens: for each word and context, its restaurant and the number of
    training tokens and of all tokens; slice, documents: where each token is from.
    """
    if table["bucket"][0].as_py() < 0:
        return table
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    words, lengths = read("words", np.uint64), read("word_pairs", np.uint32)
    word = np.concatenate([np.repeat(w, n) for w, n in zip(words, lengths)])
    context = np.concatenate(read("contexts", np.uint16))
    marks = read("documents", np.uint16)
    source = np.repeat(np.arange(len(marks), dtype=np.uint32), [len(m) for m in marks])
    mark = np.concatenate(marks)
    order = np.lexsort((context, word))
    word, context, mark, source = word[order], context[order], mark[order], source[order]
    new_word = np.append(True, word[1:] != word[:-1])
    pair = np.flatnonzero(new_word | np.append(True, context[1:] != context[:-1]))
    tokens = np.diff(np.append(pair, len(word))).astype(np.uint32)
    trained = np.add.reduceat((mark & 1).astype(np.uint32), pair)
    of_word = np.searchsorted(pair, np.append(np.flatnonzero(new_word), len(word)))
    names = np.concatenate(read("slice", np.int64))
    return pa.table({
        "bucket": table["bucket"][:1], "number": table["number"][:1], "slice": [names.tobytes()], "words": [word[new_word].tobytes()],
        "word_pairs": [np.diff(of_word).astype(np.uint32).tobytes()], "contexts": [context[pair].tobytes()],
        "trained": [trained.astype(np.uint32).tobytes()], "tokens": [tokens.tobytes()],
        "documents": [((source << np.uint32(16)) | mark if len(marks) < 65536 else
                       (source.astype(np.uint64) << np.uint64(16)) | mark).tobytes()]}).cast(table.schema)


@dataclass
class Shared:
    """What all buckets need to know: sums per context, the parent's totals, and split words' counts."""

    frequent: np.ndarray
    customers: np.ndarray = field(default_factory=lambda: np.zeros(CONTEXTS))
    tables: np.ndarray = field(default_factory=lambda: np.zeros(CONTEXTS))
    frequent_counts: np.ndarray | None = None
    frequent_tables: np.ndarray | None = None
    discount: float = 0.75
    root_discount: float = 0.5
    vocabulary: float = 0.0
    tokens: float = 0.0
    strength: float = 1.0

    def parent(self, tables_of_word: np.ndarray) -> np.ndarray:
        """Parent probability of words by their tables; an unknown word gets the chance of any new one."""
        total = self.strength + self.tables.sum()
        known = (tables_of_word - self.root_discount) / total
        return np.where(tables_of_word > 0, known, (self.strength + self.root_discount * self.vocabulary) / total)


def _stirling(discount: float) -> np.ndarray:
    """Row c, column t: weight of c customers at t tables; each row is scaled to a largest value of one."""
    out = np.zeros((_EXACT + 1, _EXACT + 2))
    out[1, 1] = 1
    for c in range(1, _EXACT):
        t = np.arange(1, c + 2)
        out[c + 1, t] = out[c, t - 1] + (c - t * discount) * out[c, t]
        out[c + 1] /= out[c + 1].max()
    return np.maximum(out, 0)


def draw_tables(count: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables serve each word, given its customers and the weight of a new table.

    Up to 64 customers the number comes from its exact distribution; further
    customers sit down in groups of a tenth of those present.
    """
    tables = np.minimum(count, 1).astype(np.float64)
    weights = _stirling(discount)
    first = np.minimum(count, _EXACT)
    order = np.argsort(first, kind="stable")
    edges = np.searchsorted(first[order], np.arange(2, _EXACT + 2))
    for c, (a, b) in enumerate(zip(edges, edges[1:]), 2):
        for part in np.array_split(order[a:b], (b - a) // 20_000 + 1) if b > a else []:
            powers = np.log(np.maximum(rate[part], 1e-300))[:, None] * np.arange(1, c + 1)
            chance = np.exp(powers - powers.max(1, keepdims=True) + np.log(np.maximum(weights[c, 1: c + 1], 1e-300)))
            reach = np.cumsum(chance, 1)
            tables[part] = 1 + (reach < rng.random(len(part))[:, None] * reach[:, -1:]).sum(1)
    more = np.flatnonzero(count > _EXACT)
    seated = np.full(len(more), float(_EXACT))
    while len(more):
        group = np.minimum(np.ceil(seated / 10), count[more] - seated)
        new = rate[more] / (seated - discount * tables[more] + rate[more])
        tables[more] += rng.binomial(group.astype(np.int64), np.clip(new, 0, 1))
        seated += group
        going = seated < count[more]
        more, seated = more[going], seated[going]
    return tables


class _Bucket:
    """The seating of one bucket's words."""

    def __init__(self, row: dict, shared: Shared, seed: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.shared, self.rng = shared, np.random.default_rng((seed, row["bucket"]))
        self.words, self.pairs = read("words", np.uint64), read("word_pairs", np.uint32)
        self.context, self.count = read("contexts", np.uint16), read("trained", np.uint32)
        self.start = np.cumsum(self.pairs, dtype=np.int64) - self.pairs.astype(np.int64)
        at = np.searchsorted(shared.frequent, self.words)
        self.at = np.minimum(at, max(len(shared.frequent) - 1, 0))
        self.split = shared.frequent[self.at] == self.words if len(shared.frequent) else np.zeros(len(self.words), bool)

    def per_word(self, values: np.ndarray, totals: np.ndarray | None) -> np.ndarray:
        """Sums over each word's contexts; split words take theirs from the totals of all buckets."""
        own = np.add.reduceat(values.astype(np.float64), self.start)
        return own if totals is None or not len(totals) else np.where(self.split, totals[self.at], own)

    def sweep(self, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw all tables anew given the parent; returns them and the weight of a new table."""
        s = self.shared
        parent = np.repeat(s.parent(self.per_word(tables, s.frequent_tables)), self.pairs)
        rate = (s.strength + s.discount * s.tables[self.context]) * parent
        return draw_tables(self.count, rate, s.discount, self.rng), rate


def _seated(row: dict, shared: Shared, earlier: tuple[Shared, ...], seed: int) -> tuple[_Bucket, np.ndarray]:
    """A bucket and its tables after the earlier sweeps, each given by the sums it started from.

    The sweeps are drawn again from the same random numbers, so no seating is stored.
    """
    bucket = _Bucket(row, shared, seed)
    tables = np.minimum(bucket.count, 1).astype(np.float64)
    for sums in earlier:
        bucket.shared = sums
        tables, _ = bucket.sweep(tables)
    bucket.shared = shared
    return bucket, tables


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches, one at a time; binary values stay where they are."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_buffer() if pa.types.is_binary(column.type) else column[i].as_py()
                   for name, column in zip(batch.schema.names, batch.columns)}


def _sums(shared: Shared, earlier: tuple[Shared, ...], seed: int):
    """Each task's sums over its buckets: kind, key, customers and tables."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, tables, totals = np.zeros(CONTEXTS), np.zeros(CONTEXTS), np.zeros(6)
        split = np.zeros((2, len(shared.frequent)))
        for row in _rows(batches):
            bucket, now = _seated(row, shared, earlier, seed)
            customers += np.bincount(bucket.context, bucket.count, CONTEXTS)
            tables += np.bincount(bucket.context, now, CONTEXTS)
            words, served = bucket.per_word(bucket.count, None), bucket.per_word(now, None)
            np.add.at(split, (slice(None), bucket.at[bucket.split]), np.stack([words, served])[:, bucket.split])
            own = ~bucket.split
            totals += [(words[own] > 0).sum(), bucket.count.sum(), (bucket.count == 1).sum(), (bucket.count == 2).sum(),
                       (served[own] == 1).sum(), (served[own] == 2).sum()]
        for kind, pair in ((0, (customers, tables)), (1, split), (2, (totals, totals))):
            keys = np.flatnonzero(pair[0])
            yield pa.RecordBatch.from_pydict({
                "kind": np.full(len(keys), kind, np.int32), "key": keys, "customers": pair[0][keys], "tables": pair[1][keys]})
    return run


def _gathered(buckets: DataFrame, shared: Shared, earlier: tuple[Shared, ...], seed: int) -> Shared:
    """The shared sums of all buckets after the earlier sweeps."""
    columns = ["bucket", "words", "word_pairs", "contexts", "trained"]
    rows = (
        buckets.select(columns).mapInArrow(_sums(shared, earlier, seed), "kind int, key long, customers double, tables double")
        .groupBy("kind", "key").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toArrow()
    )
    kind, key, a, b = (rows[c].to_numpy() for c in ("kind", "key", "customers", "tables"))
    sizes = {0: CONTEXTS, 1: len(shared.frequent), 2: 6}
    dense = {k: np.zeros((2, n)) for k, n in sizes.items()}
    for k in sizes:
        dense[k][:, key[kind == k]] = a[kind == k], b[kind == k]
    words, tokens, once, twice, root_once, root_twice = dense[2][0]
    return Shared(
        shared.frequent, *dense[0], *dense[1], discount=min(max(once / max(once + 2 * twice, 1), 0.05), 0.95),
        root_discount=min(max(root_once / max(root_once + 2 * root_twice, 1), 0.05), 0.95),
        vocabulary=words + (dense[1][0] > 0).sum(), tokens=tokens, strength=shared.strength)


def _scores(shared: Shared, earlier: tuple[Shared, ...], draws: int, seed: int):
    """Each task's part of the documents' scores, summed over its buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for row in _rows(batches):
            bucket, tables = _seated(row, shared, earlier, seed)
            chance = np.zeros(len(bucket.count))
            for _ in range(draws):
                tables, rate = bucket.sweep(tables)
                chance += np.maximum(bucket.count - shared.discount * tables, 0) + rate
            chance /= draws * (shared.strength + shared.customers[bucket.context])
            seen = bucket.per_word(bucket.count, shared.frequent_counts)
            base = np.log10((seen + 0.5) / (shared.tokens + 0.5 * (shared.vocabulary + 1)))
            tokens = np.frombuffer(row["tokens"], np.uint32)
            values = [np.repeat(np.log10(chance), tokens), np.repeat(np.repeat(base, bucket.pairs), tokens),
                      np.repeat(np.repeat(seen > 0, bucket.pairs), tokens)]
            names = np.frombuffer(row["slice"], np.int64)
            place = np.frombuffer(row["documents"], np.uint32 if len(names) < 65536 else np.uint64)
            source, document = (place >> 16).astype(np.int64), ((place & 0xFFFF) >> 1).astype(np.int64)
            key = source * 32768 + document
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(key[order]) > 0))
            found = key[order][first]
            sums = np.stack([np.add.reduceat(v[order].astype(np.float64), first) for v in values])
            cuts = np.searchsorted(found // 32768, np.arange(len(names) + 1))
            for name, a, b in zip(names.tolist(), cuts, cuts[1:]):
                at = found[a:b] % 32768
                old = parts.get(name, np.zeros((3, 0)))
                if b > a and old.shape[1] <= at[-1]:
                    held += 3 * (at[-1] + 1 - old.shape[1])
                    old = np.concatenate([old, np.zeros((3, at[-1] + 1 - old.shape[1]))], 1)
                old[:, at] += sums[:, a:b]
                parts[name] = old
            if held > 4_000_000:
                yield from _listed(parts)
                parts, held = {}, 0
        yield from _listed(parts)
    return run


def _listed(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents: which of them have words here, and their sums."""
    for name, sums in parts.items():
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_pydict({
            "slice": [name], "document": [at.astype(np.uint16).tobytes()], "sums": [sums[:, at].astype(np.float32).tobytes()]})


def _add_up(listed: pa.Table, parts: pa.Table) -> pa.Table:
    """The documents of one slice with the sums of all their words."""
    row = {name: listed[name][0].as_buffer() for name in ("words", "word_pairs", "contexts", "documents")}
    ids, present = np.frombuffer(row["words"], np.int64), np.frombuffer(row["contexts"], np.uint8)
    total = np.zeros((3, len(ids)))
    for document, sums in zip(parts["document"], parts["sums"]):
        at = np.frombuffer(document.as_buffer(), np.uint16)
        total[:, at] += np.frombuffer(sums.as_buffer(), np.float32).reshape(3, -1)
    return pa.table({
        "doc_id": pa.array(ids, mask=present == 0), "held_out": np.frombuffer(row["documents"], np.uint8).astype(bool),
        "n_tokens": np.frombuffer(row["word_pairs"], np.uint32).astype(np.int64),
        "n_known": np.rint(total[2]).astype(np.int64), "base_score": total[1], "score": total[0]})


def score_texts(docs: DataFrame, sweeps: int = SWEEPS, draws: int = DRAWS, seed: int = 13,
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Score every document under a model learned from those that aren't held out.

    ``docs`` needs ``doc_id`` (a long), ``text`` and the boolean ``held_out``;
    a missing flag counts as false. Returns one row per row: doc_id, held_out,
    n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts) and
    score (log10 probability under this model). Perplexity is
    10 ** (-score / n_tokens). Missing and empty texts hold the end token only.
    Without training documents every token is a new one.
    """
    ship_library(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // bucket_bytes))
    frequent = _frequent(docs, n)
    dealt = docs.mapInArrow(_deal(n, frequent), _BUCKET_ROW).groupBy("bucket").applyInArrow(_join_bucket, _BUCKET_ROW)
    everything = staged(dealt, "word-buckets")
    buckets = everything.where("bucket >= 0")

    shared, earlier = _gathered(buckets, Shared(frequent), (), seed), ()
    for _ in range(sweeps):
        earlier = (*earlier, shared)
        shared = _gathered(buckets, shared, earlier, seed)
    # a task adds up several buckets before anything is shuffled
    parts = buckets.coalesce(max(1, n // 8)).mapInArrow(
        _scores(shared, earlier, draws, seed), "slice long, document binary, sums binary")
    listed = everything.where("bucket < 0").select(
        "words", "word_pairs", "contexts", "documents", F.col("number").alias("slice"))
    scored = listed.groupBy("slice").cogroup(parts.groupBy("slice")).applyInArrow(
        _add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(int(shared.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
