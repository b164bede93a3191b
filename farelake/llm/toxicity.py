"""Toxic words and documents, found by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words and word
beginnings that occur in toxic documents far more often than elsewhere mark
the toxic words of the training sequences. A two-state chain learns them from
the words' hashed features and their neighbours' states. Forward-backward
marginals give each word's probability of being toxic; their sum and largest
value give the document's score through a logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.arrow_map import add_columns
from farelake.llm.tables import share_of_rows
from farelake.llm.words import NOT_LETTERS, Words, mixed, segment_min, shingles, slices, split_words

#: Labelled documents to learn from, and the bytes of the longest of them.
TRAINING_DOCUMENTS = 6_000
LONGEST_TRAINING_TEXT = 20_000

_FEATURES = 1 << 19
_CHAIN = 64
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?\n"]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32


def features(words: Words) -> np.ndarray:
    """Hashed features of each word: itself and its first four, five and six bytes."""
    packed = np.zeros(len(words.hashes), np.uint64)
    out = [words.hashes]
    for k in range(6):
        at = words.starts + k
        inside = at < words.ends
        packed |= np.where(inside, _LOWER[words.data[np.minimum(at, len(words.data) - 1)]], np.uint64(0)) << np.uint64(8 * k)
        if k >= 3:
            out.append(mixed(packed * np.uint64(8) + np.uint64(k)))
    return (np.stack(out, 1) % np.uint64(_FEATURES)).astype(np.int32) if len(packed) else np.zeros((0, 4), np.int32)


def chains(words: Words) -> np.ndarray:
    """Index of the first word of each chain: a sentence, or 64 words of a longer one."""
    n = len(words.hashes)
    begins = np.zeros(n, bool)
    if not n:
        return np.zeros(0, np.int64)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    begins[1:] |= _STOPS[words.data[words.ends[:-1]]]
    first = np.flatnonzero(begins)
    within = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return np.flatnonzero(begins | (within % _CHAIN == 0))


@dataclass
class Chain:
    """A two-state chain: weights of the features and of the state changes, all against staying clean."""

    weights: np.ndarray
    bias: float
    enter: float
    leave: float
    stay: float

    def marginals(self, feats: np.ndarray, first: np.ndarray, pairs: bool = False):
        """Each word's probability of being toxic; with ``pairs`` also the expected state changes.

        Forward and backward messages are kept as odds of toxic to clean. All
        chains advance together, longest first.
        """
        n = len(feats)
        push = np.exp(np.clip(sum(self.weights[column] for column in feats.T) + self.bias, -30, 30)) if n else np.zeros(0)
        enter, leave, stay = np.exp(self.enter), np.exp(self.leave), np.exp(self.stay)
        length = np.diff(np.append(first, n))
        order = np.argsort(-length, kind="stable")
        start, length = first[order], length[order]
        longest = int(length[0]) if len(length) else 0
        active = [int(np.searchsorted(-length, -t, "left")) for t in range(longest + 1)]  # chains longer than t
        forward, backward = np.empty(n), np.ones(n)
        for t in range(longest):
            at = start[: active[t]] + t
            before = forward[at - 1] if t else 0.0
            forward[at] = push[at] * ((enter + stay * before) / (1 + leave * before) if t else 1.0)
        for t in range(longest - 2, -1, -1):
            at = start[: active[t + 1]] + t
            after = push[at + 1] * backward[at + 1]
            backward[at] = (leave + stay * after) / (1 + enter * after)
        odds = forward * backward
        probability = odds / (1 + odds)
        if not pairs:
            return probability
        linked = np.ones(n, bool)
        linked[first] = False
        at = np.flatnonzero(linked)
        old, new = forward[at - 1], push[at] * backward[at]
        ways = np.stack([enter * new, leave * old, stay * old * new])
        return probability, (ways / (1 + ways.sum(0))).sum(1), at


@dataclass
class ToxicityModel:
    """The chain and the regression from its marginals to a document's score."""

    chain: Chain
    coefficients: np.ndarray

    def document_features(self, first: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Per document: a constant, expected toxic words (log), their share and the largest probability."""
        total = np.append(0, np.cumsum(probability))
        expected = total[first[1:]] - total[first[:-1]]
        largest = -segment_min(-probability, first, 0.0)
        size = np.diff(first)
        return np.stack([np.ones(len(size)), np.log1p(expected), 100 * expected / (size + 50), largest], 1)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict:
        """Scores, expected toxic words and toxic spans of some documents."""
        words = split_words(data, offsets, NOT_LETTERS, lower=True)
        probability = self.chain.marginals(features(words), chains(words))
        x = self.document_features(words.first, probability)
        spans = np.flatnonzero(probability >= 0.5)
        # offsets in characters: bytes that continue a character don't count
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        document = np.searchsorted(words.first, spans, "right") - 1
        base = characters[offsets[document]]
        found = pa.StructArray.from_arrays(
            [pa.array(characters[words.starts[spans]] - base, pa.int32()),
             pa.array(characters[words.ends[spans]] - base, pa.int32()),
             pa.array(probability[spans], pa.float64())], ["start", "end", "probability"])
        return {
            "score": 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -30, 30))) if np.isfinite(self.coefficients[0])
            else np.zeros(len(x)),
            "toxic_words": np.expm1(x[:, 1]),
            "toxic_spans": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(spans, words.first), pa.int32()), found),
        }


SCORE_COLUMNS = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("toxic_words", T.DoubleType()),
    T.StructField("toxic_spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("probability", T.DoubleType())]))),
])


def _marked_words(feats: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents carry a feature that clean documents lack.

    A feature counts when at least five toxic documents hold it and it is
    twenty times as frequent among them as among clean ones.
    """
    n = len(toxic)
    telling = np.zeros(_FEATURES, bool)
    for column in feats.T:
        seen = np.unique(column.astype(np.int64) * n + document)
        is_toxic = toxic[seen % n]
        bad = np.bincount(seen[is_toxic] // n, minlength=_FEATURES)
        good = np.bincount(seen[~is_toxic] // n, minlength=_FEATURES)
        lift = (bad / max(toxic.sum(), 1)) / ((good + 0.5) / max((~toxic).sum(), 1))
        telling |= (bad >= 5) & (lift >= 20)
    return telling[feats].any(1) & toxic[document]


def _first_of_copies(words: Words) -> np.ndarray:
    """Documents that share no least shingle hash with an earlier one: near copies would pass for evidence."""
    grams, first = shingles(words)
    keep = np.ones(len(first) - 1, bool)
    for turn in range(2):
        least = segment_min(mixed(grams + np.uint64(turn)), first, np.uint64(0))
        once = np.zeros(len(least), bool)
        once[np.unique(least, return_index=True)[1]] = True
        keep &= once
    return keep


def _fit_chain(feats: np.ndarray, first: np.ndarray, marked: np.ndarray, epochs: int = 12) -> Chain:
    """Maximum likelihood by Adagrad over batches of chains."""
    ends = np.append(first[1:], len(feats))
    toxic_chain = np.add.reduceat(marked, first) > 0 if len(first) else np.zeros(0, bool)
    rng = np.random.default_rng(5)
    clean = np.flatnonzero(~toxic_chain)
    used = np.sort(np.concatenate([np.flatnonzero(toxic_chain), rng.permutation(clean)[: 20 * toxic_chain.sum() + 2000]]))
    chain = Chain(np.zeros(_FEATURES), -4.0, 0.0, 0.0, 0.0)
    power, scalar_power = np.full(_FEATURES, 1e-4), np.full(4, 1e-4)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 2000)):
            length = ends[part] - first[part]
            starts = np.append(0, np.cumsum(length))[:-1]
            at = np.arange(length.sum()) + np.repeat(first[part] - starts, length)
            y, x = marked[at].astype(float), feats[at]
            p, changes, linked = chain.marginals(x, starts, pairs=True)
            error = (y - p) / len(part)
            gradient = np.bincount(x.ravel(), np.repeat(error, x.shape[1]), _FEATURES) - 1e-6 * chain.weights
            power += gradient**2
            chain.weights += 0.5 * gradient / np.sqrt(power)
            old, new = y[linked - 1], y[linked]
            seen = np.array([((1 - old) * new).sum(), (old * (1 - new)).sum(), (old * new).sum()])
            small = np.append(error.sum(), (seen - changes) / len(part))
            scalar_power += small**2
            step = 0.2 * small / np.sqrt(scalar_power)
            chain.bias += step[0]
            chain.enter, chain.leave, chain.stay = chain.enter + step[1], chain.leave + step[2], chain.stay + step[3]
    return chain


def _fit_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def fit(examples: DataFrame, documents: int = TRAINING_DOCUMENTS, longest: int = LONGEST_TRAINING_TEXT) -> ToxicityModel:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1).

    About ``documents`` distinct texts of up to ``longest`` bytes, chosen by a
    hash of the text, are brought to the driver, one row for each text and
    label. If there is a column ``text_hash`` with the texts' xxhash64, counting
    them doesn't read the texts. Rows without a label or a text are left out.
    Without both toxic and clean examples nothing can be told apart, so every
    document scores 0.
    """
    usable = examples.where("toxic is not null and text is not null").where(F.octet_length("text") <= longest)
    total = usable.select("text_hash" if "text_hash" in examples.columns else F.xxhash64("text")).distinct().count()
    chosen = usable.where(share_of_rows(documents / max(total, 1), 3, "text"))
    table = chosen.select("text", F.col("toxic").cast("boolean").alias("toxic")).distinct().toArrow()
    texts = table["text"].combine_chunks()
    toxic = np.asarray(table["toxic"].combine_chunks().to_numpy(zero_copy_only=False), bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(Chain(np.zeros(_FEATURES), -30.0, 0.0, 0.0, 0.0), np.array([-np.inf, 0, 0, 0]))
    # only what the fit needs is kept of each slice of texts
    feats, first, counts, once, n = [], [], [], [], 0
    for _, _, data, offsets in slices(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts):
        words = split_words(data, offsets, NOT_LETTERS, lower=True)
        feats.append(features(words))
        first.append(chains(words) + n)
        counts.append(np.diff(words.first))
        once.append(_first_of_copies(words))
        n += len(words.hashes)
    feats, first, counts = np.concatenate(feats), np.concatenate(first), np.concatenate(counts)
    document = np.repeat(np.arange(len(toxic), dtype=np.int32), counts)
    once = np.concatenate(once)[document]
    marked = np.zeros(len(feats), bool)
    marked[once] = _marked_words(feats[once], document[once], toxic)
    learned = once[first]
    chain = _fit_chain(*_only(feats, first, marked, learned))
    model = ToxicityModel(chain, np.zeros(4))
    x = model.document_features(np.append(0, np.cumsum(counts)), chain.marginals(feats, first))
    model.coefficients = _fit_regression(x, toxic.astype(float))
    chain.weights = chain.weights.astype(np.float32)
    return model


def _only(feats: np.ndarray, first: np.ndarray, marked: np.ndarray, keep: np.ndarray):
    """The words of the chains to keep, with the chains' new beginnings."""
    length = np.diff(np.append(first, len(feats)))
    words = np.repeat(keep, length)
    return feats[words], np.append(0, np.cumsum(length[keep]))[:-1], marked[words]


def score_documents(docs: DataFrame, model: ToxicityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add score (0 to 1), toxic_words (their expected number) and toxic_spans to every row.

    ``docs`` needs ``text``; only the text is looked at. Spans are character
    offsets of the words that are more likely toxic than not. Missing and
    empty texts hold no words and get the score of a text without findings.
    """
    return add_columns(docs, "text", model.score, SCORE_COLUMNS, drop)
