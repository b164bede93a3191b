"""Token counts that follow edits without encoding whole texts again.

A text is cut where a blank follows a non-blank character. Pre-tokenisation
never joins characters across such a place, so the pieces' token counts add
up. A segment tree over the pieces holds characters and tokens; an edit
re-encodes the pieces that it touches, with the characters next to it as
context, and updates the sums above them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelake.llm.shipping import ship_library

#: How byte-level BPE vocabularies of this kind part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE = 512
_CUT = re.compile(r"(?<=\S)(?=\s)")


@functools.lru_cache(2)
def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's contents."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("stored", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE) -> list[str]:
    """The text in pieces of at least ``size`` characters that end where pre-tokens do."""
    out, begin = [], 0
    while begin < len(text):
        cut = _CUT.search(text, begin + size) if begin + size < len(text) else None
        end = cut.start() if cut else len(text)
        out.append(text[begin:end])
        begin = end
    return out


class TokenTree:
    """The pieces of one text under a binary tree of character and token sums."""

    def __init__(self, parts: list[str], tokens: list[int], count):
        self.count, self.encoded = count, 0
        self._build(parts, tokens)

    def _build(self, parts: list[str], tokens: list[int]) -> None:
        self.parts = parts or [""]
        self.width = 1 << (len(self.parts) - 1).bit_length()
        pad = [0] * (self.width - len(self.parts))
        self.characters = [0] * self.width + [len(p) for p in self.parts] + pad
        self.tokens = [0] * self.width + (tokens or [0]) + pad
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def _piece_at(self, position: int) -> tuple[int, int]:
        """The piece that holds a character, and the position of the piece."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if position >= begin + self.characters[node]:
                begin += self.characters[node]
                node += 1
        return node - self.width, begin

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start``; both are kept within the text."""
        size = self.characters[1]
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        # the neighbours of the edit decide how it is parted, so their pieces are encoded again
        first, begin = self._piece_at(max(min(start - 1, size - 1), 0))
        last, _ = self._piece_at(max(min(end, size - 1), 0))
        old = "".join(self.parts[first: last + 1])
        text = old[: start - begin] + new + old[end - begin:]
        parts = pieces(text)
        counts = [self.count(p) for p in parts]
        self.encoded += len(text)
        if len(parts) > 4 * (last - first + 1):  # a long insertion: lay out the tree anew, keeping the other counts
            leaves = self.tokens[self.width: self.width + len(self.parts)]
            self._build(self.parts[:first] + parts + self.parts[last + 1:], leaves[:first] + counts + leaves[last + 1:])
            return
        for at in range(first, last + 1):
            self._set(at, "", 0)
        self._set(first, text, sum(counts))

    def _set(self, at: int, text: str, tokens: int) -> None:
        self.parts[at] = text
        node = at + self.width
        self.characters[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self._sum(node)


def _per_text(df: DataFrame, vocabulary_folder: str | None, columns: list[str], work, added: list[T.StructField],
              drop: tuple[str, ...]) -> DataFrame:
    """Add columns that ``work`` makes from the given columns of each row and a token counter."""
    ship_library(df.sparkSession)
    with open(os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())
    kept = [f for f in df.schema.fields if f.name not in drop and f.name not in {a.name for a in added}]
    schema = T.StructType(kept + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode_ordinary
        count = lambda text: len(encode(text))
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                made = [work(count, *values) for values in zip(*[part.column(c).to_pylist() for c in columns])]
                new = [pa.array(list(c), kind) for c, kind in zip(zip(*made), [_arrow(a.dataType) for a in added])]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + new, schema.names)

    return df.mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    return pa.list_(pa.int32()) if isinstance(kind, T.ArrayType) else pa.int64()


def count_tokens(docs: DataFrame, vocabulary_folder: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add n_tokens and the tree's leaves: piece_characters and piece_tokens.

    ``docs`` needs ``text``. Missing and empty texts have no tokens and no
    pieces. The vocabulary is read from ``vocabulary_folder``, by default the
    folder that TOKENIZER_DIR names. Former columns with an added name are replaced.
    """
    def work(count, text):
        parts = pieces(text or "")
        tokens = [count(p) for p in parts]
        return sum(tokens), [len(p) for p in parts], tokens

    leaf = T.ArrayType(T.IntegerType())
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("piece_characters", leaf), T.StructField("piece_tokens", leaf)]
    return _per_text(docs, vocabulary_folder, ["text"], work, added, drop)


def recount_after_edits(counted: DataFrame, vocabulary_folder: str | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the token count after edits, and the number of characters encoded for it.

    ``counted`` comes from ``count_tokens`` and holds ``edits``: an array of
    (start, length, text), applied in order, each to the result of the one
    before; positions are characters. Missing edits change nothing. Adds
    edited_tokens and encoded_characters.
    """
    def work(count, text, characters, tokens, edits):
        parts, at = [], 0
        for n in characters:
            parts.append(text[at: at + n])
            at += n
        tree = TokenTree(parts, list(tokens), count)
        for edit in edits or []:
            if edit:
                tree.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
        return tree.total, tree.encoded

    added = [T.StructField("edited_tokens", T.LongType()), T.StructField("encoded_characters", T.LongType())]
    return _per_text(counted, vocabulary_folder, ["text", "piece_characters", "piece_tokens", "edits"], work, added, drop)
