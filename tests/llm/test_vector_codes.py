"""Vector codes against a full search of every entry, on small made-up vectors with many ties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.vector_codes import Codebooks, compress_vectors


@settings(max_examples=60, deadline=None)
@given(st.data())
def test_search_equals_a_full_search(data):
    parts, size, width = (data.draw(st.integers(1, n)) for n in (3, 9, 4))
    cells = st.integers(-3, 3)
    entries = np.array(data.draw(st.lists(cells, min_size=parts * size * width, max_size=parts * size * width)))
    rows = data.draw(st.integers(0, 6))
    vectors = np.array(data.draw(st.lists(cells, min_size=rows * parts * width, max_size=rows * parts * width)), np.int64)
    entries, vectors = entries.reshape(parts, size, width), vectors.reshape(rows, parts, width)
    distance = ((vectors[:, :, None] - entries[None]) ** 2).sum(3)
    code, best = Codebooks(entries).nearest(vectors)
    assert (code == distance.argmin(2)).all() and (best == distance.min(2)).all()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.normal(size=6)]) for i in rng.permutation(200)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [-math.inf] * 6), (904, [math.inf] * 6)]
    result, books = compress_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                                     parts=3, entries=5, rounds=3)
    rows.sort()
    cut = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int).reshape(200, 3, 2)
    entries = cut[:5].transpose(1, 0, 2).copy()
    for turn in range(4):
        distance = ((cut[:, :, None] - entries[None]) ** 2).sum(3)
        code = distance.argmin(2)
        if turn < 3:
            for part in range(3):
                for entry in set(code[:, part]):
                    members = cut[code[:, part] == entry, part]
                    entries[part, entry] = members.sum(0) // len(members)
    assert (books.entries == entries).all()
    assert {r.vec_id: (r.code, r.error) for r in result.collect()} == {
        r[0]: ("".join(f"{c:02x}" for c in code[i]), int(distance.min(2)[i].sum())) for i, r in enumerate(rows)}


def test_parameters_out_of_range_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1e9, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="within 65536"):
        compress_vectors(vectors, parts=1)
    with pytest.raises(ValueError):
        compress_vectors(vectors, parts=1, entries=300)
