"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfsight.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, id int, vector int"


def _expected(rows, parts, entries, rounds):
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    usable = [r for r in usable if len(r[1]) == len(usable[0][1])]
    x = np.array([[math.floor(256 * float(np.float32(v))) for v in r[1]] for r in usable]).reshape(len(usable), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        return distance.argmin(2), distance.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for k in range(books.shape[1]):
                members = x[codes[:, p] == k, p]
                if len(members):
                    books[p, k] = members.sum(0) // len(members)
    codes, error = assign()
    per_label = {}
    for r, e in zip(usable, error):
        per_label[r[2]] = per_label.get(r[2], 0) + int(e)
    return books, [(r[0], "".join(f"{c:02x}" for c in code), int(e), per_label[r[2]]) for r, code, e in zip(usable, codes, error)]


def _vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (9, 8))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.05, 8)).astype(np.float32).tolist(), None if i % 5 == 0 else i % 3) for i in range(700)]
    one = [0.5] * 8
    rows += [(700, one, 1), (700, one, 1), (701, one, 1), (None, one, 2), (702, [1000.0] * 8, 2), (703, [0.0] * 8, 2), (704, [-1e-6] * 8, 2)]
    rows += [(705, None, 1), (706, [], 1), (707, [None] + one[1:], 1), (708, [math.nan] + one[1:], 1), (709, [math.inf] + one[1:], 1), (710, one[:4], 1)]
    return [(*r, "clash", "clash", 1, 2) for r in rows]


@pytest.mark.parametrize("parts,entries", [(2, 16), (8, 5), (4, 256)])
def test_equal_to_comparing_all_entries(spark, parts, entries):
    rows = _vectors()
    codes, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries)
    want_books, want = _expected(rows, parts, entries, 2)
    assert (books == want_books).all()
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, codes.collect()), key=order) == sorted(want, key=order)


def test_no_usable_vector(spark):
    codes, books = vector_codes.vector_codes(spark.createDataFrame([(1, None, 1, "", "", 1, 1)], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_parts_must_divide_the_length(spark):
    with pytest.raises(ValueError):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 7, 1, "", "", 1, 1)], SCHEMA))


def test_cells_leave_few_entries_to_compare():
    rng = np.random.default_rng(1)
    grid = vector_codes.GridCells(rng.integers(-200, 200, (64, 4)))
    grid.nearest(rng.integers(-200, 200, (5000, 4)))
    assert grid.candidates.shape[1] < 64
