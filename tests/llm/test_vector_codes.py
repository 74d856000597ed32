"""Codes, codebooks and errors against Lloyd's rounds that always compare every part with every entry."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from peilnet.llm import vector_codes


def plainly(rows, n_parts, n_entries, rounds):
    """(id, code, error) of each row and the codebooks, computed with whole distance tables."""
    whole = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] for _, v, _ in rows]).reshape(len(rows), n_parts, -1)
    least = {}
    for (vec_id, _, _), parts in zip(rows, whole):
        least[vec_id] = min(least.get(vec_id, parts.tolist()), parts.tolist())
    books = np.array([least[i] for i in sorted(least)[:n_entries]]).transpose(1, 0, 2)
    for left in range(rounds, -1, -1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if left else ():
            if (own := whole[code[:, part] == entry, part]).size:
                books[part, entry] = own.sum(axis=0) // len(own)
    return [(r[0], bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(rows, code, apart.min(axis=2).sum(axis=1))], books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_codes_equal_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    # coarse values, so that many distances tie; a common vector, a repeated row, two vectors under one id
    rows = [(i, (rng.integers(-3, 4, 8) / 256).tolist(), int(i % 3) or None) for i in range(150)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)] + [rows[3], (5, [0.5] * 8, 2)]
    unusable = [(-1, None, 1), (-2, [None] + [0.0] * 7, 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")] * 8, None),
                (-5, [], 1), (-6, [1e9] * 8, 1), (2000, [1.0] * 4, 1)]
    frame = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>, label int").withColumn("error", F.lit("x"))
    codes, books = vector_codes.compress(frame.repartition(5), n_parts=4, n_entries=10, rounds=rounds)
    wanted, wanted_books = plainly(rows, 4, 10, rounds)
    assert books.tolist() == wanted_books.tolist()
    errors = Counter()
    for (_, _, label), (_, _, error) in zip(rows, wanted):
        errors[label] += error
    found = vector_codes.with_label_errors(codes).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in found) == sorted(
        (*row, errors[label]) for row, (_, _, label) in zip(wanted, rows))


def test_lengths_that_do_not_divide_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.25, 0.5, 1.0], 1), (2, [0.0, 0.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress(frame, n_parts=2)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    assert books[:, 0].tolist() == [[64, 128], [256, 0]]
    codes, books = vector_codes.compress(frame.limit(0))
    assert vector_codes.with_label_errors(codes).count() == 0 and books.size == 0
