"""Vector codes against a plain version that evaluates every distance."""

import numpy as np

from qcgate.llm.vector_codes import CodeSettings, encode_vectors


def plain(vectors, settings):
    whole = np.floor(vectors * settings.scale).astype(np.int64).reshape(len(vectors), settings.parts, -1)
    books = whole[: settings.entries].transpose(1, 0, 2).copy()
    for last in [False] * settings.rounds + [True]:
        distances = [((whole[:, k, None] - books[k]) ** 2).sum(2) for k in range(settings.parts)]
        numbers = [d.argmin(1) for d in distances]
        if last:
            return np.stack(numbers, 1), sum(d.min(1) for d in distances), books
        for k, e in np.ndindex(books.shape[:2]):
            if (numbers[k] == e).any():
                books[k, e] = whole[numbers[k] == e, k].sum(0) // (numbers[k] == e).sum()


def test_codes_equal_exhaustive_search(spark):
    draw = np.random.default_rng(5)
    vectors = np.concatenate([draw.normal(0, 0.2, (400, 16)), np.round(draw.normal(0, 0.01, (200, 16)), 2)])
    vectors[50:90] = vectors[10]  # equal vectors make equal entries, so that ties are common
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [float("nan")] * 16, 1, "x"), (-3, [0.1] * 15 + [None], 1, "x"), (-4, [float("inf")] * 16, None, "x"), (700, [0.5] * 8, 1, "x")]
    settings = CodeSettings(entries=40, rounds=3)
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, label int, code string")
    codes, books = encode_vectors(table.repartition(5), settings)
    numbers, errors, expected = plain(vectors, settings)
    assert (books == expected).all()
    found = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert found == {i: (bytes(n.tolist()).hex(), e) for i, (n, e) in enumerate(zip(numbers, errors.tolist(), strict=True))}


def test_no_vectors(spark):
    codes, books = encode_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert codes.count() == 0 and books.size == 0
