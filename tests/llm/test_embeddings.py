"""Whitened embeddings against plain exact arithmetic, over made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from phrasecast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, z string"


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 50
    rows = [(i, [float(np.float32(c)) for c in v], 1, "clash") for i, v in enumerate(mixed)]
    odd = [None, [], [1.0] * 9 + [None], [1.0] * 9 + [float("nan")], [float("inf")] * 10, [1.0, 2.0], [1e30] * 10]
    return rows + [(1000 + k, v, None, None) for k, v in enumerate(odd)] + [rows[5], (None, *rows[6][1:])]


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for high in (2, 1000, 2 ** 45):
        x = rng.integers(-high, high, (130, 5))
        sums, crossed = whitening.products(x)
        x = x.astype(object)
        assert (sums == x.sum(0)).all() and (crossed == x.T @ x).all()


def test_whitened_equals_exact_arithmetic(spark):
    rows = made_up_vectors()
    kept = [r for r in rows if r[1] and len(r[1]) == 10 and all(c is not None and abs(c) < 1e12 for c in r[1])]
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in r[1]] for r in kept], object)
    n, sums = len(x), x.sum(0)
    covariance = np.array([[Fraction(int(a), n * n) for a in row] for row in n * (x.T @ x) - np.outer(sums, sums)], float)
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    key = lambda i: -1 if i is None else i
    assert (sorted((key(r.vec_id), r.deviation) for r in found if r.component == 1)
            == sorted((key(r[0]), int(d)) for r, d in zip(kept, ((n * x - sums) ** 2).sum(1))))
    for k in range(1, 9):
        part = [r for r in found if r.component == k]
        assert part[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
        assert np.var([r.whitened for r in part]) == pytest.approx(1)
        # The component's values lie along an eigenvector of the covariance.
        z = {r.vec_id: r.whitened for r in part}
        centred = (x - sums / n).astype(float)
        line = np.linalg.lstsq(centred, np.array([z[r[0]] for r in kept]), rcond=None)[0]
        assert covariance @ line == pytest.approx(values[k - 1] * line, rel=1e-6, abs=1e-9)
    assert {r.identity_error for r in found}.pop() < 1e-9


def test_tables_without_spread(spark):
    """One vector alone has no direction; an empty table has no rows."""
    one = spark.createDataFrame([(1, [1.0, 2.0], 1, "")], SCHEMA)
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(one).collect()] == [
        (1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]
    assert whitening.whiten(one.where("false")).count() == 0
