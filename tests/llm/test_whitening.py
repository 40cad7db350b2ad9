"""Whitened coordinates against a direct computation with fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from sendlens.llm import whitening

COLUMNS = "vec_id long, embedding array<double>, x string, n long"
ODD = [
    (900, None, "x", 1),
    (901, [1.0, None, 0.0, 2.0], "x", 1),
    (902, [1.0, float("nan"), 0.0, 2.0], "x", 1),
    (903, [1.0, float("inf"), 0.0, 2.0], None, None),
    (904, [1.0, 2.0], "shorter", 1),
    (905, [], "empty", 1),
]


def _rows(seed: int) -> list[tuple]:
    """Made-up vectors: correlated dimensions of very different spread, with copies."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(40, 4)) @ np.diag([9, 3, 1, 0.2]) @ rng.normal(size=(4, 4))
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(values)]
    return rows + [(100 + i, values[3].tolist(), None, None) for i in range(25)] + [(None, values[5].tolist(), "x", 1), (7, values[7].tolist(), "x", 7)]


def test_coordinates_match_a_direct_computation(spark):
    rows = _rows(3)
    table = spark.createDataFrame(rows + ODD, COLUMNS).repartition(4)
    found = whitening.whiten(whitening.whole_steps(table), 3).collect()

    grid = [(i, tuple(int(np.floor(64 * c)) + 1_000_000 for c in v)) for i, v, _, _ in rows]
    fit = sorted({x for _, x in grid})
    n, mean = len(fit), [Fraction(sum(c), len(fit)) for c in zip(*fit)]
    centred = [[a - m for a, m in zip(x, mean)] for x in fit]
    exact = [[sum(x[i] * x[j] for x in centred) / n for j in range(4)] for i in range(4)]
    values, vectors = np.linalg.eigh(np.array(exact, dtype=float))

    assert len(found) == 3 * len(grid) and {r.n for r in found} == {n}
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-6
    for k in range(3):
        got = sorted(((r.vec_id is None, r.vec_id or 0), int(r.deviation), r.whitened) for r in found if r.component == k + 1)
        direction = vectors[:, 3 - k] / np.sqrt(values[3 - k])
        want = []
        for i, x in grid:
            off = [a - m for a, m in zip(x, mean)]
            want.append(((i is None, i or 0), int(sum((n * o) ** 2 for o in off)), float(np.dot(np.array(off, dtype=float), direction))))
        want.sort()
        assert [g[:2] for g in got] == [w[:2] for w in want]
        sign = np.sign(got[0][2] * want[0][2])
        np.testing.assert_allclose([g[2] for g in got], [sign * w[2] for w in want], atol=1e-8)
        shares = {r.explained for r in found if r.component == k + 1}
        np.testing.assert_allclose(list(shares), [values[3 - k] / values.sum()], rtol=1e-9)


def test_sums_beyond_a_long_stay_exact():
    big = np.array([[1 << 40, 3], [-(1 << 40), 5]])
    assert whitening.squares_of_sums(big).tolist() == [2 << 80, ((1 << 40) + 3) ** 2 + ((1 << 40) - 5) ** 2, 34]
    whitener = whitening.Whitener(1 << 30, np.array([5, 7]), np.eye(2), np.ones(2))
    assert whitener.offsets(big)[0].tolist() == [(1 << 70) - 5, (3 << 30) - 7]


@pytest.mark.parametrize("rows", [[], ODD[:4], ODD, [(i, [0.5, 0.25], "x", 1) for i in range(9)]], ids=["empty", "unusable", "odd", "all equal"])
def test_nothing_to_whiten(spark, rows):
    table = spark.createDataFrame(rows, COLUMNS)
    found = whitening.whiten(whitening.whole_steps(table))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def test_flat_directions_give_no_component(spark):
    rows = [(i, [i / 64, 0.0, i / 32], "x", 1) for i in range(8)]
    found = whitening.whiten(whitening.whole_steps(spark.createDataFrame(rows, COLUMNS))).collect()
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
