"""Whitened vectors against numpy on the full list, copies and all."""

import math

import numpy as np
import pytest

from riskweave.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, length string"


def _expected(vectors):
    """n, exact deviations and eigenvalues of the vectors in whole steps, by plain arithmetic."""
    x = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors]
    n, total = len(x), [sum(column) for column in zip(*x)]
    away = [[n * c - s for c, s in zip(row, total)] for row in x]
    z = np.array([[a / n for a in row] for row in away])
    return n, [sum(a * a for a in row) for row in away], np.linalg.eigh(z.T @ z / n), z


def test_whitened_copies_match_the_full_list(table):
    draw = np.random.default_rng(3)
    base = (draw.normal(size=(60, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    vectors = [*base, *[base[0]] * 150, *base[:20]]
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(vectors)] + [(1000 + i, v, "b") for i, v in enumerate(odd)]
    got = whiten(table(rows, SCHEMA), components=5).toPandas()
    n, deviation, (values, directions), z = _expected(vectors)
    assert len(got) == 5 * n and set(got["vec_id"]) == set(range(n)) and (got["n"] == n).all()
    assert [int(d) for d in got[got["component"] == 1].sort_values("vec_id")["deviation"]] == deviation
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for k in range(5):
        want = z @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(wide[:, k], want) or np.allclose(wide[:, k], -want)
        assert got[got["component"] == k + 1]["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum())
    assert np.allclose(wide.T @ wide / n, np.eye(5)) and (got["identity_error"] < 1e-9).all()


def test_distinct_vectors_can_count_once(table):
    vectors = [[1.0, 0.0], [0.0, 1.0], [3.0, 3.0]]
    once = whiten(table([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)).toPandas()
    copied = whiten(table([(i, v, "") for i, v in enumerate(vectors + [vectors[0]] * 9)], SCHEMA), weights="one").toPandas()
    both = once.merge(copied, on=["vec_id", "component"])
    assert len(both) == 6 and (both["n_x"] == both["n_y"]).all() and (both["deviation_x"] == both["deviation_y"]).all()
    assert np.allclose(both["whitened_x"].abs(), both["whitened_y"].abs())


def test_vectors_without_variance_and_of_other_lengths(table):
    rows = [(1, [2.0, 2.0, 2.0], ""), (1, [2.0, 2.0, 2.0], ""), (None, [5.0], ""), (3, [1e15], ""), (4, [-1.0], "")]
    got = whiten(table(rows, SCHEMA)).toPandas()
    assert len(got) == 2 * 3 + 3 and got[got["vec_id"] == 1]["whitened"].isna().all()
    assert got[got["vec_id"] != 1]["whitened"].notna().all() and set(got["n"]) == {2, 3}
    assert whiten(table([], SCHEMA)).count() == 0
