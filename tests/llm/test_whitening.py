"""Components and coordinates against numpy over the whole table."""

import numpy as np
import pytest

from clickfeed.llm import whitening

SCHEMA = "vec_id int, embedding array<double>, x string, component int"


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_matches_numpy(spark, scale):
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 40) * scale
    vectors[50:350] = vectors[0]  # one vector holds most rows
    odd = [None, [], [None] * 6, [1.0] * 5, [float("nan"), *[0.0] * 5], [float("inf"), *[0.0] * 5]]
    rows = [(i, v, "x", 9) for i, v in enumerate([*vectors.tolist(), *odd])]
    found = whitening.whiten(spark.createDataFrame([*rows, (None, vectors[1].tolist(), None, None)], SCHEMA)).collect()
    assert len(found) == 4 * 401

    x = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - np.array(sums) / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((400, 4))
    for row in found:
        assert row["n"] == n and row["identity_error"] < 1e-8
        assert abs(row["explained"] - values[::-1][row["component"] - 1] / values.sum()) < 1e-9
        if row["vec_id"] is not None:
            got[row["vec_id"], row["component"] - 1] = row["whitened"]
            assert row["deviation"] == sum((n * int(v) - s) ** 2 for v, s in zip(x[row["vec_id"]], sums))
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-6


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "", 1)], [(1, [0.5, 1.0], "", 1), (2, [0.5, 1.0], "", 1)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
