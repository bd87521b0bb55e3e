"""Whitening against sums over plain Python numbers."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from eddyflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int, component string"


def made(rows, dims, seed=0, scale=3.0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(rows, dims)) @ rng.normal(size=(dims, dims)) * scale).tolist()


def test_plane_products_are_exact():
    rng = np.random.default_rng(1)
    for top, rows in ((1, 1), (7, 100), (2**20, 65), (2**63, 70)):
        values = rng.integers(0, top, (rows, 5), dtype=np.uint64, endpoint=True)
        exact = values.astype(object).T @ values.astype(object)
        assert (whitening.plane_products(values).astype(object) == exact).all()


@pytest.mark.parametrize("scale", [0.1, 3.0, 1e7])
def test_whitened_vectors(spark, scale):
    vectors = made(300, 6, scale=scale)
    vectors += [vectors[0]] * 200  # a group of copies
    unusable = [None, [], [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]
    table = [(i, v, 0, "x") for i, v in enumerate(vectors)] + [(10_000 + i, v, 0, "x") for i, v in enumerate(unusable)]
    found = whitening.whiten(spark.createDataFrame(table, SCHEMA).repartition(7), components=4).collect()
    assert len(found) == 500 * 4 and {r["n"] for r in found} == {500}

    steps = [[math.floor(64 * c) for c in v] for v in vectors]
    sums = [sum(x) for x in zip(*steps)]
    whitened, deviation = defaultdict(dict), {}
    for r in found:
        whitened[r["vec_id"]][r["component"]], deviation[r["vec_id"]] = r["whitened"], r["deviation"]
    for i, x in enumerate(steps):
        exact = sum((500 * a - s) ** 2 for a, s in zip(x, sums))
        assert deviation[i] == (exact if exact < 2**63 else None)
    matrix = np.array([[whitened[i][k] for k in range(1, 5)] for i in range(500)])
    assert np.abs(matrix.T @ matrix / 500 - np.eye(4)).max() < 1e-8
    assert max(r["identity_error"] for r in found) < 1e-8

    centred = [[float(Fraction(500 * a - s, 500)) for a, s in zip(x, sums)] for x in steps]
    variances = np.linalg.svd(np.array(centred), compute_uv=False) ** 2 / 500
    shares = {r["component"]: r["explained"] for r in found}
    assert [shares[k] for k in range(1, 5)] == pytest.approx(variances[:4] / variances.sum(), rel=1e-8)


def test_components_without_variance_and_odd_rows(spark):
    table = [(None, [1.0, 2.0, 5.0], 0, "x"), (None, [3.0, 2.0, 5.0], 0, "x"), (7, [5.0, 2.0, 1e300], 0, "x")]
    found = whitening.whiten(spark.createDataFrame(table[:2], SCHEMA)).collect()
    assert sorted((r["component"], r["whitened"] is None) for r in found) == [(1, False)] * 2 + [(2, True)] * 2 + [(3, True)] * 2
    assert len(whitening.whiten(spark.createDataFrame(table, SCHEMA)).collect()) == 9
    alone = whitening.whiten(spark.createDataFrame(table[:1], SCHEMA)).collect()
    assert [r["whitened"] for r in alone] == [None] * 3 and {r["deviation"] for r in alone} == {0}


def test_no_usable_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None, 0, "x"), (2, [], 0, "x")], SCHEMA)).collect() == []
