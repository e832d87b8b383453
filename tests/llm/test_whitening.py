import math

import numpy as np
import pytest

from patronage.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_rank_one_updates_keep_the_spectrum_of_all_rows():
    rng = np.random.default_rng(4)
    x = np.floor(1024 * rng.normal(size=(300, 12)) * np.exp(-np.arange(12))).astype(np.int64) + 100_000
    x[:, 3] = x[:, 2]  # never more than eleven directions
    x[200:] = x[:100]
    parts = []
    for rows in (x[:1], x[1:120], x[120:]):
        parts.append(whitening.Spectrum.empty(12))
        for row in rows:
            parts[-1].add(row)
    whole = parts[0]
    for other in parts[1:]:
        whole.merge(other)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert np.allclose(whole.basis * whole.eigenvalues @ whole.basis.T, scatter, atol=1e-9 * scatter.max())
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(whole.basis.shape[1]), atol=1e-10)
    assert (whole.n, whole.total.tolist()) == (300, x.sum(axis=0).tolist())


def test_same_components_as_a_full_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 10)) * np.linspace(1, 3, 10)).astype(np.float32).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(0, vectors[0], "again"), (None, vectors[1], ""), (900, [0.5, 0.25], "short")]
    odd = [(901, None, ""), (902, [None] * 10, ""), (903, [math.nan] * 10, ""), (904, [math.inf] + [0.0] * 9, "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k=8).toPandas()

    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v + [0.0] * (10 - len(v))] for _, v, _ in rows])
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    by_id = {i: k for k, (i, _, _) in enumerate(rows) if i}
    for component, part in got.groupby("component"):
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
        part = part[part.vec_id.isin(by_id)]
        at = [by_id[i] for i in part.vec_id]
        expected = centred[at] @ axes[:, component - 1] / np.sqrt(values[component - 1])
        assert np.allclose(part.whitened, expected, atol=1e-8) or np.allclose(part.whitened, -expected, atol=1e-8)
        assert part.deviation.tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], total, strict=True)) for k in at]


@pytest.mark.parametrize("rows, expected", [([], 0), ([(1, [1.0, 2.0], "")] * 3, 0), ([(1, [], ""), (2, None, "")], 0), ([(1, [1.0, 2.0], ""), (2, [1.0, 3.0], "")], 2)])
def test_components_without_variance_are_left_out(spark, rows, expected):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == expected
