import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm.nearest_vectors import nearest
from barwise.llm.whitening import eigenvalues_above, leading_components, whitened

VECTORS = "vec_id long, embedding array<float>, label int, rank int, score double, vector string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, ties, other lengths and odd rows."""
    r = np.random.default_rng(5)
    rows = [r.standard_normal(12).round(1).tolist() for _ in range(300)]
    rows += [rows[0]] * 60 + [[2.0] * 12] * 40 + [r.standard_normal(3).tolist() for _ in range(9)]
    rows += [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12]
    return spark.createDataFrame([(k, v, 1, 2, 0.5, "x") for k, v in enumerate(rows)], VECTORS).repartition(5)


def test_nearest_equals_brute_force(vectors):
    found: dict[int, list] = {}
    for r in nearest(vectors, "embedding", F.col("vec_id") % 4 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    known = {r["vec_id"]: np.array(r["embedding"], float) for r in vectors.collect()
             if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    assert set(found) == {k for k in known if k % 4 == 0}
    for query, rows in found.items():
        scores = sorted((-(v * known[query]).sum(), k) for k, v in known.items() if k != query and len(v) == len(known[query]))
        assert [r[0] for r in rows] == list(range(1, min(7, len(scores)) + 1))
        assert [r[1] for r in rows] == [k for _, k in scores[:7]]
        assert np.allclose([r[2] for r in rows], [-s for s, _ in scores[:7]], rtol=0, atol=1e-12)


def test_nearest_of_few_or_no_vectors(spark, vectors):
    assert nearest(vectors.limit(0), "embedding", F.lit(True)).count() == 0
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, 1, 1.0, "")], VECTORS)
    assert nearest(one, "embedding", F.lit(True)).count() == 0
    twice = one.unionByName(one).unionByName(one.withColumn("vec_id", F.lit(5)))
    assert [tuple(r) for r in nearest(twice, "embedding", F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 5, 5.0), (5, 1, 0, 5.0)]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 0], [3, 3 - 1e-13, 1, 1e-13, 0], [2, 0, 0, 0, 0], [0] * 5])
def test_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-1, 0.5, 2.5, 6, 9):
        assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
    found, vectors = leading_components(matrix, 4)
    assert np.allclose(found, [v for v in values if v > 1e-9][:4])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitened_equals_an_eigen_solver(spark):
    r = np.random.default_rng(2)
    x = (r.standard_normal((200, 6)) * [9, 7, 5, 4, 3, 2] * 10).round().astype(int) + 1_000_000
    x = np.vstack([x, x[:50]])
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, [1, 2]), (903, [])]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())] + odd, "vec_id long, x array<long>").repartition(4)
    got = whitened(rows, most=4).toPandas()
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    assert len(got) == 4 * len(x) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k in range(4):
        own = got[got.component == k + 1].sort_values("vec_id")
        expected = (x - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        assert min(np.abs(own.whitened - s * expected).max() for s in (1, -1)) < 1e-8
        assert np.allclose(own.explained, values[k] / np.trace(covariance))
        assert (own.deviation.to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, x array<long>")
    assert whitened(rows).count() == 0
    assert whitened(rows.limit(0)).count() == 0
    far = spark.createDataFrame([(1, [2**61, 0]), (2, [-2**61, 0])], "vec_id long, x array<long>")
    assert {(r["deviation"], round(abs(r["whitened"]), 9)) for r in whitened(far).collect()} == {(None, 1.0)}
