import math

import numpy as np

from staylens.llm.exact_spectrum import RealRoots, characteristic_polynomial, largest_components, polynomials_modulo, primes
from staylens.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def test_polynomial_and_roots_are_exact(spark):
    # 3, 3, 1 and 0 turned by a matrix that keeps whole numbers: twice a reflection.
    turn = 2 * np.eye(4, dtype=int) - np.ones((4, 4), int)
    matrix = (turn @ np.diag([3, 3, 1, 0]) @ turn).astype(object)
    assert characteristic_polynomial(spark, matrix) == [1, -28, 240, -576, 0]  # roots 12, 12, 4 and 0
    roots = RealRoots([1, -28, 240, -576, 0], 28)
    assert [roots.root(k) for k in (1, 2, 3)] == [12 << roots.scale, 12 << roots.scale, 4 << roots.scale]
    found = largest_components(spark, matrix, 4)
    assert [share for share, _ in found] == [12 / 28, 12 / 28, 4 / 28]
    axes = np.array([axis for _, axis in found])
    assert np.abs(axes @ axes.T - np.eye(3)).max() < 1e-15
    assert np.abs(axes @ matrix.astype(float) @ axes.T - np.diag([12, 12, 4])).max() < 1e-13


def test_remainders_match_numpy_for_a_matrix_with_zero_pivots():
    matrix = np.array([[2, 0, 1, 0], [0, 3, 0, 1], [1, 0, 4, 0], [0, 1, 0, 5]], object)
    moduli = primes(3)
    expected = np.round(np.poly(matrix.astype(float))).astype(int)
    assert (polynomials_modulo(matrix, moduli) == [[c % p for c in expected] for p in moduli]).all()
    assert all(pow(7, p - 1, p) == 1 for p in moduli)


def test_components_match_a_plain_decomposition(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) / 3).astype("float32")
    vectors = [*rows.tolist(), *[rows[0].tolist()] * 200, None, [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0] * 3]
    spark.createDataFrame(list(enumerate(vectors)), SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 500 * 16

    grid = np.unique(np.floor(64 * rows.astype(float)).astype(int) + 1000000, axis=0)
    n, mean = len(grid), grid.mean(0)
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    sign = {}
    for r in found:
        k = r.component - 1
        x = np.floor(64 * np.array(vectors[r.vec_id], float)).astype(int) + 1000000
        assert (r.n, r.deviation) == (n, sum(int(d) ** 2 for d in n * x - grid.sum(0)))
        assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
        expected = (x - mean) @ axes[:, k] / math.sqrt(values[k])
        if abs(expected) > 0.01:
            sign.setdefault(k, np.sign(expected * r.whitened))
            assert math.isclose(r.whitened, sign[k] * expected, rel_tol=1e-6)


def test_few_dimensions_equal_vectors_large_entries_and_clashing_names(spark):
    frame = lambda rows: spark.createDataFrame(rows, "grid int, placed int, whitening int, row array<double>")
    line = whiten(frame([(i, i, i, [float(i), 2.0 * i, 1e11]) for i in range(5)]), "row").orderBy("grid").collect()
    assert [r.grid for r in line] == [r.placed for r in line] == [0, 1, 2, 3, 4]
    assert all(len(r.whitening.whitened) == 1 and r.whitening.explained == [1.0] for r in line)
    assert np.allclose([r.whitening.whitened[0] for r in line], np.arange(-2, 3) / math.sqrt(2))
    same = whiten(frame([(1, 1, 1, [0.5, 0.5])] * 3), "row").collect()
    assert [(r.whitening.n, r.whitening.deviation, r.whitening.whitened) for r in same] == [(1, 0, [])] * 3
    assert whiten(frame([]), "row").isEmpty() and whiten(frame([(1, 1, 1, None)]), "row").isEmpty()
