"""Whitening and near-duplicate embeddings against dense linear algebra on made-up vectors."""

import numpy as np
import pytest

from spatula.llm import near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, number long, cell string, point string, key int"


def made_up(seed=3, size=8, spread=0.05):
    """Random vectors, a crowd of near copies, a chain of neighbours, exact copies, and rows that can't be used."""
    rnd = np.random.default_rng(seed)
    crowd = np.ones(size) + rnd.normal(size=(60, size)) * spread
    turn = np.deg2rad(np.arange(0, 80, 16))
    chain = np.zeros((len(turn), size))
    chain[:, 0], chain[:, 1] = np.cos(turn), -np.sin(turn)
    free = rnd.normal(size=(150, size))
    good = [*crowd, *chain, *free, free[0], free[0], free[1] * 3]
    rows = [x.astype(np.float32).tolist() for x in good]
    odd = [None, [0.0] * size, [None, *[1.0] * (size - 1)], [float("nan")] * size, [float("inf"), *[1.0] * (size - 1)], [1.0, 2.0], []]
    ids = rnd.permutation(len(rows) + len(odd)).tolist()
    return [(k, x, 1, "a", "b", 2) for k, x in zip(ids, rows + odd, strict=True)]


def usable(vector, size=8):
    return vector is not None and len(vector) == size and None not in vector and np.isfinite(vector).all()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


def expected_links(rows, cosine):
    keys = [row[0] for row in rows]
    unit = np.array([row[1] if usable(row[1]) else [0.0] * 8 for row in rows], np.float64)
    unit /= np.maximum(np.linalg.norm(unit, axis=1), 1e-300)[:, None]
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    root = dict(zip(keys, keys, strict=True))
    for _ in rows:
        for a, b in np.argwhere(near):
            root[keys[a]] = min(root[keys[a]], root[keys[b]])
    return {k: (int(n), root[k], root[k] == k) for k, n in zip(keys, near.sum(axis=1), strict=True)}


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_near_duplicates_equal_all_pairs(vectors, monkeypatch, block_rows):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block_rows)
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in near_vectors.near_duplicates(vectors).collect()}
    expected = expected_links(made_up(), 0.95)
    assert found == expected
    assert max(n for n, *_ in expected.values()) >= 59


def test_a_large_group_is_counted_and_its_neighbours_are_compared():
    rows = np.array([x for _, x, *_ in made_up() if usable(x) and any(x)])
    index = near_vectors.fit_index(near_vectors.unit(rows), len(rows), 0.95, 0.999)
    assert len(index.centres)
    own, _, grouped = index.cells(near_vectors.unit(rows))
    assert 50 <= grouped.sum() < len(rows) / 2
    members = near_vectors.unit(rows[own == own[grouped][0]])
    assert (members @ members.T >= 0.95).all()


def test_near_duplicates_without_usable_rows(spark):
    rows = [(1, None), (2, [0.0, 0.0]), (None, [1.0, 1.0]), (3, [1.0, 1.0])]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()
    assert {(x.vec_id, x.n_links, x.component_id, x.kept) for x in found} == {(k, 0, k, True) for k, _ in rows}
    assert near_vectors.near_duplicates(spark.createDataFrame([], "vec_id int, embedding array<double>")).count() == 0


def test_whitened_components_equal_a_dense_solution(vectors):
    rows = [(k, x) for k, x, *_ in made_up() if usable(x)]
    points = np.floor(np.array([x for _, x in rows], np.float32).astype(float) * 64).astype(int) + whitening.ORIGIN
    fitted = np.unique(points, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    apart = fitted - sums / n
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    values, directions = values[::-1][:3], directions[:, ::-1][:, :3]
    expected = (points - sums / n) @ directions / np.sqrt(values)
    found = whitening.whitened(vectors, components=3).toPandas().pivot(index="vec_id", columns="component")
    found = found.loc[[k for k, _ in rows]]
    sign = np.sign((found["whitened"].to_numpy() * expected).sum(axis=0))
    assert np.allclose(found["whitened"] * sign, expected, atol=1e-6)
    assert (found["deviation"].to_numpy() == ((n * points - sums) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(found["explained"], values / np.trace(apart.T @ apart / n))
    assert (found["n"] == n).all(axis=None) and (found["identity_error"] < 1e-8).all(axis=None)


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).count() == 0
    line = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id int, embedding array<double>")
    assert {(x.vec_id, x.component, abs(round(x.whitened, 9)), x.explained) for x in whitening.whitened(line).collect()} == {(1, 1, 1, 1), (2, 1, 1, 1)}


@pytest.mark.parametrize(
    "values", [10.0 ** np.linspace(4, -3, 64), np.r_[1e6, 1e3, np.linspace(60, 50, 300)], np.ones(50), np.r_[5.0, 3, 1, np.zeros(60)], np.r_[3.0, 2, 1]]
)
def test_leading_eigenvectors_of_many_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    full = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda x: full @ x, len(values), min(16, len(values)))
    assert np.allclose(found, values[:16], atol=1e-10 * values[0])
    assert np.abs(full @ vectors - vectors * found).max() <= 1e-10 * values[0]
