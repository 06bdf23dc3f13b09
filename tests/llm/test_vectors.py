"""Vector operators against plain calculations with numpy and Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import neighbours, queries, singular, vector_codes, whitening
from marketlens.sources.tables import read_table

# Columns named like the operators' own results and intermediate ones.
SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank int, cell int, n long, v string"


def table(spark, vectors, labels=None):
    return spark.createDataFrame([(i, v, None if labels is None else labels[k], "c", 1, 2, 3, "v") for k, (i, v) in enumerate(vectors)], SCHEMA)


def odd_vectors():
    """Made-up rows: nulls, broken components, another length, copies, zeros and ties."""
    rng = np.random.default_rng(5)
    plain = [(i, [float(np.float32(x)) for x in rng.integers(-8, 9, 6) / 8]) for i in range(90)]
    copies = [(200 + i, plain[3][1]) for i in range(60)]
    broken = [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [math.nan] * 6), (304, [math.inf] + [0.0] * 5),
              (305, [1.0, 2.0]), (306, [1e30] * 6)]
    return plain + copies + [(400, [0.0] * 6), (401, [0.0] * 6), (5, plain[5][1])] + broken, plain + copies + [(400, [0.0] * 6), (401, [0.0] * 6), (5, plain[5][1])]


def embeddings(spark, base_dir):
    return [(r.vec_id, r.embedding, r.label) for r in read_table(spark, base_dir, "embeddings").orderBy("vec_id").collect()]


def brute_codes(vectors, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    vectors = sorted(vectors)
    x = np.floor(1024 * np.asarray([v for _, v in vectors])).astype(np.int64)
    size = -(-x.shape[1] // parts)
    x = np.pad(x, ((0, 0), (0, parts * size - x.shape[1]))).reshape(len(x), parts, size)
    books = x[:entries].transpose(1, 0, 2).copy()
    near = lambda: [((x[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
    for _ in range(rounds):
        for p, d in enumerate(near()):
            for e in range(books.shape[1]):
                if (own := d.argmin(axis=1) == e).any():
                    books[p, e] = x[own, p].sum(axis=0) // own.sum()
    found = near()
    return [(i, "".join(f"{d[k].argmin():02x}" for d in found), int(sum(d[k].min() for d in found))) for k, (i, _) in enumerate(vectors)], books


def test_vector_codes(spark, sf_dir):
    rows = embeddings(spark, sf_dir)
    expected, books = brute_codes([r[:2] for r in rows])
    labels, sums = {i: label for i, _, label in rows}, defaultdict(int)
    for i, _, error in expected:
        sums[labels[i]] += error
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    found = queries.vector_code_table(spark, sf_dir).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(i, code, error, sums[labels[i]], digest) for i, code, error in expected]


def test_vector_codes_of_odd_rows(spark):
    every, usable = odd_vectors()
    coded, books = vector_codes.compress_vectors(table(spark, every), entries=40)
    expected, brute_books = brute_codes(usable, entries=40)
    assert books.tolist() == brute_books.tolist()
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == sorted(expected)
    assert [c for c in coded.columns if c not in ("code", "error")] == ["vec_id", "label", "rank", "cell", "n", "v"]
    none, _ = vector_codes.compress_vectors(table(spark, every[-7:-2]))
    assert none.count() == 0
    few = table(spark, [(1, [1.0] * 4), (2, [0.5] * 4)], [None, None])
    totals = queries.with_label_error(vector_codes.compress_vectors(few)[0])
    assert sorted(tuple(r) for r in totals.collect()) == [(1, "00000000", 0, 0), (2, "01010101", 0, 0)]


def test_transform_keeps_distances():
    rng = np.random.default_rng(1)
    for length in (1, 3, 16, 20):
        a, b = rng.integers(-2000, 2000, (2, 50, length))
        n = len(vector_codes.walsh_hadamard(a)[0])
        assert (((vector_codes.walsh_hadamard(a) - vector_codes.walsh_hadamard(b)) ** 2).sum(axis=1) == n * ((a - b) ** 2).sum(axis=1)).all()
    changes = (np.diff(np.sign(vector_codes.walsh_hadamard(np.eye(8, dtype=int))), axis=0) != 0).sum(axis=0)
    assert changes.tolist() == list(range(8))


def brute_nearest(vectors, is_query, k):
    x = {(i, tuple(v)): [math.floor(256 * c) for c in v] for i, v in vectors}
    places = [(i, x[i, tuple(v)]) for i, v in vectors]
    asked = {}
    for i, v in places:
        if is_query(i):
            asked[i] = min(asked.get(i, v), v)
    out = []
    for i, v in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in places if j != i)[:k]
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores)]
    return sorted(out)


def test_nearest_vectors(spark, sf_dir):
    found = queries.best_vectors(spark, sf_dir)
    assert sorted(tuple(r) for r in found.collect()) == brute_nearest([r[:2] for r in embeddings(spark, sf_dir)], lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("block_rows", [10, 4096])
def test_nearest_vectors_of_odd_rows(spark, block_rows):
    every, usable = odd_vectors()
    every += [(None, [1.0] * 6)]
    found = neighbours.nearest_vectors(table(spark, every), F.col("vec_id") % 5 == 0, k=4, block_rows=block_rows)
    assert sorted(tuple(r) for r in found.collect()) == brute_nearest(usable, lambda i: i % 5 == 0, 4)
    alone = neighbours.nearest_vectors(table(spark, usable[:3]), F.col("vec_id") == 0, k=5)
    assert [r.vec_id for r in alone.orderBy("rank").collect()] == [j for _, _, j, _ in brute_nearest(usable[:3], lambda i: i == 0, 5)]
    assert neighbours.nearest_vectors(table(spark, []), F.col("vec_id") == 0).count() == 0


def test_tree_search_skips_pairs_and_stays_exact():
    # Made-up tight clusters, so that most pairs of nodes can be skipped.
    rng = np.random.default_rng(2)
    centres = rng.integers(-5000, 5000, (12, 8))
    points = (centres[rng.integers(0, 12, 6000)] + rng.integers(-20, 21, (6000, 8))).astype(float)
    ids = rng.permutation(6000)
    best = neighbours.BestFound(points[:3000], ids[:3000], points, ids, np.full(3000, -np.inf), 5)
    compared, whole = [], best.compare
    best.compare = lambda rows, places: (compared.append(len(rows) * len(places)), whole(rows, places))
    neighbours.dual_search(best, neighbours.cover_tree(points[:3000]), neighbours.cover_tree(points))
    scores = points[:3000] @ points.T
    scores[np.arange(3000), np.arange(3000)] = -np.inf
    order = [np.lexsort((ids, -s))[:5] for s in scores]
    found = defaultdict(list)
    for row, score, place in sorted(zip(best.row, -best.score, ids[best.place])):
        found[row].append(place)
    assert all(found[q] == ids[o].tolist() for q, o in enumerate(order))
    assert sum(compared) < 3000 * 6000 / 3


def check_whitened(found, vectors, most=16):
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in vectors}
    points = np.asarray(sorted({tuple(v) for v in x.values()}))
    n, sums = len(points), [sum(int(c) for c in column) for column in points.T]
    centred = (n * points - np.asarray(sums)) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    k = min(most, int((values > 1e-9 * values[0]).sum()))
    own = defaultdict(dict)
    for r in found:
        own[r.vec_id].setdefault(r.component, []).append(r)
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert set(own) == set(x) and all(set(c) == set(range(1, k + 1)) for c in own.values())
    ids = sorted(x)
    expected = (n * np.asarray([x[i] for i in ids]) - np.asarray(sums)) / n @ directions[:, :k] / np.sqrt(values[:k])
    whitened = np.asarray([[own[i][c][0].whitened for c in range(1, k + 1)] for i in ids])
    return whitened * np.sign((whitened * expected).sum(axis=0)), expected


def test_whitened_vectors(spark, sf_dir):
    vectors = [r[:2] for r in embeddings(spark, sf_dir)]
    whitened, expected = check_whitened(queries.whitened_vectors(spark, sf_dir).collect(), vectors)
    assert np.abs(whitened - expected).max() < 1e-8


def test_whitened_vectors_of_odd_rows(spark):
    every, usable = odd_vectors()
    found = whitening.whiten_vectors(table(spark, every)).collect()
    assert len(found) == 6 * len(usable)
    whitened, expected = check_whitened(found, usable)
    assert np.abs(whitened - expected).max() < 1e-8
    for same in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten_vectors(table(spark, same)).count() == 0
    flat = whitening.whiten_vectors(table(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)])).collect()
    assert {r.component for r in flat} == {1} and all(math.isclose(r.explained, 1) for r in flat)


def test_singular_values_and_vectors():
    rng = np.random.default_rng(0)
    turned = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    cases = {"random": rng.normal(size=(64, 64)), "graded": rng.normal(size=(40, 40)) * 10.0 ** -np.arange(40), "equal": 3 * turned,
             "of low rank": rng.normal(size=(30, 4)) @ rng.normal(size=(4, 30)), "pairs": turned @ np.diag(np.repeat(np.arange(10.0, 0, -1), 2))}
    for name, matrix in cases.items():
        values, vectors = singular.right_singular(matrix, 16)
        assert len(values) == min(16, np.linalg.matrix_rank(matrix)) if name != "graded" else len(values) > 10
        assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False)[:len(values)], rtol=1e-12), name
        left = matrix @ vectors / values
        assert np.abs(left.T @ left - np.eye(len(values))).max() < 1e-10 and np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
