import math
from collections import Counter

import numpy as np

from callscope.llm.whitening import whiten, whitened_embeddings

SCHEMA = "id long, vector array<double>, n int"


def by_hand(vectors, components):
    """Whole-number rows, their mean, variances and directions, from the covariance matrix."""
    x = np.floor(np.array(vectors) * 1024) + 100_000
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return x.astype(int), centred, values[order], directions[:, order], values.sum()


def check(rows, ids, vectors, components):
    x, centred, values, directions, trace = by_hand(vectors, components)
    expected = centred @ directions / np.sqrt(values)
    total = [sum(column) for column in zip(*x.tolist())]
    found = {(r.id, r.component): r for r in rows}
    assert Counter(r.id for r in rows) == {i: components for i in ids}
    for k in range(components):
        ours = np.array([found[i, k + 1].whitened for i in ids])
        assert min(np.abs(ours - expected[:, k]).max(), np.abs(ours + expected[:, k]).max()) < 1e-6
        assert all(math.isclose(found[i, k + 1].explained, values[k] / trace, rel_tol=1e-9) for i in ids)
    for i, row in zip(ids, x.tolist()):
        assert found[i, 1].deviation == sum((len(x) * v - s)**2 for v, s in zip(row, total))
    assert {r.n for r in rows} == {len(x)} and {r.identity_error < 1e-9 for r in rows} == {True}


def test_matches_the_covariance_matrix(spark):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(300, 6)) @ np.diag([3, 1, .5, .1, .03, .01]) @ rng.normal(size=(6, 6)) + 50
    rows = [(i, v) for i, v in enumerate(spread.tolist())]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0]), (906, [1e30] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA).repartition(5)
    check(whiten(table, 4).collect(), [i for i, _ in rows], spread, 4)


def test_directions_without_spread_are_left_out(spark):
    rng = np.random.default_rng(5)
    two = np.round(rng.normal(size=(50, 2)) * 1024) / 1024
    vectors = np.column_stack([two, two.sum(1), np.full(50, 7.0)])
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], SCHEMA)
    check(whiten(table).collect(), range(50), vectors, 2)
    for few in ([], [(1, [1.0, 2.0], 1)], [(1, [1.0, 2.0], 1), (None, [1.0, 2.0], 1)], [(1, None, 1)]):
        assert whiten(spark.createDataFrame(few, SCHEMA)).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(i, [float(i % 2) * 2**33], 1) for i in range(10)], SCHEMA)
    rows = whiten(table).collect()
    assert {r.deviation for r in rows} == {None} and all(abs(abs(r.whitened) - 1) < 1e-9 for r in rows)


def test_whole_table(spark, sf_dir):
    source = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    good = [r for r in source if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    rows = whitened_embeddings(spark, sf_dir).withColumnRenamed("vec_id", "id").collect()
    check(rows, [r.vec_id for r in good], [r.embedding for r in good], 8)
