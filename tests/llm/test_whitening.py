"""Whitening against the same steps in NumPy.  All vectors are made up here."""

import numpy as np

from knitgraph.llm.whitening import identity_error, numbered, whiten


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<double>, whitened_by string")


def test_components_match_numpy_over_several_blocks(spark):
    x = np.random.default_rng(3).normal(size=(2500, 6)) @ np.diag([9, 5, 3, 2, 1, .5]) + 1e5
    found = whiten(frame(spark, x), components=4)
    rows = {r.vec_id: r.whitened for r in found.rows.collect()}
    got = np.array([rows[i] for i in range(len(x))])
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert np.allclose(found.variances, variances[::-1][:4]) and np.isclose(found.total_variance, variances.sum())
    assert identity_error(found.rows, 4) < 1e-9


def test_odd_vectors(spark):
    assert whiten(frame(spark, [[1, 2]]).limit(0), 8).rows.count() == 0
    assert whiten(frame(spark, [[], []]), 8).rows.count() == 0
    one = whiten(frame(spark, [[1, 2]]), 8).rows.collect()
    assert [r.whitened for r in one] == [[0.0, 0.0]]
    # A NULL, a vector of another length and a repeated one; the second entry never varies.
    rows = whiten(frame(spark, [[1, 5], [3, 5], None, [1, 2, 3], [3, 5], [1, 5]]), 8).rows.collect()
    assert sorted(r.vec_id for r in rows) == [0, 1, 4, 5]
    assert all(np.isclose(abs(r.whitened[0]), 1) and r.whitened[1] == 0 for r in rows)


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000, numPartitions=7).where("id % 3 = 0"))
    assert sorted(r["row index"] for r in rows.collect()) == list(range(334))
