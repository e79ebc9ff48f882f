"""Whitened components against a computation in NumPy."""

import numpy as np
import pytest

from solargrid.llm.embedding_whitening import whiten, whitened_embeddings

SCHEMA = "row_id long, x array<bigint>, index string, digest string"


def components(df):
    rows = sorted(df.collect(), key=lambda r: (r.row_id, r.component))
    return rows, {i: [r for r in rows if r.row_id == i] for i in {r.row_id for r in rows}}


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(5)
    # More rows than one block holds, off-centre, a third of them the same vector.
    x = np.floor(rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    rows = np.concatenate([x, np.repeat(x[:1], 700, axis=0)])
    df = spark.createDataFrame([(i, v.tolist(), "extra", "extra") for i, v in enumerate(rows)] + [(-1, None, None, None)], SCHEMA)
    found, by_row = components(whiten(df.repartition(5), 4))
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    variances, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    variances, vectors = variances[::-1], vectors[:, ::-1]
    wanted = (rows - sums / n) @ vectors[:, :4] / np.sqrt(variances[:4])
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.abs(got * np.sign((got * wanted).sum(0)) - wanted).max() < 1e-8
    assert len(by_row) == len(rows) and {r.n for r in found} == {n}
    assert all(r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(rows[i], sums)) for i in (0, 7, 2100) for r in by_row[i])
    assert [r.explained for r in by_row[0]] == pytest.approx((variances / variances.sum())[:4].tolist())
    assert max(r.identity_error for r in found) < 1e-9


def test_vectors_that_do_not_vary(spark):
    alike = spark.createDataFrame([(1, [5, 6], "", ""), (2, [5, 6], "", "")], SCHEMA)
    assert {(r.row_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in whiten(alike).collect()} == {
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)
    }
    line = spark.createDataFrame([(1, [0, 3], "", ""), (2, [4, 3], "", "")], SCHEMA)
    found, by_row = components(whiten(line))
    assert sorted(by_row[i][0].whitened for i in (1, 2)) == pytest.approx([-1.0, 1.0])
    assert [(r.whitened, r.explained) for r in found if r.component == 2] == [(None, 0.0)] * 2


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_embeddings_are_left_out(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    usable = [r.vec_id for r in vectors if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    found = whitened_embeddings(spark, f"{data_dir}/odd").groupBy("vec_id").count().collect()
    assert sum(r["count"] for r in found) == 16 * len(usable) and {r.vec_id for r in found} == set(usable)
