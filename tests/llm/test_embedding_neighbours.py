"""Links of embeddings against the cosines of all pairs."""

import numpy as np
import pytest

from flowpulse.llm import embedding_neighbours
from flowpulse.llm.embedding_neighbours import groups_of, near_embeddings


def plain_links(rows, cosine):
    def direction(vector):
        good = vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        padded = np.zeros(16)
        if good:
            padded[:len(vector)] = vector
        return padded / (np.linalg.norm(padded) or 1)

    keys = np.array([k for k, _ in rows])
    vectors = np.array([direction(v) for _, v in rows])
    one, two = np.nonzero(vectors @ vectors.T >= cosine)
    one, two = one[one != two], two[one != two]
    order = np.argsort(keys)
    rank = np.argsort(order)
    group = groups_of(rank[one], rank[two], len(rows))
    return {int(k): (int(n), int(keys[order][group[r]])) for k, n, r in zip(keys, np.bincount(one, minlength=len(rows)), rank)}


def made_up_rows():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    near = np.repeat(centres, 12, axis=0) + 0.18 * rng.standard_normal((720, 16))
    crowd = centres[0] + 0.02 * rng.standard_normal((300, 16))
    rows = [(int(k), v.astype(np.float32).tolist()) for k, v in zip(rng.permutation(1020) + 100, np.concatenate([near, crowd]))]
    same = rows[0][1]
    return rows + [(k, same) for k in range(2000, 2050)] + [
        (1, None), (2, []), (3, [0.0] * 16), (4, [float("nan")] + [1.0] * 15), (5, [None] + [1.0] * 15), (6, [float("inf")] + [1.0] * 15),
        (7, [2.0]), (8, [3.0, 0.0]), (9, [-2.0]), (10, [4 * x for x in same])]


@pytest.mark.parametrize("leaf, block", [(512, 2048), (20, 30)])
def test_links_are_those_of_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(embedding_neighbours, "LEAF", leaf)
    monkeypatch.setattr(embedding_neighbours, "BLOCK", block)
    rows = made_up_rows()
    table = spark.createDataFrame([(v, k, "") for k, v in rows], "embedding array<float>, vec_id long, Component string").repartition(3)
    got = {r.vec_id: (r.n_links, r.component) for r in near_embeddings(table, "vec_id", "embedding").collect()}
    expected = plain_links(rows, 0.95)
    assert got.keys() == expected.keys()
    assert all(got[k][0] <= expected[k][0] for k in got)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in expected.values())
    assert np.mean([got[k][1] == expected[k][1] for k in got]) > 0.98


def test_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(3, [1.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 0.1]), (5, [0.0, 2.0])], "vec_id long, v array<double>")
    got = sorted(near_embeddings(rows, "vec_id", "v").collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 1, 3), (3, 1, 3), (5, 1, 3), (None, 1, 3)]
    assert near_embeddings(rows.limit(0), "vec_id", "v").collect() == []
    nothing = near_embeddings(rows.limit(1).selectExpr("vec_id", "array(0D) as v"), "vec_id", "v").collect()
    assert [tuple(r) for r in nothing] == [(3, 0, 3)]
