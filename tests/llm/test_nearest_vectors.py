"""Exact search over vectors that lie in clusters: right results, and most pairs never scored."""

import numpy as np

from sluice.llm import topk


def clustered(rng, clusters, each, width=8):
    centres = rng.integers(-4000, 4000, (clusters, width))
    return (centres[:, None] + rng.integers(-40, 40, (clusters, each, width))).reshape(-1, width)


def best_by_brute_force(vectors, query, k):
    score = vectors @ vectors[query]
    return [(i, -s) for s, i in sorted((-score[i], i) for i in range(len(vectors)) if i != query)[:k]]


def test_both_trees_are_pruned(monkeypatch):
    vectors = clustered(np.random.default_rng(1), 20, 500)
    asked = np.arange(0, len(vectors), 10)
    scored, merge = [], topk._merge
    monkeypatch.setattr(topk, "_merge", lambda *a: (scored.append(len(a[2]) * len(a[7])), merge(*a)))
    scores, ids = topk.search(vectors[asked].astype(float), asked, vectors.astype(float), np.arange(len(vectors)), 5)
    assert sum(scored) < 0.3 * len(asked) * len(vectors)
    for at, query in enumerate(asked):
        assert list(zip(ids[at], scores[at])) == best_by_brute_force(vectors, query, 5)


def test_many_cells_give_the_exact_best(spark, monkeypatch):
    monkeypatch.setattr(topk, "DATA_BLOCK", 100)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    met, found_in = [], topk._found_in
    monkeypatch.setattr(topk, "_found_in", lambda meetings, *a: (met.append(meetings), found_in(meetings, *a))[1])
    vectors = clustered(np.random.default_rng(2), 12, 100)
    vectors[300:700] = vectors[3]  # a third of the rows are copies
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), topk.F.col("vec_id") % 20 == 0, 5).collect()
    assert len(found) == 5 * 60
    for query in range(0, len(vectors), 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[1:] for r in own] == best_by_brute_force(vectors, query, 5)
    assert (met[0] | met[1]).mean() < 0.7


def test_repeated_rows_and_tables_without_queries(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (1, [3]), (2, None), (None, [1]), (3, [0, 1, 7])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(vectors, topk.F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 3), (1, 3), (3, 2)]
    assert topk.top_k(vectors, topk.F.col("vec_id") == 9).count() == 0
    assert topk.top_k(vectors.limit(0), topk.F.col("vec_id") == 0).count() == 0
