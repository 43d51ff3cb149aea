"""Blocked matching against plain NumPy over every pair (vectors made up for the test)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from reelspark.operators import blockmatches
from reelspark.operators.blockmatches import best_matches


def table(spark, vectors, extra=None):
    rows = [(int(i), [float(x) for x in v], *([extra[i]] if extra else [])) for i, v in vectors.items()]
    return spark.createDataFrame(rows, "id long, values array<float>" + (", skip array<long>" if extra else ""))


def found_lists(found):
    lists = defaultdict(list)
    for x in sorted(found.collect(), key=lambda x: (x.id, -x.score, x.other_id)):
        lists[x.id].append((x.other_id, x.score))
    return lists


@pytest.mark.parametrize("k", [None, 4])
def test_alike_vectors_over_several_groups(spark, k):
    r = np.random.default_rng(1)
    vectors = {i * 3: v.astype(np.float32) for i, v in enumerate(r.normal(size=(150, 5)))}
    vectors[30] = vectors[3] * 2
    found = best_matches(table(spark, vectors), k=k, threshold=0.6, block_rows=8, group_rows=24)
    assert found.rdd.getNumPartitions() == 19  # each block passes every group once, not every other block
    lists = found_lists(found)
    unit = {i: v.astype(float) / np.linalg.norm(v.astype(float)) for i, v in vectors.items()}
    for i, v in unit.items():
        alike = sorted((-round(float(v @ w), 6), j) for j, w in unit.items() if j != i)
        expected = [(j, -s) for s, j in alike if -s > 0.6][:k]
        assert [j for j, _ in lists[i]] == [j for j, _ in expected]
        assert [s for _, s in lists[i]] == pytest.approx([s for _, s in expected], abs=1e-9)


def test_best_products_leave_out_what_a_query_skips(spark):
    r = np.random.default_rng(2)
    films = {i: v.astype(np.float32) * (1 + i % 7) for i, v in enumerate(r.normal(size=(90, 4)))}
    films.update({i: films[5] for i in (91, 95, 93)})  # equal products, in order of id
    users = {i: v.astype(np.float32) for i, v in enumerate(r.normal(size=(40, 4)))}
    skip = {i: [int(x) for x in r.choice(96, r.integers(0, 60), replace=False)] for i in users}
    found = best_matches(table(spark, users, skip), table(spark, films), 6, 0.0, cosine=False, block_rows=8, group_rows=16)
    ranks = defaultdict(list)
    for x in sorted(found.collect()):
        ranks[x.id].append((x.rank, x.other_id))
    for i, u in users.items():
        best = sorted((-np.float32((u.astype(float) * f.astype(float)).sum()), j) for j, f in films.items() if j not in skip[i])
        assert ranks[i] == list(enumerate([j for s, j in best if s < 0][:6], 1))


def test_large_tables_pass_by_few_groups_and_ties_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(blockmatches, "PASSED_CELLS", 1500)
    r = np.random.default_rng(3)
    # Half of the vectors point the same way, so that their cosines are all 1.
    vectors = {int(i): (r.normal(size=5) if i % 2 else np.ones(5) * (1 + i % 3)).astype(np.float32) for i in r.permutation(300)}
    found = best_matches(table(spark, vectors), k=3, threshold=0.2, block_rows=4)
    assert found.rdd.getNumPartitions() == 8  # 24 copies of every vector would be shuffled otherwise
    lists = found_lists(found)
    unit = {i: v.astype(float) / np.linalg.norm(v.astype(float)) for i, v in vectors.items()}
    for i, v in unit.items():
        alike = sorted((-round(float(v @ w), 6), j) for j, w in unit.items() if j != i)
        assert [j for j, _ in lists[i]] == [j for s, j in alike if -s > 0.2][:3]


def test_queries_are_not_multiplied_with_blocks_that_point_elsewhere(monkeypatch):
    r = np.random.default_rng(4)

    def rows(vectors):
        none = np.empty(0, np.int64)
        return {"ids": np.arange(len(vectors)), "values": vectors.astype(np.float32).ravel(), "places": none, "skip": none,
                "sizes": np.zeros(len(vectors), np.int64), "skips": np.zeros(len(vectors), np.int64)}

    block = np.array([4.0, 0, 0, 0]) + r.normal(size=(50, 4)) * 0.05
    queries = np.concatenate([np.eye(4)[:1], np.eye(4)[1:2], r.normal(size=(40, 4))])
    group = blockmatches.MatchGroup([rows(queries)], 4, 3, 1.0, False, False)
    multiplied = []
    products = group._products
    monkeypatch.setattr(group, "_products", lambda tile, across: multiplied.extend(tile[:, :-1]) or products(tile, across))
    list(group.meet(blockmatches.BlockVectors([rows(block)], 4, False)))
    scored = {tuple(row) for row in np.array(multiplied)}
    best = (queries @ block.T).max(axis=1)
    asked = np.array([tuple(q) in scored for q in queries.astype(np.float32)])
    assert asked[best > 1].all()  # none that can match is left out
    assert not asked[best < 0.5].any()  # their lengths alone would allow scores up to 4 and more
