import numpy as np
import pytest
from pyspark.sql import functions as F

from caresift.llm import top_k_search
from caresift.llm.top_k_search import dual_search, top_k


def brute_force(rows, queries, k):
    out = set()
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and None not in v}
    for q, v in {(i, tuple(v)) for i, v in queries if i is not None and v and None not in v}:
        best = sorted((-sum(a * b for a, b in zip(v, x)), i) for i, x in usable if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def found(spark, rows, queries, k=5):
    frame = lambda r: spark.createDataFrame([(*x, 7) for x in r], "vec_id bigint, vector array<bigint>, score int")
    out = top_k(frame(rows), frame(queries), k).collect()
    assert len(out) == len({(r.query_id, r["rank"]) for r in out})
    return {tuple(r) for r in out}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(0)
    middle = rng.integers(-100, 100, (6, 8))
    rows = [(i, [int(x) for x in middle[i % 6] + rng.integers(-9, 9, 8)]) for i in range(900)]
    rows += [(1000 + i, [100] * 8) for i in range(300)] + [(3000, None), (None, [1] * 8), (3001, [1, None]), (3002, [50, 60]), (3002, [50, 60]), (3003, [])]
    queries = rows[::20] + [(3002, [50, 60]), (9999, [0] * 8)]
    assert found(spark, rows, queries) == brute_force(rows, queries, 5)


def test_few_or_no_vectors(spark):
    assert found(spark, [(1, [1, 2]), (2, [3, 4])], [(1, [1, 2])]) == {(1, 1, 2, 11)}
    assert found(spark, [], [(1, [1, 2])]) == found(spark, [(1, [1, 2])], []) == set()


@pytest.mark.parametrize("spread", [1, 1000])
def test_search_of_one_block(spread):
    rng = np.random.default_rng(spread)
    points = (rng.normal(0, spread, (40, 16))[rng.integers(0, 40, 3000)] + rng.normal(0, 5, (3000, 16))).round()
    ids = rng.permutation(3000)
    scores, got = dual_search(points[:200], ids[:200], np.full(200, -np.inf), points, ids, 5)
    full = points[:200] @ points.T
    full[np.arange(200), np.arange(200)] = -np.inf
    assert (scores == -np.sort(-full, axis=1)[:, :5]).all()
    assert (np.lexsort((np.broadcast_to(ids, full.shape), -full), axis=1)[:, :5] == np.argsort(ids)[got]).all()
