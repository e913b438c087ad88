import random

import numpy as np
from pyspark.sql import functions as F

from caresift.llm import hard_negatives as module
from caresift.llm.hard_negatives import hard_negatives, product

SCHEMA = "vec_id bigint, label int, vector array<bigint>, rank string"


def brute_force(rows, is_anchor, least=80):
    first = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and None not in v:
            first[i] = min(first.get(i, (label, v)), (label, v))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i in filter(is_anchor, first):
        label, v = first[i]
        scored = sorted((-score(v, w), j, other == label) for j, (other, w) in first.items() if j != i)
        for s, j, _ in [x for x in scored if x[2]][:5]:
            inside = [(t, n) for t, n, same in scored if not same and least * -s <= 100 * -t <= 100 * -s]
            out |= {(i, j, rank, n, -s, -t) for rank, (t, n) in enumerate(inside[:5], 1)}
    return out


def test_product_is_exact_for_any_shape():
    rng = np.random.default_rng(0)
    for n, k, m in [(1, 1, 1), (17, 64, 33), (65, 31, 129), (40, 100, 40), (3, 70, 200), (0, 5, 4)]:
        a, b = rng.integers(-2**20, 2**20, (n, k)), rng.integers(-2**20, 2**20, (k, m))
        assert (product(a, b) == np.einsum("ik,kj->ij", a, b)).all()


def test_equals_brute_force_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_TILE", 10)
    monkeypatch.setattr(module, "CANDIDATE_TILE", 40)
    rnd = random.Random(1)
    rows = [(i, rnd.randrange(4) if i % 9 else None, [rnd.randint(-3, 5) for _ in range(rnd.choice([6, 6, 4]))]) for i in range(200)]
    rows += [(200 + i, 1, [2, 2, 2, 2, 2, 2]) for i in range(30)]  # many ties
    rows += [(None, 1, [1] * 6), (300, 1, None), (302, 2, []), (304, 2, [1, None]), (10, 0, [9] * 6), (10, 0, [9] * 6), (306, 99, [5] * 6)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 2 == 0).collect()]
    assert len(found) == len(set(found)) > 500 and set(found) == brute_force(rows, lambda i: i % 2 == 0)


def test_no_rows_or_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1], ""), (2, 1, [1], ""), (3, 2, [1], "")], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") > 5).count() == 0
    assert [tuple(r) for r in hard_negatives(one, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 1, 1)]
