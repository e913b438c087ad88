import random

from caresift.operators.components import connected_components
from caresift.session import stored


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found | {c: c for c in found.values()}


def test_random_graph_equals_union_find(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(600), rnd.randrange(600)) for _ in range(420)] + [(3, None), (None, None), (9, 9), (1, 2), (2, 1)]
    assert components(spark, links) == union_find(links)


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    assert set(components(spark, list(zip(order, order[1:]))).values()) == {0}


def test_hub_and_no_links(spark):
    assert set(components(spark, [(500, i) for i in range(1000)]).values()) == {0}
    assert components(spark, [(1, 1)]) == {}


def test_finished_components_leave_the_later_rounds(spark, monkeypatch):
    sizes = []

    def watched(df):
        table = stored(df)
        sizes.append(table.count())
        return table

    monkeypatch.setattr("caresift.operators.components.stored", watched)
    pairs = [(10_000 + 2 * i, 10_001 + 2 * i) for i in range(1000)]
    chain = [(i, i + 1) for i in range(60)]
    found = connected_components(spark.createDataFrame(pairs + chain, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {b: a for a, b in pairs} | {i: 0 for i in range(1, 61)}
    assert sum(size >= 1000 for size in sizes) == 2  # the links at the start and all components at the end
