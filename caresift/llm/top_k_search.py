"""Exact search for the stored vectors with the highest inner products, by two cover trees.

A coarse tree over a bounded sample of vectors assigns every vector and every
query to a node. From each node's covering radius follows the highest score
that any of its vectors can reach with any query of another node. A pair of
nodes is dropped if that lies below the kth score that all queries of the group
are already sure of. What remains meets in blocks of bounded size. There each
side becomes a cover tree of its own, and the same test prunes pairs of their
nodes ever further down.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caresift.session import stored

SAMPLE_VECTORS = 2_048
NODES = 64
QUERY_BLOCK = 4_096
VECTOR_BLOCK = 8_192
LEAF = 64
FAN_OUT = 8


@dataclass
class Node:
    """Points ``members`` around ``center``, none farther than ``radius``."""

    members: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=1))


def spread_centers(points: np.ndarray, most: int, shrink: float = 0.0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Points far from one another, until they cover all within ``shrink`` of the first radius.

    Also gives each point's nearest center and its distance.
    """
    chosen = [0]
    near, owner = distances(points, points[0]), np.zeros(len(points), dtype=np.int64)
    goal = shrink * near.max()
    while len(chosen) < most and near.max() > goal:
        chosen.append(int(near.argmax()))
        far = distances(points, points[chosen[-1]])
        closer = far < near
        near[closer], owner[closer] = far[closer], len(chosen) - 1
    return chosen, owner, near


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    node = Node(members, own[0], float(distances(own, own[0]).max()))
    if len(members) > LEAF and node.radius > 0:
        _, owner, _ = spread_centers(own, FAN_OUT, 0.5)
        node.children = [cover_tree(points, members[owner == k]) for k in range(owner.max() + 1)]
    return node


def highest_score(a: Node, b: Node) -> float:
    """No point of ``a`` has a higher inner product with a point of ``b``."""
    bound = (a.center @ b.center + a.radius * np.linalg.norm(b.center) + b.radius * np.linalg.norm(a.center)
             + a.radius * b.radius)
    return bound + 1e-9 * abs(bound) + 1e-6  # rounding never prunes


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row of a matrix, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def dual_search(queries: np.ndarray, query_ids: np.ndarray, sure: np.ndarray, points: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` points of each query other than itself: scores (-inf where there are fewer) and ids.

    ``sure`` holds scores that each query's kth best is known to reach.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    left, right = cover_tree(queries), cover_tree(points)
    waiting = [(-highest_score(left, right), 0, left, right)]
    made = 0
    while waiting:
        bound, _, a, b = heapq.heappop(waiting)
        if -bound < np.maximum(scores[a.members, -1], sure[a.members]).min():
            continue
        if a.children or b.children:
            split = (a.children or [a], [b]) if a.children and (a.radius >= b.radius or not b.children) else ([a], b.children)
            for x in split[0]:
                for y in split[1]:
                    made += 1
                    heapq.heappush(waiting, (-highest_score(x, y), made, x, y))
            continue
        product = queries[a.members] @ points[b.members].T
        product[query_ids[a.members][:, None] == ids[b.members]] = -np.inf
        scores[a.members], found[a.members] = best_rows(
            np.concatenate((scores[a.members], product), axis=1),
            np.concatenate((found[a.members], np.broadcast_to(ids[b.members], product.shape)), axis=1), k)
    return scores, found


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up by zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(float)
    return np.array([np.pad(np.asarray(v, dtype=float), (0, width - len(v))) for v in vectors])


def _blocks(counts: dict[int, int], order: list[int]) -> dict[int, tuple[int, int]]:
    """Where each node's rows start when nodes lie side by side in tree order, and how many they are."""
    start, places = 0, {}
    for node in order:
        if counts.get(node):
            places[node] = (start, counts[node])
            start += counts[node]
    return places


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for each query, its own id excepted.

    Vectors are arrays of whole numbers. Ties go to the smaller id. Null
    vectors and those with null elements take no part, nor do rows without id.
    Shorter vectors count as filled up by zeros. Scores must stay below 2**53.
    Rows that repeat an id and a vector count once. An empty table on either
    side gives no rows.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<bigint>").alias("v"))
        return df.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())
                         & (F.size("v") > 0)).distinct()

    # Of equal vectors only the k + 1 smallest ids can be among any query's best, so a vector that
    # very many rows share leaves a few rows. Spark applies the limit before it shuffles.
    copies = Window.partitionBy("v").orderBy("id")
    rows = usable(vectors).withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1).drop("n")
    wanted = usable(queries)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()
    width = max((r[0] or 0 for r in rows.select("v").union(wanted.select("v")).agg(F.max(F.size("v"))).collect()), default=0)
    if sample.empty or not width:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    known, known_ids = matrix(sample["v"], width), sample["id"].to_numpy()
    chosen, _, _ = spread_centers(known, NODES)
    centers = known[chosen]

    def leaves(node: Node) -> list[int]:
        return [i for c in node.children for i in leaves(c)] if node.children else node.members.tolist()

    order = leaves(cover_tree(centers))

    @F.pandas_udf("struct<node:int,far:double,sure:double>")
    def assign(ids: pd.Series, v: pd.Series) -> pd.DataFrame:
        x = matrix(v, width)
        squared = (x ** 2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers ** 2).sum(axis=1)
        node = squared.argmin(axis=1)
        scores = x @ known.T
        scores[ids.to_numpy()[:, None] == known_ids] = -np.inf
        sure = np.partition(scores, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(x), -np.inf)
        return pd.DataFrame({"node": node, "far": np.sqrt(((x - centers[node]) ** 2).sum(axis=1)), "sure": sure})

    def placed(df: DataFrame) -> tuple[DataFrame, dict]:
        df = stored(df.select("id", "v", assign("id", "v").alias("a")).select("id", "v", "a.*"))
        stats = df.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"), F.min("sure").alias("sure"))
        return df, {r["node"]: r for r in stats.collect()}  # one row per node

    data, data_nodes = placed(rows)
    asked, query_nodes = placed(wanted)

    def with_block(df: DataFrame, nodes: dict, size: int, name: str) -> tuple[DataFrame, dict[int, range]]:
        places = _blocks({n: r["n"] for n, r in nodes.items()}, order)
        table = spark.createDataFrame([(n, *p) for n, p in places.items()] or [(-1, 0, 1)], "node int, start bigint, n bigint")
        spot = F.col("start") + F.pmod(F.xxhash64("id"), F.col("n"))
        return (df.join(F.broadcast(table), "node").withColumn(name, F.floor(spot / size)).drop("start", "n"),
                {n: range(s // size, (s + c - 1) // size + 1) for n, (s, c) in places.items()})

    data, data_blocks = with_block(data, data_nodes, VECTOR_BLOCK, "data_block")
    asked, query_blocks = with_block(asked, query_nodes, QUERY_BLOCK, "query_block")
    ball = lambda n, r: Node(np.empty(0), centers[n], r["far"] * (1 + 1e-9))
    needed = {(d, block) for q, query in query_nodes.items() for d, vector in data_nodes.items()
              if highest_score(ball(q, query), ball(d, vector)) >= query["sure"] for block in query_blocks[q]}
    meetings = {(block, at) for d, block in needed for at in data_blocks[d]}
    table = lambda pairs, schema: F.broadcast(spark.createDataFrame(sorted(pairs), schema))  # nodes times blocks
    data = data.join(table(needed, "node int, query_block bigint"), "node").select("query_block", "data_block", "id", "v")
    asked = asked.join(table(meetings, "query_block bigint, data_block bigint"), "query_block").select(
        "query_block", "data_block", "id", "v", "sure")

    def meet(some: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if some.empty or points.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = some["id"].to_numpy()
        scores, found = dual_search(matrix(some["v"], width), ids, some["sure"].to_numpy(),
                                    matrix(points["v"], width), points["id"].to_numpy(), k)
        real = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(ids, real.sum(axis=1)), "vec_id": found[real],
                             "score": scores[real].astype(np.int64)})

    pairs = asked.groupBy("query_block", "data_block").cogroup(data.groupBy("query_block", "data_block")).applyInPandas(
        meet, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
