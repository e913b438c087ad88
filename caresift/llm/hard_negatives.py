"""Mine hard negatives: vectors of another label that score almost as high with an anchor as a positive does.

Anchors and candidates meet in tiles of whole numbers, which Strassen's
recursion multiplies: seven half-sized products instead of eight, uneven sides
filled up by zeros. All additions are exact. Each tile keeps the best few
positives of every anchor, and these short lists merge to the best overall. They
set a window of scores for each positive; a second pass over the tiles keeps the
best negatives in each window and merges them the same way.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresift.session import stored

ANCHOR_TILE = 1_024
CANDIDATE_TILE = 4_096
LEAF = 16  # below this many columns halving costs more additions than it saves products
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's recursion."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        out = np.zeros((n, m), dtype=np.int64)
        for i in range(k):
            out += a[:, i, None] * b[i]
        return out
    if n % 2 or k % 2 or m % 2:
        return product(np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2))))[:n, :m]
    (a11, a12), (a21, a22) = (np.split(x, 2, axis=1) for x in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(x, 2, axis=1) for x in np.split(b, 2))
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores in each row; of equal ones the first columns."""
    width = scores.shape[1]
    ordered = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), NONE)
    if k < width:
        at = np.argpartition(ordered, width - k, axis=1)[:, width - k:]
    else:
        at = np.broadcast_to(np.arange(width), ordered.shape)
    row, place = np.nonzero(np.take_along_axis(ordered, at, 1) != NONE)
    return row, at[row, place]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up by zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "vector") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors are arrays of whole numbers and scores their inner products, which
    must stay below 2**48. An anchor's positives are the ``positives`` other rows
    of its label that score highest with it. For each of them, the ``negatives``
    highest rows of other labels follow that reach ``least_percent`` of its
    score without exceeding it. Ties go to the smaller id. ``is_anchor`` is a
    condition on the columns of ``rows``. Rows without id or label, and vectors
    that are null, empty or hold a null, take no part. Rows that repeat an id
    are one: the first by label, then by vector. Shorter vectors count as filled
    up by zeros.
    """
    named = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"),
                        F.col(vector_column).cast("array<bigint>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
                          & ~F.exists("v", lambda x: x.isNull()))
    table = stored(usable.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*"))
    size, anchors, width = table.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("v"))).first()
    anchor_tiles, tiles = -(-anchors // ANCHOR_TILE) or 1, -(-size // CANDIDATE_TILE) or 1

    def tiled(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        """Deal rows over their own tiles, and copy each to every tile of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_tiles)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))))

    candidates = tiled(table.drop("anchor"), "tile", tiles, "anchor_tile", anchor_tiles).select(
        *[F.col(c).alias(f"other_{c}") for c in ("id", "label", "v", "anchor_tile", "tile")])

    def meet(asked: DataFrame, keep: Callable, schema: str) -> DataFrame:
        def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            if some.empty or others.empty:
                return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
            others = others.sort_values("other_id", ignore_index=True)
            scores = product(_matrix(some["v"], width), _matrix(others["other_v"], width).T)
            same = some["label"].to_numpy()[:, None] == others["other_label"].to_numpy()
            return keep(some, others["other_id"].to_numpy(), scores, same)

        left = tiled(asked, "anchor_tile", anchor_tiles, "tile", tiles).groupBy("anchor_tile", "tile")
        return left.cogroup(candidates.groupBy("other_anchor_tile", "other_tile")).applyInPandas(compare, schema)

    def best_positives(some: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> pd.DataFrame:
        own = some["id"].to_numpy()
        row, at = best_columns(scores, same & (own[:, None] != ids), positives)
        return pd.DataFrame({"anchor_id": own[row], "positive_id": ids[at], "positive_score": scores[row, at]})

    def best_negatives(some: pd.DataFrame, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> pd.DataFrame:
        found, own, windows = [], some["id"].to_numpy(), some["positives"].tolist()
        for k in range(max(map(len, windows))):
            has = np.array([len(w) > k for w in windows])
            positive = np.array([w[k]["positive_id"] if len(w) > k else 0 for w in windows])
            limit = np.array([w[k]["positive_score"] if len(w) > k else 0 for w in windows])
            inside = (100 * scores >= (least_percent * limit)[:, None]) & (scores <= limit[:, None])
            row, at = best_columns(scores, inside & ~same & has[:, None], negatives)
            found.append(pd.DataFrame({"anchor_id": own[row], "positive_id": positive[row], "positive_score": limit[row],
                                       "negative_id": ids[at], "negative_score": scores[row, at]}))
        return pd.concat(found, ignore_index=True)

    def merged(df: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return df.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    asked = table.filter("anchor").drop("anchor")
    near = merged(meet(asked, best_positives, "anchor_id bigint, positive_id bigint, positive_score bigint"),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    windows = stored(near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = meet(asked.join(windows, "id"), best_negatives, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                                            "negative_id bigint, negative_score bigint")
    return merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
