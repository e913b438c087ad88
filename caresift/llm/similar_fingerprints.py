"""Group texts whose SimHash fingerprints differ in a few bits, by the generalised pigeonhole principle.

1. Texts with one fingerprint are one class; only classes are compared.
2. The 64 bits are dealt into four parts. Bits that tend to agree lie in one
   part, so that the other parts keep telling fingerprints apart.
3. Two fingerprints that differ in at most ``most`` bits are, for any limits
   that sum up to ``most`` - 3, within the limit in some part; a limit of -1
   skips a part. Each fingerprint gets its own limits by dynamic programming:
   those with the fewest expected candidates, from the counts of all part values.
4. Fingerprints are listed under the value of each part and looked up under all
   values within their limits. A list that grows too long is split by the bits
   that differ in it, four ways again, so no list has to be cut short.
5. Within a list all 64 bits are compared, and only a spanning tree of the links
   leaves it. Links are followed to the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresift.llm.fingerprints import BITS, fingerprint
from caresift.operators.components import connected_components
from caresift.session import stored

PARTS = 4
PART_BITS = BITS // PARTS
LONGEST_LIST = 2_048
MOST_LIMIT = 2  # a limit of 2 already looks up 137 values


def bit_columns(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The number that the given bits of each fingerprint form."""
    out = np.zeros(len(values), dtype=np.int64)
    for place, bit in enumerate(bits):
        out |= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return out


def correlated_parts(classes: DataFrame) -> list[list[int]]:
    """Deal the bits into parts; each part grows by the bit that agrees or disagrees most steadily with it."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["f"].to_numpy().view(np.uint8).reshape(-1, 8)
            votes = 2.0 * np.unpackbits(values, axis=1, bitorder="little") - 1
            total += votes.T @ votes
        yield pd.DataFrame({"place": np.arange(BITS * BITS), "total": total.ravel()})

    summed = classes.select("f").mapInPandas(moments, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    together = np.zeros(BITS * BITS)
    for place, total in summed.collect():  # one row for each pair of bits
        together[place] = abs(total)
    together = together.reshape(BITS, BITS)
    np.fill_diagonal(together, 0)
    left, parts = set(range(BITS)), []
    for _ in range(PARTS):
        rest = sorted(left)
        part = [rest[int(together[np.ix_(rest, rest)].max(axis=1).argmax())]]
        while len(part) < PART_BITS:
            rest = sorted(left - set(part))
            part.append(rest[int(together[np.ix_(rest, part)].sum(axis=1).argmax())])
        parts.append(sorted(part))
        left -= set(part)
    return parts


def near_counts(counts: np.ndarray) -> np.ndarray:
    """For each part value: how many fingerprints have a value within 0, 1 and 2 bits of it there."""
    exactly = [counts.astype(np.int64), *[np.zeros(len(counts), np.int64) for _ in range(MOST_LIMIT)]]
    values = np.arange(len(counts))
    for bit in range(PART_BITS):
        flipped = values ^ (1 << bit)
        for r in range(MOST_LIMIT, 0, -1):
            exactly[r] = exactly[r] + exactly[r - 1][flipped] if bit else exactly[r - 1][flipped].copy()
    return np.cumsum(exactly, axis=0)


def cheapest_limits(costs: np.ndarray, most: int) -> np.ndarray:
    """Limits from -1 up for each fingerprint and part, with the lowest sum of ``costs`` (part, limit, fingerprint)."""
    units, n = most + 1, costs.shape[2]
    best = np.full((units + 1, n), np.inf)
    best[0] = 0
    choices = []
    for part in costs:
        new, chosen = best.copy(), np.zeros((units + 1, n), dtype=np.int8)
        for total in range(1, units + 1):
            for own in range(1, min(total, len(part)) + 1):
                cost = best[total - own] + part[own - 1]
                better = cost < new[total]
                new[total][better], chosen[total][better] = cost[better], own
        best = new
        choices.append(chosen)
    limits, left = np.zeros((len(costs), n), dtype=np.int64), np.full(n, units)
    for k in range(len(costs) - 1, -1, -1):
        own = choices[k][left, np.arange(n)]
        limits[k], left = own - 1, left - own
    return limits


def flips(limit: int) -> np.ndarray:
    """The masks that change 1 to ``limit`` bits of a part value."""
    return np.array([sum(1 << b for b in bits) for r in range(1, limit + 1) for bits in combinations(range(PART_BITS), r)],
                    dtype=np.int64)


def listed(classes: DataFrame, most: int) -> DataFrame:
    """(mask, value, f, node, listed, asks): the lists that each fingerprint is on or is looked up in."""
    parts = correlated_parts(classes)

    def own_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["f"].to_numpy().view(np.uint64)
            yield pd.DataFrame({"value": np.concatenate([(k << PART_BITS) | bit_columns(values, p) for k, p in enumerate(parts)])})

    tally = np.zeros(PARTS << PART_BITS, dtype=np.int64)
    found = classes.select("f").mapInPandas(own_values, "value bigint").groupBy("value").count().toPandas()  # 4 x 65,536 at most
    tally[found["value"].to_numpy(dtype=np.int64)] = found["count"].to_numpy()
    near = np.stack([near_counts(c) for c in tally.reshape(PARTS, -1)])
    masks = [sum(1 << b for b in p) for p in parts]
    changes = [flips(limit) for limit in range(MOST_LIMIT + 1)]

    def spread(values: np.ndarray, part: list[int]) -> np.ndarray:
        """Put the bits of part values back to their places in a fingerprint."""
        out = np.zeros(len(values), dtype=np.uint64)
        for place, bit in enumerate(part):
            out |= ((values >> place) & 1).astype(np.uint64) << np.uint64(bit)
        return out.view(np.int64)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            f, node = batch["f"].to_numpy(), batch["node"].to_numpy()
            own = [bit_columns(f.view(np.uint64), p) for p in parts]
            costs = np.stack([near[k][:, own[k]] + np.array([[len(c) + 1] for c in changes]) for k in range(PARTS)]).astype(float)
            limits = cheapest_limits(costs, most)
            for k, part in enumerate(parts):
                mask = np.int64(np.uint64(masks[k]).view(np.int64))
                yield pd.DataFrame({"mask": mask, "value": spread(own[k], part), "f": f, "node": node, "listed": True,
                                    "asks": limits[k] >= 0})
                for limit in range(1, MOST_LIMIT + 1):
                    some = np.flatnonzero(limits[k] == limit)
                    if len(some):
                        wanted = (own[k][some, None] ^ changes[limit]).ravel()
                        again = np.repeat(some, len(changes[limit]))
                        yield pd.DataFrame({"mask": mask, "value": spread(wanted, part), "f": f[again], "node": node[again],
                                            "listed": False, "asks": True})

    return classes.select("f", "node").mapInPandas(
        keys, "mask bigint, value bigint, f bigint, node bigint, listed boolean, asks boolean")


def splitting_masks(ones: pd.Series, sizes: pd.Series, ways: int) -> list[list[int]]:
    """Deal the bits that differ within each list evenly: those that halve it first, ever rarer ones after them."""
    out = []
    for count, size in zip(ones, sizes):
        bits = sorted((abs(2 * int(n) - size), b) for b, n in enumerate(count) if 0 < n < size)
        masks = [sum(1 << b for _, b in bits[k::ways]) for k in range(ways)]
        out.append(np.array(masks, dtype=np.uint64).view(np.int64).tolist())
    return out


def smaller_lists(crowded: DataFrame, most: int) -> DataFrame:
    """Split each list ``most`` + 1 ways, each time by some of the bits that differ in it; one way keeps a linked pair together."""

    @F.pandas_udf("array<bigint>")
    def masks(ones: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(splitting_masks(ones, sizes, most + 1))

    free = F.col("f").bitwiseAND(F.bitwise_not("mask"))
    ones = F.array(*[F.sum(F.shiftrightunsigned(free, b).bitwiseAND(F.lit(1))) for b in range(BITS)])
    splits = stored(crowded.groupBy("mask", "value").agg(ones.alias("ones"), F.count(F.lit(1)).alias("size"))
                    .select("mask", "value", F.explode(masks("ones", "size")).alias("more")))
    return crowded.join(splits, ["mask", "value"]).select(
        F.col("mask").bitwiseOR(F.col("more")).alias("mask"),
        F.col("value").bitwiseOR(F.col("f").bitwiseAND(F.col("more"))).alias("value"), "f", "node", "listed", "asks")


def tree_links(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links that connect what is linked within each list; ``rows`` holds whole lists, one after the other."""
    f, node = rows["f"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    has, asks = rows["listed"].to_numpy(), rows["asks"].to_numpy()
    mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
    a, b, at = [], [], np.arange(len(f))
    for step in range(1, len(f)):
        at = at[at + step < len(f)]
        at = at[(mask[at] == mask[at + step]) & (value[at] == value[at + step])]
        if not len(at):
            break
        other = at + step
        near = (np.bitwise_count(f[at] ^ f[other]) <= most) & ((has[at] & asks[other]) | (has[other] & asks[at]))
        a.append(at[near])
        b.append(other[near])
    if not a:
        return pd.DataFrame({"a": node[:0], "b": node[:0]})
    a, b = np.concatenate(a), np.concatenate(b)
    # A list's links lead to its first linked row; a row without links leads to itself.
    first, before = np.arange(len(f)), None
    while before is None or (first != before).any():
        before = first.copy()
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
    linked = np.flatnonzero(node[first] != node)
    return pd.DataFrame({"a": node[linked], "b": node[first[linked]]})


def near_links(classes: DataFrame, most: int) -> DataFrame:
    """(a, b): links between the nodes of fingerprints at most ``most`` bits apart, enough to connect all that are."""
    waiting, links = stored(listed(classes, most)), None
    while True:
        sizes = stored(waiting.groupBy("mask", "value").agg(
            F.count(F.lit(1)).alias("size"), F.max("asks").alias("asked"), F.max("listed").alias("held"))
            .filter("size > 1 AND asked AND held").select("mask", "value", "size"))
        open_lists = waiting.join(sizes, ["mask", "value"])
        ready = open_lists.filter(F.col("size") <= LONGEST_LIST).drop("size")

        def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            kept = None  # the last list of a batch may go on in the next one
            for batch in batches:
                batch = batch if kept is None else pd.concat((kept, batch), ignore_index=True)
                last = (batch["mask"] == batch["mask"].iloc[-1]) & (batch["value"] == batch["value"].iloc[-1])
                kept = batch[last]
                yield tree_links(batch[~last], most)
            if kept is not None:
                yield tree_links(kept, most)

        found = (ready.repartition("mask", "value").sortWithinPartitions("mask", "value")
                 .mapInPandas(compared, "a bigint, b bigint"))
        found = stored(found)
        links = found if links is None else links.unionByName(found)
        crowded = open_lists.filter(F.col("size") > LONGEST_LIST).drop("size")
        if sizes.filter(F.col("size") > LONGEST_LIST).isEmpty():
            return links
        waiting = stored(smaller_lists(crowded, most))


def fingerprint_groups(docs: DataFrame, width: int = 3, most: int = 3, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Texts are linked if their fingerprints over ``width``-word shingles differ
    in ``most`` bits or fewer, which must be 3 or more. ``component_id`` is the
    smallest id reachable over links. Texts without words, null ones included,
    share the fingerprint 0 and are linked like any other. Rows that repeat an id
    are one document: a link of one counts for all. A row without id links
    nothing and gets a null component_id. Other columns of ``docs`` are ignored.
    """
    signed = stored(docs.select(F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), width).alias("f")))
    with_id = signed.filter("doc_id IS NOT NULL")
    classes = stored(with_id.groupBy("f").agg(F.min("doc_id").alias("node")))
    texts = with_id.groupBy("doc_id").agg(F.min("f").alias("low"), F.max("f").alias("high")).filter("low <> high")
    repeated = (with_id.join(texts.select("doc_id"), "doc_id", "left_semi").join(classes, "f")
                .select(F.col("doc_id").alias("a"), F.col("node").alias("b")).filter("a <> b"))
    components = connected_components(near_links(classes, most).unionByName(repeated))
    grouped = stored(classes.join(components, "node", "left").select("f", F.coalesce("component", "node").alias("component_id")))
    return (signed.join(grouped, "f", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
