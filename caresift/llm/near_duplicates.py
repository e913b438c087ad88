"""Group near-duplicate texts: SuperMinHash signatures, banding, exact confirmation, connected groups.

1. Every text becomes a set of word shingles and a SuperMinHash signature.
   Each shingle ranks all signature slots by a permutation of its own, and the
   j-th ranked slot gets a value in [j, j + 1). Once every slot of a text holds
   a value below j, later ranks cannot change it and the work stops.
2. Texts with equal sets form one class, and only its lowest id goes on. A
   text copied any number of times so costs one row per copy.
3. Bands of slots put classes into buckets. Each member is compared with the
   bucket's most central one. A bucket of near copies of one text costs one
   comparison per member, and no bucket is capped.
4. Buckets that this leaves in several groups may hide links between other
   members. Similar texts must share one of their rarest shingles, so these
   members meet again under each of those. In a large group of near copies the
   common shingles are frequent, and only members that share a difference meet.
   Where many do, sixteen members are compared with the rest first, and then
   sixteen times as many each round, until all are compared or grouped.
5. A comparison intersects the shingle sets of the two full texts. The text that
   many are compared with stays, and each of the others travels to it once. Texts
   take less room than their shingle sets, which are built where two texts meet.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresift.llm.batches import text_slices
from caresift.llm.shingles import mixed, shingle_sets
from caresift.operators.components import connected_components
from caresift.session import stored

SLOTS = 97  # a prime, so that a linear map over the slots is a permutation
BANDS = 24
BAND_SLOTS = 4
FIRST_MEMBERS = 16
BROADCAST_BYTES = 32_000_000
SIGNATURE = "struct<shingles:bigint,digest:binary,bands:array<bigint>>"


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """A row of ``slots`` values per set; the share of equal slots estimates the sets' similarity."""
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    values = np.full(len(sets) * slots, np.uint64(2**63))
    element = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    seed = mixed(element ^ np.uint64(0xD1B54A32D192ED03))
    step = np.uint64(1) + seed % np.uint64(slots - 1)
    slot = (seed >> np.uint64(32)) % np.uint64(slots)
    for rank in range(slots):
        if not len(element):
            break
        # The value's integer part is the rank, its fraction is random.
        value = (np.uint64(rank) << np.uint64(40)) | (mixed(element + np.uint64(rank + 1)) >> np.uint64(24))
        np.minimum.at(values, owner * slots + slot.astype(np.int64), value)
        unsettled = values.reshape(-1, slots).max(axis=1) >= np.uint64((rank + 1) << 40)
        keep = unsettled[owner]
        element, owner, step = element[keep], owner[keep], step[keep]
        slot = (slot[keep] + step) % np.uint64(slots)
    return values.reshape(len(sets), slots)


def band_keys(values: np.ndarray, bands: int = BANDS, width: int = BAND_SLOTS) -> np.ndarray:
    keys = []
    for band in range(bands):
        key = np.full(len(values), np.uint64(band + 1))
        for k in range(width):
            key = mixed(key ^ values[:, band * width + k])
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def signature(text: Column, width: int) -> Column:
    """Shingle count, digest of the shingle set and band keys; the last two are null for a text without words."""

    @F.pandas_udf(SIGNATURE)
    def sign(texts: pd.Series) -> pd.DataFrame:
        texts, frames = texts.fillna("").tolist(), []
        for a, b in text_slices(texts):
            sets = shingle_sets(texts[a:b], width)
            bands = band_keys(super_minhash(sets))
            frames.append(pd.DataFrame({
                "shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [k if len(s) else None for s, k in zip(sets, bands)]}))
        return pd.concat(frames, ignore_index=True)

    return sign(text)


def shingle_array(text: Column, width: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        return pd.Series([s.view(np.int64) for a, b in text_slices(texts) for s in shingle_sets(texts[a:b], width)])

    return shingles(text)


def similar(first: Column, second: Column, width: int, percent: int) -> Column:
    """Whether the shingle sets of two texts overlap by ``percent`` or more."""

    @F.pandas_udf("boolean")
    def compare(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
        firsts, out = firsts.tolist(), []
        for a, b in text_slices(firsts):
            # Many pairs share their second text, whose set is built once.
            place, distinct = pd.factorize(seconds[a:b])
            known = shingle_sets(distinct.tolist(), width)
            for one, k in zip(shingle_sets(firsts[a:b], width), place):
                common = len(np.intersect1d(one, known[k], assume_unique=True))
                out.append(100 * common >= percent * (len(one) + len(known[k]) - common))
        return pd.Series(out, dtype=bool)

    return compare(first, second)


def _list_of_ids(ids: DataFrame) -> DataFrame:
    """Send a list to every executor while it is short enough; the texts it is joined to then stay where they are."""
    return F.broadcast(ids) if 32 * ids.count() <= BROADCAST_BYTES else ids


def _rank(column: str) -> Column:
    """A fixed random order of the classes, in [0, 1)."""
    return (F.xxhash64(column, F.lit(11)).bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40))


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, class, largest): each set's rarest shingles, one of which any similar set must share.

    ``sets`` has a ``class`` and its shingles ``s``. With all sets in one order,
    the rarest shingle first, the first one that two sets share bounds their
    overlap: all common ones lie behind it. ``largest`` is the size of the
    largest set that can still be similar if that shingle is the first common
    one. Shingles that occur once are counted but not returned.
    """
    shingles = (sets.select("class", F.size("s").alias("size"), F.explode("s").alias("bucket"))
                .withColumn("uses", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("uses > 1"))
    whole = Window.partitionBy("class")
    behind = F.count(F.lit(1)).over(whole) - F.row_number().over(whole.orderBy("uses", "bucket")) + 1
    largest = F.expr(f"({100 + percent} * behind) div {percent} - size")
    placed = stored(shingles.withColumn("behind", behind)
                    .filter(100 * F.col("behind") >= percent * F.col("size"))
                    .select("bucket", "class", "size", largest.alias("largest")))
    # Of two similar sets the smaller one must allow for a set of at least its own size.
    smallest = (placed.filter("largest >= size").groupBy("bucket").agg(F.min("size").alias("smallest")))
    return placed.join(smallest, "bucket").filter("largest >= smallest").select("bucket", "class", "largest")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Two texts are linked if their sets of ``width``-word shingles overlap by
    ``percent`` or more. ``component_id`` is the smallest id reachable over
    links. ``kept`` marks the row that bears that id. A null text or one
    without words is linked with nothing. Rows that repeat an id are one
    document: a link of one counts for all. A row without id links nothing and
    is kept, with a null component_id. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    version = F.xxhash64("text").alias("version")  # tells the texts of a repeated id apart
    signed = stored(rows.select("doc_id", version, signature("text", width).alias("s")).select("doc_id", "version", "s.*"))

    with_id = signed.filter(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    classes = stored(with_id.groupBy("digest").agg(F.min(F.struct("doc_id", "version")).alias("first"),
                                                   F.count(F.lit(1)).alias("rows"),
                                                   F.first("shingles").alias("size"), F.first("bands").alias("bands"))
                     .select("digest", "rows", "size", "bands", F.col("first.doc_id").alias("node"), "first.version",
                             F.monotonically_increasing_id().alias("class")))
    # Copies link to their class; only classes that have some need the join.
    copied = classes.filter("rows > 1").select("digest", "node")
    links = stored(with_id.select("doc_id", "digest").join(copied, "digest")
                   .select(F.col("doc_id").alias("a"), F.col("node").alias("b")).filter("a <> b"))

    # Most buckets hold one class. A single shuffle of short rows counts the members and drops these.
    members = (classes.select("class", F.explode("bands").alias("bucket"))
               .withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("members > 1"))
    crowded = stored(stored(members).join(classes.select("class", "node", "size"), "class"))
    compared = stored(classes.join(crowded.select("class").distinct(), "class", "left_semi")
                      .select("class", F.col("node").alias("doc_id"), "version"))
    texts = stored(rows.select("doc_id", version, "text").join(_list_of_ids(compared), ["doc_id", "version"])
                   .select("class", "doc_id", "text"))

    def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The ids of those pairs of classes whose texts are similar."""
        hubs = stored(texts.join(_list_of_ids(pairs.select(F.col("hub").alias("class")).distinct()), "class", "left_semi")
                      .dropDuplicates(["class"]))
        held = hubs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        # Few texts go to every executor; to more of them, the others are shuffled.
        sent = (F.broadcast(hubs) if held <= BROADCAST_BYTES else hubs).select(
            F.col("class").alias("hub"), F.col("doc_id").alias("b"), F.col("text").alias("hub_text"))
        other = F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a"))
        others = _list_of_ids(pairs.select(other.alias("class"), "hub"))
        return stored(texts.join(others, "class").join(sent, "hub")
                      .filter(similar(F.col("text"), F.col("hub_text"), width, percent))
                      .select(F.col("doc_id").alias("a"), "b"))

    def candidates(joined: DataFrame) -> DataFrame:
        """Distinct pairs whose sizes alone do not rule the similarity out; others are compared with ``hub`` too."""
        return (joined.filter((F.col("class") != F.col("other"))
                              & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")))
                .groupBy(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b"))
                .agg(F.max("other").alias("hub")))

    def still_split(buckets: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of buckets that hold several groups, with their ``component``."""
        grouped = stored(buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        split = (grouped.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                 .filter("lo <> hi").select("bucket"))
        return stored(grouped.join(split, "bucket"))

    # The text that others were copied from shares most buckets with most of them.
    company = stored(crowded.groupBy("class").agg(F.sum("members").alias("company")))
    center = F.max(F.struct("company", "class", "size"))
    centers = stored(crowded.join(company, "class").groupBy("bucket").agg(center.alias("c"))
                     .select("bucket", F.col("c.class").alias("other"), F.col("c.size").alias("other_size")))
    tested = stored(candidates(crowded.join(centers, "bucket")))
    links = links.unionByName(confirmed(tested, texts))
    groups = connected_components(links)

    unsettled = still_split(crowded.filter("members > 2"), groups).select("class", "node", "size").distinct()
    texts = stored(texts.join(_list_of_ids(unsettled.select("class")), "class", "left_semi").dropDuplicates(["class"]))
    rare = stored(rare_shingles(texts.select("class", shingle_array(F.col("text"), width).alias("s")), percent))
    sizes = rare.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    larger = rare.join(sizes, "bucket").join(unsettled, "class").withColumn("r", _rank("class"))
    reach, before = FIRST_MEMBERS, 0
    while True:
        grouped = still_split(larger.filter(F.col("members") > before), groups)
        if grouped.isEmpty():
            break
        place = F.col("r") * F.col("members")
        hubs = grouped.filter((place < reach) & (place >= before)).select(
            "bucket", F.col("class").alias("other"), F.col("size").alias("other_size"),
            F.col("largest").alias("other_largest"), F.col("component").alias("other_component"))
        met = grouped.join(hubs, "bucket").filter(
            "component <> other_component AND other_size <= largest AND size <= other_largest")
        pairs = stored(candidates(met).join(tested, ["a", "b"], "left_anti"))
        tested, links = tested.unionByName(pairs), links.unionByName(confirmed(pairs, texts))
        groups = connected_components(links)
        larger, before, reach = grouped.drop("component"), reach, reach * FIRST_MEMBERS

    component = groups.select(F.col("node").alias("doc_id"), "component")
    return (signed.select("doc_id", F.col("shingles").alias("n_shingles")).join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
