"""Find pairs of records that describe one person although no identifier is shared.

Every pair that agrees on a name and a place, or on both names, is compared
field by field. How often people disagree with themselves on a field is learnt
from these pairs by expectation-maximisation; how often strangers agree comes
from pairs dealt at random over the whole table. Together they give each pair
the probability that both records are one person. Nobody has to label pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.session import stored

PERSON_FIELDS = ["first_name", "last_name", "address_line1", "city", "state", "zip"]
NEAR = 2  # typing errors that still count as a similar value
ROUNDS = 200
PRIOR_PAIRS = 1.0  # added to each level's count, so that a level never seen stays possible


def comparable(value: Column) -> Column:
    """Lower-case letters and digits; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", ""), F.lit(""))


def _similar(a: Column, b: Column) -> Column:
    return F.coalesce(F.levenshtein(a, b, NEAR) >= 0, F.lit(False))


def _levels(*tests: Column) -> Column:
    """The number of the first test that holds, counted from 1; 0 if a value is missing for all of them."""
    chosen = F.when(tests[0], 1)
    for level, test in enumerate(tests[1:], 2):
        chosen = chosen.when(test, level)
    return F.coalesce(chosen, F.lit(0))


def comparison() -> dict[str, Column]:
    """How the fields of a record (a) and another (b) compare, as one small number for each kind of evidence."""
    a, b = ({c: F.col(f"{side}.{c}") for c in PERSON_FIELDS} for side in "ab")
    first, last = a["first_name"] == b["first_name"], a["last_name"] == b["last_name"]
    exchanged = (a["first_name"] == b["last_name"]) & (a["last_name"] == b["first_name"])
    similar = {c: _similar(a[c], b[c]) for c in ("first_name", "last_name", "address_line1")}
    named = F.coalesce(*[F.coalesce(x["first_name"], x["last_name"]) for x in (a, b)]).isNotNull()
    town = (a["city"] == b["city"]) & (a["state"] == b["state"])
    return {
        "names": _levels(first & last, exchanged, similar["first_name"] & similar["last_name"], first | last, named),
        "street": _levels(a["address_line1"] == b["address_line1"], similar["address_line1"],
                          a["address_line1"] != b["address_line1"]),
        "place": _levels(a["zip"] == b["zip"], town, a["zip"] != b["zip"]),
    }


def _meeting_keys(side: str) -> Column:
    """What two records of one person are expected to share at least one of."""
    c = {name: F.col(f"{side}.{name}") for name in PERSON_FIELDS}
    key = lambda kind, *parts: F.when(F.greatest(*[p.isNull() for p in parts]) == F.lit(False), F.struct(
        F.lit(kind).alias("kind"), F.least(*parts).alias("x"), F.greatest(*parts).alias("y")))
    return F.array_distinct(F.array_compact(F.array(
        key("names", c["first_name"], c["last_name"]),
        *[key(place, c[name], c[place]) for name in ("first_name", "last_name") for place in ("zip", "address_line1")])))


def _match_chances(seen: list, strangers: list, fields: list[str], possible: int) -> list[tuple]:
    """Fit the match model to counted comparisons; returns each comparison with its probability of a match.

    ``possible`` is the number of all pairs, also of those that share no key and
    so are no match. A missing value, level 0, says nothing for or against one.
    """
    levels = np.array([[r[f] for f in fields] for r in seen])
    counts = np.array([r["count"] for r in seen], dtype=float)
    size = int(max([levels.max(), *[r[f] for r in strangers for f in fields]])) + 1
    by_chance = np.full((len(fields), size), PRIOR_PAIRS)
    for r in strangers:
        for k, f in enumerate(fields):
            by_chance[k, r[f]] += r["count"]
    by_chance[:, 0] = 0
    by_chance /= by_chance.sum(axis=1, keepdims=True)
    # To begin with, the better a value agrees, the likelier it is the same person's.
    same = np.tile(0.5 ** np.arange(size), (len(fields), 1))
    share = min(0.5, counts.sum() / possible)
    columns = np.arange(len(fields))
    evidence = lambda table: np.where(levels == 0, 1.0, table[columns, levels]).prod(axis=1)
    for _ in range(ROUNDS):
        match, other = share * evidence(same), (1 - share) * evidence(by_chance)
        chance = match / (match + other)
        share = max((chance * counts).sum(), 1e-3) / possible
        same = np.full((len(fields), size), PRIOR_PAIRS / size)
        np.add.at(same, (columns, levels), (chance * counts)[:, None])
        same[:, 0] = 0
        same /= same.sum(axis=1, keepdims=True)
    return [(*map(int, row), float(p)) for row, p in zip(levels, chance)]


def link_records(records: DataFrame, others: DataFrame, id_column: str = "row_id", scope: str = "clinic_id",
                 least: float = 0.5) -> DataFrame:
    """(id, other_id, scope, probability) for each record's counterpart among ``others`` of the same scope.

    Both tables have ``id_column``, ``scope`` and ``PERSON_FIELDS``; other
    columns are ignored. Each of ``others`` is linked with the one record that
    is likeliest the same person, if that is at least ``least`` likely; of
    equally likely ones, the lowest id. Missing values neither speak for nor
    against a link, and a record without any name and place is linked with
    nothing.
    """
    spark = records.sparkSession
    person = F.struct(*[comparable(F.col(c)).alias(c) for c in PERSON_FIELDS])
    left = stored(records.select(scope, F.col(id_column).alias("id"), person.alias("a")))
    right = stored(others.select(scope, F.col(id_column).alias("other_id"), person.alias("b")))
    evidence = comparison()
    fields = list(evidence)

    met = (left.withColumn("key", F.explode(_meeting_keys("a"))).join(right.withColumn("key", F.explode(_meeting_keys("b"))),
                                                                     [scope, "key"])
           .select(scope, "id", "other_id", *[c.alias(f) for f, c in evidence.items()]))
    pairs = stored(met.distinct())
    # About one stranger for each record: both tables of a scope are dealt over as many places as it has records.
    places = stored(left.groupBy(scope).agg(F.count(F.lit(1)).alias("places")))
    dealt = lambda df, name, seed: df.join(places, scope).withColumn(
        "place_no", F.pmod(F.xxhash64(name, F.lit(seed)), F.col("places"))).drop("places")
    strangers = (dealt(left, "id", 1).join(dealt(right, "other_id", 2), [scope, "place_no"])
                 .select(*[c.alias(f) for f, c in evidence.items()]))
    counted = [df.groupBy(*fields).count().collect() for df in (pairs, strangers)]  # one row per combination of levels
    possible = right.join(places, scope).agg(F.sum("places")).first()[0]
    schema = ", ".join([*[f"{f} int" for f in fields], "probability double"])
    chances = spark.createDataFrame(_match_chances(*counted, fields, possible) if counted[0] else [], schema)
    likeliest = F.max(F.struct("probability", (-F.col("id")).alias("first"), "id"))
    return (pairs.join(F.broadcast(chances), fields).filter(F.col("probability") >= least)
            .groupBy(scope, "other_id").agg(likeliest.alias("best"))
            .select("best.id", "other_id", scope, "best.probability"))
