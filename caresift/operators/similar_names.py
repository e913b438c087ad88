"""Join names to the entries of a directory that they equal but for a few typing errors.

A name with up to ``d`` errors leaves at least one of ``d + 1`` equal parts of
the right name whole, at most ``d`` places away from where it was. Entries are
therefore indexed by their parts, and a name only meets entries that share one
with it. The edit distance of those pairs then decides. The number of keys
depends on ``d`` alone, not on how long a name is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spaced(name: Column) -> Column:
    """Lower case, single spaces and none at either end: what the comparison of two names ignores."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _part(length: Column, part: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a part of a text of that length."""
    start = F.floor(length * part / parts).cast("int")
    return start, F.floor(length * (part + 1) / parts).cast("int") - start


def _entry_parts(text: Column, max_distance: int) -> Column:
    def key(part: Column) -> Column:
        start, size = _part(F.length(text), part, max_distance + 1)
        return F.struct(F.length(text).alias("length"), part.alias("part"), F.substring(text, start + 1, size).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(max_distance)), key)


def _possible_parts(text: Column, max_distance: int) -> Column:
    """Every part that an entry within ``max_distance`` of ``text`` can have in common with it."""
    def at(length: Column, part: Column, shift: Column) -> Column:
        start, size = _part(length, part, max_distance + 1)
        inside = (length >= 0) & (start + shift >= 0) & (start + shift + size <= F.length(text))
        return F.when(inside, F.struct(length.alias("length"), part.alias("part"),
                                       F.substring(text, start + shift + 1, size).alias("piece")))

    near = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    return F.array_distinct(F.array_compact(F.flatten(F.transform(near, lambda longer: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(max_distance)),
        lambda part: F.transform(near, lambda shift: at(F.length(text) + longer, part, shift))))))))


def nearest_entries(names: DataFrame, entries: DataFrame, max_distance: int, scope: str = "clinic_id") -> DataFrame:
    """(scope, name, entry_no, entry_name, distance): the entry of the same scope nearest to each name.

    ``names`` has the columns ``scope`` and ``name``; ``entries`` has ``scope``,
    ``entry_no`` and ``name``. The distance is the least number of characters
    to insert, delete or replace; case and repeated or outer spaces are free. Of
    equally near entries the lowest ``entry_no`` counts. Names without an entry
    within ``max_distance``, and null names, are left out.
    """
    listed = (entries.filter("name IS NOT NULL").groupBy(scope, spaced(F.col("name")).alias("_entry"))
              .agg(F.min(F.struct("entry_no", "name")).alias("_of"))
              .select(scope, "_entry", "_of", F.explode(_entry_parts(F.col("_entry"), max_distance)).alias("_part")))
    asked = (names.filter("name IS NOT NULL").select(scope, "name").distinct().withColumn("_name", spaced(F.col("name")))
             .withColumn("_part", F.explode(_possible_parts(F.col("_name"), max_distance))))
    distance = F.levenshtein("_name", "_entry", max_distance)
    return (asked.join(listed, [scope, "_part"]).withColumn("distance", distance).filter("distance >= 0")
            .groupBy(scope, "name").agg(F.min(F.struct("distance", "_of")).alias("_best"))
            .select(scope, "name", F.col("_best._of.entry_no").alias("entry_no"),
                    F.col("_best._of.name").alias("entry_name"), F.col("_best.distance").alias("distance")))
