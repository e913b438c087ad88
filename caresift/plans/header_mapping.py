"""Suggest which roster column each header of a clinic's extract files holds, judged by its values alone."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.session import stored
from caresift.sources.extract_lines import data_lines, decoded_fields, headers, parsed_lines
from caresift.sources.tables import read_table

LEAST_SHARE = 1e-3  # what a trait never seen in a column is taken to have there
PASSED_THROUGH = ""  # stands for the fields that no roster column takes


def traits(value: Column) -> Column:
    """What tells a column's values apart from another's: each kind of trait with the value's own."""
    text = F.coalesce(value, F.lit(""))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}", "A"), r"\p{Ll}", "a"), r"\d", "9")
    trait = lambda kind, what: F.struct(F.lit(kind).alias("kind"), what.cast("string").alias("trait"))
    present = F.filter(F.array(
        trait("shape", F.left(F.regexp_replace(shape, r"(.)\1+", "$1+"), F.lit(24))),
        trait("length", F.least(F.length(text), F.lit(60))), trait("value", F.lower(text)),
        trait("first word", F.element_at(F.split(F.lower(text), "[ ,.]"), 1)),
        trait("last word", F.element_at(F.split(F.lower(text), "[ ,.]"), -1))), lambda t: text != "")
    blank = trait("blank", F.when(value.isNull(), "null").when(value == "", "empty").otherwise("filled"))
    return F.concat(F.array(blank), present)


def column_traits(values: DataFrame) -> DataFrame:
    """(clinic_id, source_header, kind, trait, share): how common each trait is among a header's values."""
    column = ["clinic_id", "source_header"]
    counted = stored(values.select(*column, F.explode(traits(F.col("value"))).alias("t")).select(*column, "t.*")
                     .groupBy(*column, "kind", "trait").agg(F.count(F.lit(1)).alias("n")))
    totals = counted.groupBy(*column, "kind").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("different"))
    # How often values repeat tells a provider from a patient; it is a trait of the column as a whole.
    repeats = totals.filter("kind = 'value'").select(*column, F.lit("repeats").alias("kind"), F.round(
        F.log2(F.col("total") / F.col("different"))).cast("string").alias("trait"), F.lit(1.0).alias("share"))
    return (counted.join(totals, [*column, "kind"])
            .select(*column, "kind", "trait", (F.col("n") / F.col("total")).alias("share")).unionByName(repeats))


def likeness(found: DataFrame, aliases: DataFrame) -> DataFrame:
    """(clinic_id, source_header, canonical_name, likeness): how well a header fits what other clinics have in each column."""
    known = found.join(aliases, ["clinic_id", "source_header"])
    shares = stored(known.groupBy("clinic_id", "canonical_name", "kind", "trait").agg(F.sum("share").alias("own")))
    sizes = known.select("clinic_id", "canonical_name", "source_header").distinct().groupBy("clinic_id", "canonical_name").agg(
        F.count(F.lit(1)).alias("own_headers"))
    pooled = shares.groupBy("canonical_name", "kind", "trait").agg(F.sum("own").alias("all"))
    everywhere = sizes.groupBy("canonical_name").agg(F.sum("own_headers").alias("headers"))
    # The clinic's own headers are taken out again: they count as unknown.
    others = (found.join(pooled, ["kind", "trait"]).join(F.broadcast(everywhere), "canonical_name")
              .join(shares, ["clinic_id", "canonical_name", "kind", "trait"], "left")
              .join(F.broadcast(sizes), ["clinic_id", "canonical_name"], "left").fillna(0, ["own", "own_headers"])
              .filter("headers > own_headers"))
    there = F.greatest((F.col("all") - F.col("own")) / (F.col("headers") - F.col("own_headers")), F.lit(0.0))
    gain = F.col("share") * (F.log(there + LEAST_SHARE) - F.log(F.lit(LEAST_SHARE)))
    return others.groupBy("clinic_id", "source_header", "canonical_name").agg(F.sum(gain).alias("likeness"))


def assigned(batch: pd.DataFrame) -> pd.DataFrame:
    """Give each header of a clinic the column it fits best, without a column twice in one file.

    The clearest choices come first. Two headers then exchange their columns as
    long as both together fit better.
    """
    fit = {(r.source_header, r.canonical_name): r.likeness for r in batch.itertuples()}
    layouts = {r.source_header: set(r.layouts) for r in batch.itertuples()}
    chosen: dict[str, str] = {}

    def free(header: str, column: str, other: str | None = None) -> bool:
        return column == PASSED_THROUGH or not any(
            c == column and h not in (header, other) and layouts[h] & layouts[header] for h, c in chosen.items())

    for header, column in sorted(fit, key=lambda pair: (-fit[pair], pair)):
        if header not in chosen and free(header, column):
            chosen[header] = column
    exchanged = True
    while exchanged:
        exchanged = False
        for a, b in combinations(sorted(chosen), 2):
            x, y = chosen[a], chosen[b]
            gain = fit.get((a, y), 0.0) + fit.get((b, x), 0.0) - fit[a, x] - fit[b, y] if (a, y) in fit and (b, x) in fit else 0.0
            if gain > 1e-9 and free(a, y, b) and free(b, x, a):
                chosen[a], chosen[b], exchanged = y, x, True
    return pd.DataFrame({"clinic_id": batch["clinic_id"].iloc[0], "source_header": list(chosen),
                         "suggested_column": [c or None for c in chosen.values()]})


def suggest_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The roster column that each header of the newly arrived files probably stands for.

    Every clinic is treated as new: its headers are compared with the columns
    of all other clinics, by the traits of their values. Neither names nor the
    order of fields count. A header has no suggestion if it looks like what
    other clinics' rosters pass through, or if no line tells anything about it.
    """
    lines = data_lines(parsed_lines(read_table(spark, folder, "incoming_lines"))).filter("_count = _header_count")
    fields = F.arrays_zip(F.col("_header").alias("source_header"), decoded_fields(F.col("_fields")).alias("value"))
    values = lines.select("clinic_id", F.explode(fields).alias("f")).select("clinic_id", "f.source_header", "f.value")
    aliases = read_table(spark, folder, "header_aliases").select(
        "clinic_id", "source_header", F.coalesce("canonical_name", F.lit(PASSED_THROUGH)).alias("canonical_name")).distinct()
    heads = headers(parsed_lines(read_table(spark, folder, "incoming_lines")))
    # A clinic has few layouts, so a header's list of them stays short.
    layouts = stored(heads.select(F.col("_header_clinic").alias("clinic_id"), F.xxhash64("_header").alias("layout"),
                                  F.explode("_header").alias("source_header"))
                     .groupBy("clinic_id", "source_header").agg(F.collect_set("layout").alias("layouts")))
    fit = likeness(stored(column_traits(values)), aliases).join(layouts, ["clinic_id", "source_header"])
    found = fit.groupBy("clinic_id").applyInPandas(assigned, "clinic_id string, source_header string, suggested_column string")
    return layouts.drop("layouts").join(found, ["clinic_id", "source_header"], "left")
