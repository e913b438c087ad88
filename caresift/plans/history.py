"""Jobs that follow rosters and exclusion lists over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresift.columns import ROSTER_FIELDS
from caresift.plans.enrollments import file_order
from caresift.plans.jobs import screened_roster
from caresift.plans.operator_jobs import join_patients
from caresift.plans.profiles import PROFILES
from caresift.plans.reports import REASON_NAMES
from caresift.plans.screening import RULE_FLAGS
from caresift.session import stored
from caresift.sources.tables import read_table

COMPARED = [c for c in ROSTER_FIELDS if c != "mrn"]
SHIFT_WEEKS = 4
SHIFT_ROWS = 30  # fewer rows on either side say nothing about a shift


def exclusions_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each excluded roster row's MRN was already listed on the day of export, and the listing that tells.

    That is the latest listing up to that day or, if the MRN was listed only
    later, its first one. Listings never end. A patient's listings become one
    array, at most one element a day, so each roster row finds its listing
    without a sort of the rows that share an MRN, and Spark can split those
    over tasks.
    """
    days = (read_table(spark, folder, "exclusion_list").filter("mrn IS NOT NULL")
            .groupBy("clinic_id", "mrn", "listed_on").agg(F.min("reason").alias("reason")))
    listings = days.groupBy("clinic_id", "mrn").agg(
        F.array_sort(F.collect_list(F.struct("listed_on", "reason"))).alias("_listings"))
    rows = read_table(spark, folder, "roster_rows").select("row_id", "clinic_id", "mrn", "extracted_at")
    exported = F.to_date("extracted_at")
    so_far = F.filter("_listings", lambda x: x["listed_on"] <= exported)
    found = (join_patients(rows, listings).filter("_listings IS NOT NULL")
             .withColumn("in_force", F.size(so_far) > 0)
             .withColumn("_told", F.when(F.col("in_force"), F.try_element_at(so_far, F.lit(-1)))
                         .otherwise(F.col("_listings")[0])))
    return found.select("row_id", "clinic_id", "mrn", "in_force", "_told.listed_on", "_told.reason")


def _value_sets(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each patient of a file, a digest of the set of values that each compared column has there.

    A set's digest is that of its values joined bit by bit, which no order or
    repeat changes. Most patients have one row, or equal rows, in a file. Only
    where rows differ are their values spread out, so that a placeholder MRN's
    many rows never meet in one task.
    """
    hashed = stored(rows.select(*keys, F.array(*[F.xxhash64(c) for c in COMPARED]).alias("values")))
    ends = stored(hashed.groupBy(*keys).agg(F.min("values").alias("values"), F.max("values").alias("_last")))
    mixed = ends.filter("values <> _last").select(*keys)
    spread = (hashed.join(mixed, keys, "left_semi").select(*keys, F.posexplode("values").alias("place", "value")).distinct()
              .groupBy(*keys, "place").agg(F.bit_xor("value").alias("value")))
    joined = spread.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("values"))
    return ends.filter("values = _last").select(*keys, "values").unionByName(joined)


def extract_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The columns in which a patient differs from the clinic's previous extract file with that patient.

    A column differs if the sets of its distinct values do. Files without any
    difference are left out, as are each patient's first file and null MRNs.
    """
    roster = read_table(spark, folder, "roster_rows")
    keys = ["clinic_id", "mrn", "source_file"]
    sets = _value_sets(roster.filter("mrn IS NOT NULL"), keys).join(file_order(roster), "source_file")
    files = Window.partitionBy("clinic_id", "mrn").orderBy("_file_first_at", "source_file")  # one row for each file
    pairs = sets.withColumns({"previous_file": F.lag("source_file").over(files), "_before": F.lag("values").over(files)})
    changed = F.array_compact(F.array(*[F.when(F.col("values")[i] != F.col("_before")[i], F.lit(c))
                                        for i, c in enumerate(COMPARED)]))
    return (pairs.filter("previous_file IS NOT NULL AND values <> _before")
            .select(*keys, "previous_file", F.array_sort(changed).alias("changed_columns")))


def rejection_shifts(spark: SparkSession, folder: str, min_z: float = 3.0, as_of=None) -> DataFrame:
    """Weeks from which a rule rejects a clearly larger or smaller share of a clinic's rows than before.

    The four weeks from ``week_start`` on are compared with the four before it,
    if both have enough rows, by the z value of two shares. Of the weeks within
    four weeks of one another, the one with the greatest shift is reported.
    """
    screened = screened_roster(spark, folder, as_of, list(PROFILES.values()))
    week = F.to_date(F.date_trunc("week", F.col("extracted_at"))).alias("week_start")
    weekly = screened.groupBy("clinic_id", week).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(rule)).alias(rule) for rule in RULE_FLAGS])
    counts = weekly.select("clinic_id", "week_start", "n", F.unix_date("week_start").alias("_day"), F.explode(F.array(*[
        F.struct(F.lit(REASON_NAMES[rule]).alias("reason"), F.col(rule).alias("hits")) for rule in RULE_FLAGS])).alias("r"))
    counts = counts.select("clinic_id", "week_start", "n", "_day", "r.*")
    weeks = Window.partitionBy("clinic_id", "reason").orderBy("_day")  # one row for each week
    before, after = weeks.rangeBetween(-7 * SHIFT_WEEKS, -1), weeks.rangeBetween(0, 7 * SHIFT_WEEKS - 1)
    sums = counts.withColumns({f"{c}_{name}": F.sum(c).over(span) for c in ("n", "hits")
                               for name, span in (("before", before), ("after", after))})
    share = lambda name: F.col(f"hits_{name}") / F.col(f"n_{name}")
    p = (F.col("hits_before") + F.col("hits_after")) / (F.col("n_before") + F.col("n_after"))
    z = (share("after") - share("before")) / F.sqrt(p * (1 - p) * (1 / F.col("n_before") + 1 / F.col("n_after")))
    judged = (sums.filter((F.col("n_before") >= SHIFT_ROWS) & (F.col("n_after") >= SHIFT_ROWS) & (p > 0) & (p < 1))
              .withColumns({"share_before": share("before"), "share_after": share("after"), "z": z}))
    strength = F.struct(F.abs("z").alias("z"), -F.col("_day"))
    near = weeks.rangeBetween(1 - 7 * SHIFT_WEEKS, 7 * SHIFT_WEEKS - 1)
    return (judged.withColumn("_most", F.max(strength).over(near)).filter((strength == F.col("_most")) & (F.abs("z") >= min_z))
            .select("clinic_id", "reason", "week_start", "share_before", "share_after", "z"))
