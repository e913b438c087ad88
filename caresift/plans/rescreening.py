"""Jobs that screen a roster a second time on other terms and report what that changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.operators.codes import best_devices
from caresift.operators.rules import any_of
from caresift.plans.profiles import PROFILES
from caresift.plans.screening import RULE_FLAGS, excluded_keys, kept_rows, resolve_as_of, screen
from caresift.session import stored
from caresift.sources.tables import Lookups, load_lookups, read_table

OUTCOME_COLUMNS = ["ccm_qualified", "rpm_qualified", "rpm_device", "rpm_data_point"]


def device_priorities(device_map: DataFrame) -> DataFrame:
    """Each clinic's codes with their devices and their place in its order of priority; entry numbers do not count."""
    order = Window.partitionBy("clinic_id").orderBy("_device_entry.entry_no")
    return best_devices(device_map).select("clinic_id", "code", "_device_entry.device", "_device_entry.data_point",
                                           F.row_number().over(order).alias("place"))


def changed_clinics(before: Lookups, after: Lookups) -> DataFrame:
    """The clinic_id of every clinic whose exclusions, code lists or device map differ in content.

    Repeated entries and row order do not count. A change of the shared CCM
    list concerns every clinic that screens codes.
    """
    def differing(table, columns: list[str]) -> DataFrame:
        old, new = (table(lookups).select(columns) for lookups in (before, after))
        return old.subtract(new).unionByName(new.subtract(old))

    exclusions = differing(lambda x: excluded_keys(x.exclusions), ["clinic_id", "mrn"]).select("clinic_id")
    devices = differing(lambda x: device_priorities(x.device_map),
                        ["clinic_id", "code", "device", "data_point", "place"]).select("clinic_id")
    codes = differing(lambda x: x.code_lists, ["program", "clinic_id", "code"])
    screens_codes = after.clinics.filter(F.col("profile").isin([p.name for p in PROFILES.values() if p.uses_codes]))
    shared = screens_codes.withColumn("program", F.lit("CCM")).join(codes, "program", "left_semi")
    own = codes.filter("program = 'RPM'").select("clinic_id")
    return exclusions.unionByName(devices).unionByName(own).unionByName(shared.select("clinic_id")).distinct()


def rescreened(roster: DataFrame, before: Lookups, after: Lookups, as_of) -> DataFrame:
    """Rows of changed clinics that enter or leave the enrollment-ready roster, or get another program or device."""
    clinics = stored(after.clinics.join(changed_clinics(before, after), "clinic_id", "left_semi"))

    def outcome(lookups: Lookups, prefix: str) -> DataFrame:
        kept = kept_rows(screen(roster, replace(lookups, clinics=clinics), as_of))
        return kept.select("row_id", F.col("clinic_id").alias(f"_{prefix}clinic"), F.col("mrn").alias(f"_{prefix}mrn"),
                           *[F.col(c).alias(prefix + c) for c in OUTCOME_COLUMNS])

    both = outcome(before, "previous_").join(outcome(after, ""), "row_id", "full")
    change = F.when(F.col("_previous_clinic").isNull(), "added").when(F.col("_clinic").isNull(), "removed").when(
        any_of(~F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in OUTCOME_COLUMNS), "changed")
    return (both.withColumn("change", change).filter("change IS NOT NULL")
            .select("row_id", F.coalesce("_clinic", "_previous_clinic").alias("clinic_id"),
                    F.coalesce("_mrn", "_previous_mrn").alias("mrn"), "change",
                    *[name for c in OUTCOME_COLUMNS for name in (f"previous_{c}", c)]))


def rescreen_changed_lookups(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Whose enrollment flips, or gets another program or device, since clinics changed their lists.

    The lists of the last run are the tables ``exclusion_list_before``,
    ``code_lists_before`` and ``device_map_before``. Only clinics whose lists
    changed are screened.
    """
    after = load_lookups(spark, folder)
    before = replace(after, exclusions=read_table(spark, folder, "exclusion_list_before"),
                     code_lists=read_table(spark, folder, "code_lists_before"),
                     device_map=read_table(spark, folder, "device_map_before"))
    return rescreened(read_table(spark, folder, "roster_rows"), before, after, resolve_as_of(spark, as_of))


def plain_code(code: Column) -> Column:
    """A code, or a comma list of codes, in upper case without dots and spaces."""
    return F.upper(F.translate(code, ". ", ""))


def audit_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whom screening missed or kept only because of row order or the way a code or MRN was written.

    ``cause`` is 'exclusion_format' for a kept patient whose MRN is on the
    exclusion list but for spaces around it, 'later_row' for one rejected
    because the eligible row is not the MRN's first, and 'code_format' for one
    who would qualify if codes were compared without case, dots and spaces.
    ``row_id`` is the patient's lowest eligible row on those terms.
    """
    lookups, roster = load_lookups(spark, folder), read_table(spark, folder, "roster_rows")
    as_of = resolve_as_of(spark)
    plain = replace(lookups, diagnoses=lookups.diagnoses.withColumn("code", plain_code(F.col("code"))),
                    code_lists=lookups.code_lists.withColumn("code", plain_code(F.col("code"))))
    plain_roster = roster.withColumns({c: plain_code(F.col(c)) for c in WIDE_CODE_COLUMNS})
    eligible = ~any_of(F.col(c) for c in RULE_FLAGS if c != "duplicate")

    as_written = screen(roster, lookups, as_of).filter(eligible).select(
        "clinic_id", "mrn", F.when(~F.col("delete"), F.col("row_id")).alias("kept"), F.col("row_id").alias("any_row"),
        F.lit(None).cast("bigint").alias("recoded"))
    code_profiles = [p for p in PROFILES.values() if p.uses_codes]
    recoded = screen(plain_roster, plain, as_of, code_profiles).filter(eligible).select(
        "clinic_id", "mrn", F.lit(None).cast("bigint").alias("kept"), F.lit(None).cast("bigint").alias("any_row"),
        F.col("row_id").alias("recoded"))
    patients = as_written.unionByName(recoded).groupBy("clinic_id", "mrn").agg(
        *[F.min(c).alias(c) for c in ("kept", "any_row", "recoded")])

    listed = (lookups.exclusions.filter("mrn IS NOT NULL").select("clinic_id", F.trim("mrn").alias("_trimmed")).distinct()
              .withColumn("_listed", F.lit(True)))
    known = patients.withColumn("_trimmed", F.trim("mrn")).join(listed, ["clinic_id", "_trimmed"], "left")
    cause = (F.when(F.col("_listed"), F.when(F.col("kept").isNotNull(), "exclusion_format"))
             .when(F.col("kept").isNotNull(), None)
             .when(F.col("any_row").isNotNull(), "later_row").otherwise("code_format"))
    return (known.withColumn("cause", cause).filter("cause IS NOT NULL")
            .select("clinic_id", "mrn", "cause", F.coalesce("kept", "any_row", "recoded").alias("row_id")))
