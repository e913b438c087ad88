"""Reports over the screened roster and the raw tables.

All are aggregations; each groups on the columns it reports, so Spark
pre-aggregates on the map side and a hot key (a placeholder MRN, or NULL)
arrives at the final aggregation as one partial row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresift.columns import ROSTER_FIELDS, WIDE_CODE_COLUMNS
from caresift.functions.codes import wide_code_set
from caresift.functions.text import is_blank, is_missing
from caresift.operators.codes import ccm_lookup, explode_long_codes
from caresift.operators.contacts import full_name
from caresift.operators.rules import by_profile, primary_payer_rejected
from caresift.plans.jobs import screened_roster
from caresift.plans.profiles import PAYER_ONLY, PROFILES, WIDE_CODES
from caresift.plans.screening import RULE_FLAGS, excluded_keys, kept_rows, with_clinic
from caresift.session import stored
from caresift.sources.tables import read_table

REASON_NAMES = {
    "excluded": "excluded", "duplicate": "duplicate", "blank_mrn": "blank_mrn", "primary_payer": "primary_payer",
    "secondary_payer": "secondary_payer", "site": "site", "unqualified": "unqualified",
}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _kept(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Enrollment-ready rows with the roster columns the reports need."""
    screened = screened_roster(spark, folder, as_of, list(PROFILES.values()))
    return screened.filter(~F.col("delete"))


# ------------------------------------------------------------- enrollment-ready roster

def rpm_without_device(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """RPM-qualified enrollment-ready rows for which no device was found."""
    kept = kept_rows(screened_roster(spark, folder, as_of, list(PROFILES.values())))
    return (kept.filter((F.col("rpm_qualified") == "RPM") & F.col("rpm_device").isNull())
            .select("row_id", "clinic_id", "mrn", "rpm_filtered_diagnoses"))


def program_counts_by_clinic(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Enrollment-ready rows per clinic and program; every clinic appears."""
    kept = _kept(spark, folder, as_of)
    ccm = F.col("ccm_qualified") == "CCM"
    rpm = F.col("rpm_qualified") == "RPM"
    counts = kept.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("kept_rows"), _count_if(ccm).alias("ccm_rows"),
        _count_if(rpm).alias("rpm_rows"), _count_if(ccm & rpm).alias("both_rows"))
    clinics = read_table(spark, folder, "clinics").select("clinic_id", "profile")
    return clinics.join(counts, "clinic_id", "left").select(
        "clinic_id", "profile", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("kept_rows", "ccm_rows", "rpm_rows", "both_rows")])


def device_demand_by_clinic(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Devices to ship per clinic and device type for enrollment-ready RPM rows."""
    kept = _kept(spark, folder, as_of).filter(F.col("rpm_qualified") == "RPM")
    return kept.groupBy("clinic_id", "rpm_device").agg(F.count(F.lit(1)).alias("patients"))


def provider_worklist(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Enrollment-ready rows per clinic and provider, split by program."""
    kept = _kept(spark, folder, as_of).withColumn(
        "provider", F.coalesce(F.col("provider_full_name"), F.col("provider_name")))
    return kept.groupBy("clinic_id", "provider").agg(
        F.count(F.lit(1)).alias("patients"),
        _count_if(F.col("ccm_qualified") == "CCM").alias("ccm"),
        _count_if(F.col("rpm_qualified") == "RPM").alias("rpm"))


def contact_gaps_by_clinic(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Enrollment-ready rows per clinic with placeholder email, no phone or no address."""
    kept = _kept(spark, folder, as_of)
    return kept.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        _count_if(F.col("placeholder_email")).alias("placeholder_email"),
        _count_if(is_missing(F.col("home_phone"))).alias("no_phone"),
        _count_if(is_missing(F.col("address_line1")) & is_missing(F.col("full_address"))).alias("no_address"))


def rejection_reasons(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every roster row of a known clinic with each rule that rejected it, in rule order."""
    screened = screened_roster(spark, folder, as_of, list(PROFILES.values()))
    reasons = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(REASON_NAMES[flag])) for flag in RULE_FLAGS]))
    return screened.select("row_id", "clinic_id", reasons.alias("reasons"), (~F.col("delete")).alias("kept"))


def rejection_counts_by_clinic(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Rows per clinic rejected by each rule, and rows kept."""
    reasons = rejection_reasons(spark, folder, as_of)
    labels = F.when(F.col("kept"), F.array(F.lit("kept"))).otherwise(F.col("reasons"))
    return (reasons.select("clinic_id", F.explode(labels).alias("reason"))
            .groupBy("clinic_id", "reason").agg(F.count(F.lit(1)).alias("row_count")))


def eligible_by_week(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Submitted and passing rows per clinic and ISO week of export (weeks start on Monday).

    Rows are screened per extract file, as clinics submit them. Screened rows
    carry their own flag, so the counts are one aggregation of the screened
    roster; rows of clinics without a known profile are counted as submitted,
    never kept.
    """
    week = F.to_date(F.date_trunc("week", F.col("extracted_at"))).alias("week_start")
    profiles = list(PROFILES.values())
    screened = screened_roster(spark, folder, as_of, profiles, batch_cols=("source_file",))
    known = screened.groupBy("clinic_id", week).agg(
        F.count(F.lit(1)).alias("row_count"), _count_if(~F.col("delete")).alias("kept_rows"))
    clinics = read_table(spark, folder, "clinics").filter(F.col("profile").isin([p.name for p in profiles]))
    unknown = (read_table(spark, folder, "roster_rows").join(clinics.select("clinic_id"), "clinic_id", "left_anti")
               .groupBy("clinic_id", week).agg(F.count(F.lit(1)).alias("row_count"),
                                               F.lit(0).cast("bigint").alias("kept_rows")))
    return known.unionByName(unknown)


# ------------------------------------------------------------- roster quality

def duplicate_mrn_report(spark: SparkSession, folder: str) -> DataFrame:
    """MRNs on more than one row of a clinic: copies, survivor, files and payers."""
    roster = read_table(spark, folder, "roster_rows")
    return (roster.groupBy("clinic_id", "mrn").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("row_id").alias("first_row_id"),
        F.countDistinct("source_file").alias("files"), F.countDistinct("primary_insurance").alias("primary_payers"))
        .filter(F.col("row_count") >= 2))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's rows, files and first and last export."""
    roster = read_table(spark, folder, "roster_rows").filter(F.col("mrn").isNotNull())
    return roster.groupBy("clinic_id", "mrn").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("source_file").alias("files"),
        F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at"),
        F.min("row_id").alias("first_row_id"))


def late_rows_report(spark: SparkSession, folder: str, late_after: _dt.timedelta = _dt.timedelta(hours=72)) -> DataFrame:
    """Per extract file: rows, rows that landed more than ``late_after`` after export, and landing span."""
    roster = read_table(spark, folder, "roster_rows")
    delay = F.expr("timestampdiff(MICROSECOND, extracted_at, loaded_at)")
    limit = int(late_after / _dt.timedelta(microseconds=1))
    return (roster.withColumn("_delay", delay).groupBy("clinic_id", "source_file").agg(
        F.count(F.lit(1)).alias("row_count"), _count_if(F.col("_delay") > F.lit(limit)).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")))


def exact_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat an earlier row of the same clinic in every roster column."""
    roster = read_table(spark, folder, "roster_rows")
    signature = F.struct(*ROSTER_FIELDS)
    rows = roster.select("row_id", "clinic_id", signature.alias("_sig"))
    firsts = rows.groupBy("clinic_id", "_sig").agg(F.min("row_id").alias("first_row_id"))
    return (rows.join(firsts, ["clinic_id", "_sig"], "inner")
            .filter(F.col("row_id") > F.col("first_row_id"))
            .select("row_id", "clinic_id", "first_row_id"))


def payer_mix_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per clinic and primary payer as typed, and how many the primary-payer rule rejects."""
    profiles = list(PROFILES.values())
    rows = with_clinic(read_table(spark, folder, "roster_rows"), read_table(spark, folder, "clinics"), profiles)
    rejected = by_profile(profiles, lambda p: primary_payer_rejected(p, F.col("primary_insurance")), False)
    return rows.groupBy("clinic_id", "primary_insurance").agg(
        F.count(F.lit(1)).alias("row_count"), _count_if(rejected).alias("rejected"))


def validate_roster_columns(spark: SparkSession, folder: str, on_violation: str = "warn") -> DataFrame:
    """Per clinic and roster column: whether the clinic uses it, how often it is filled or blank.

    A column the clinic does not use but that holds values is a violation.
    ``on_violation`` is 'raise' (fail the run), 'warn' (log a warning) or 'ignore'.
    """
    roster = read_table(spark, folder, "roster_rows")
    # One pass: two counters per column per clinic, then the small per-clinic
    # result is turned into one row per (clinic, column).
    counters = []
    for c in ROSTER_FIELDS:
        counters += [F.count(F.col(c)).alias(f"{c}__filled"),
                     _count_if(F.col(c).isNotNull() & is_blank(F.col(c))).alias(f"{c}__blank")]
    per_clinic = stored(roster.groupBy("clinic_id").agg(*counters))
    stats = per_clinic.select("clinic_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__filled").alias("filled"),
                 F.col(f"{c}__blank").alias("blank")) for c in ROSTER_FIELDS])).alias("_c")).select(
        "clinic_id", "_c.column_name", "_c.filled", "_c.blank")
    used = (read_table(spark, folder, "header_aliases").filter(F.col("canonical_name").isNotNull())
            .select("clinic_id", F.col("canonical_name").alias("column_name")).distinct()
            .withColumn("used", F.lit(True)))
    report = (stats.join(used, ["clinic_id", "column_name"], "left")
              .select("clinic_id", "column_name", F.coalesce(F.col("used"), F.lit(False)).alias("used"),
                      "filled", "blank"))
    report = report.withColumn("violation", ~F.col("used") & (F.col("filled") > 0))
    if on_violation != "ignore":
        bad = report.filter(F.col("violation")).select("clinic_id", "column_name").collect()
        if bad:
            message = "roster columns filled but not used by the clinic: " + ", ".join(
                f"{r.clinic_id}.{r.column_name}" for r in bad)
            if on_violation == "raise":
                raise ValueError(message)
            import logging
            logging.getLogger(__name__).warning(message)
    return report


# ------------------------------------------------------------- exclusions and diagnoses

def exclusion_list_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per clinic and MRN with its listing span and distinct reasons."""
    excl = read_table(spark, folder, "exclusion_list").filter(F.col("mrn").isNotNull())
    return excl.groupBy("clinic_id", "mrn").agg(
        F.count(F.lit(1)).alias("entries"), F.min("listed_on").alias("first_listed_on"),
        F.max("listed_on").alias("last_listed_on"), F.array_sort(F.collect_set("reason")).alias("reasons"))


def exclusion_hits_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic: listed MRNs, roster rows they remove, listed MRNs seen and unused."""
    roster = read_table(spark, folder, "roster_rows").select("clinic_id", "mrn")
    listed = excluded_keys(read_table(spark, folder, "exclusion_list"))
    roster_keys = roster.filter(F.col("mrn").isNotNull()).groupBy("clinic_id", "mrn").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_key = listed.join(roster_keys, ["clinic_id", "mrn"], "left")
    per_clinic = per_key.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("list_mrns"), F.sum(F.coalesce(F.col("_rows"), F.lit(0))).alias("excluded_rows"),
        _count_if(F.col("_rows").isNotNull()).alias("matched_mrns"))
    clinics = read_table(spark, folder, "clinics").select("clinic_id")
    out = clinics.join(per_clinic, "clinic_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("clinic_id",
                      F.coalesce(F.col("list_mrns"), zero).alias("list_mrns"),
                      F.coalesce(F.col("excluded_rows"), zero).cast("bigint").alias("excluded_rows"),
                      F.coalesce(F.col("matched_mrns"), zero).alias("matched_mrns"),
                      (F.coalesce(F.col("list_mrns"), zero) - F.coalesce(F.col("matched_mrns"), zero)).alias("unused_mrns"))


def diagnosis_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosed patients absent from their clinic's roster, and whether trimming would match them."""
    diag = read_table(spark, folder, "diagnosis_rows").filter(F.col("mrn").isNotNull())
    roster = read_table(spark, folder, "roster_rows").filter(F.col("mrn").isNotNull()).select("clinic_id", "mrn")
    counts = diag.groupBy("clinic_id", "mrn").agg(F.count(F.lit(1)).alias("row_count"))
    orphans = counts.join(roster.distinct(), ["clinic_id", "mrn"], "left_anti")
    trimmed = roster.select("clinic_id", F.btrim(F.col("mrn"), F.lit(" ")).alias("_trimmed")).distinct() \
        .withColumn("trimmed_match", F.lit(True))
    return (orphans.withColumn("_trimmed", F.btrim(F.col("mrn"), F.lit(" ")))
            .join(trimmed, ["clinic_id", "_trimmed"], "left")
            .select("clinic_id", "mrn", "row_count", F.coalesce(F.col("trimmed_match"), F.lit(False)).alias("trimmed_match")))


def code_holders(spark: SparkSession, folder: str) -> DataFrame:
    """(clinic_id, code, holders): long-form patients plus wide-layout roster rows holding each code."""
    diag = read_table(spark, folder, "diagnosis_rows")
    long_pairs = explode_long_codes(diag).filter(F.col("code").isNotNull()).select("clinic_id", "mrn", "code").distinct()
    long_holders = long_pairs.groupBy("clinic_id", "code").agg(F.count(F.lit(1)).alias("holders"))
    clinics = read_table(spark, folder, "clinics").filter(F.col("code_layout") == "wide").select("clinic_id")
    wide_rows = read_table(spark, folder, "roster_rows").join(clinics, "clinic_id", "left_semi")
    wide_holders = (wide_rows.select("clinic_id", F.explode(wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS]))
                                     .alias("code"))
                    .groupBy("clinic_id", "code").agg(F.count(F.lit(1)).alias("holders")))
    return (long_holders.unionByName(wide_holders)
            .groupBy("clinic_id", "code").agg(F.sum("holders").cast("bigint").alias("holders")))


def codes_off_list(spark: SparkSession, folder: str) -> DataFrame:
    """Held codes on neither the CCM list nor the clinic's RPM list."""
    code_lists = read_table(spark, folder, "code_lists")
    rpm = code_lists.filter(F.col("program") == "RPM").select("clinic_id", "code").distinct()
    return (code_holders(spark, folder)
            .join(ccm_lookup(code_lists).select("code"), "code", "left_anti")
            .join(rpm, ["clinic_id", "code"], "left_anti")
            .select("clinic_id", "code", "holders"))


def top_codes_by_clinic(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Each clinic's ``top`` codes by holders, ties broken by code."""
    ranked = code_holders(spark, folder).withColumn("code_rank", F.row_number().over(
        Window.partitionBy("clinic_id").orderBy(F.col("holders").desc(), F.col("code"))))
    return ranked.filter(F.col("code_rank") <= top).select(
        "clinic_id", F.col("code_rank").cast("int").alias("code_rank"), "code", "holders")


def code_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic with an RPM list: RPM codes without a device row, and device rows never usable."""
    code_lists = read_table(spark, folder, "code_lists")
    devices = read_table(spark, folder, "device_map")
    rpm = (code_lists.filter((F.col("program") == "RPM") & F.col("clinic_id").isNotNull())
           .select("clinic_id", "code").distinct())
    device_codes = devices.select("clinic_id", "code").distinct()
    without = (rpm.join(device_codes, ["clinic_id", "code"], "left_anti")
               .groupBy("clinic_id").agg(F.array_sort(F.collect_list("code")).alias("codes_without_device")))
    unusable = (devices.join(rpm, ["clinic_id", "code"], "left_anti")
                .groupBy("clinic_id").agg(F.array_sort(F.collect_list("entry_no")).alias("unusable_entries")))
    counts = rpm.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rpm_codes"))
    empty_str = F.array().cast("array<string>")
    empty_int = F.array().cast("array<bigint>")
    return (counts.join(without, "clinic_id", "left").join(unusable, "clinic_id", "left")
            .select("clinic_id", "rpm_codes",
                    F.coalesce(F.col("codes_without_device"), empty_str).alias("codes_without_device"),
                    F.coalesce(F.col("unusable_entries"), empty_int).alias("unusable_entries")))


def provider_directory_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Provider names on payer_only and wide_codes rosters missing from the clinic's directory."""
    rows = with_clinic(read_table(spark, folder, "roster_rows"), read_table(spark, folder, "clinics"),
                       [PAYER_ONLY, WIDE_CODES])
    names = rows.select("clinic_id", full_name(F.col("provider_first_name"), F.col("provider_last_name"))
                        .alias("provider_full_name")).filter(F.col("provider_full_name").isNotNull())
    directory = read_table(spark, folder, "provider_directory").select(
        "clinic_id", F.col("name").alias("provider_full_name")).distinct()
    return (names.join(directory, ["clinic_id", "provider_full_name"], "left_anti")
            .groupBy("clinic_id", "provider_full_name").agg(F.count(F.lit(1)).alias("row_count")))


def device_shipments(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One row per enrollment-ready RPM patient with a chosen device: what to ship and where.

    The address is the roster's, unchanged. address_complete is true when the
    full address, or street, city, state and zip, are all present (not NULL,
    '' or spaces), so incomplete addresses can be chased before shipping.
    """
    kept = _kept(spark, folder, as_of).filter((F.col("rpm_qualified") == "RPM") & F.col("rpm_device").isNotNull())
    present = {c: ~is_blank(F.col(c)) for c in ("address_line1", "city", "state", "zip", "full_address")}
    complete = present["full_address"] | (present["address_line1"] & present["city"] & present["state"]
                                          & present["zip"])
    return kept.select("row_id", "clinic_id", "mrn", "first_name", "last_name", "rpm_device", "rpm_data_point",
                       "address_line1", "address_line2", "city", "state", "zip", "full_address",
                       complete.alias("address_complete"))
