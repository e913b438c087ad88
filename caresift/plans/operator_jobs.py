"""Single-rule jobs: one screening rule or clean-up applied to the roster.

Each returns one row per input roster row (keyed by row_id) with the value the
rule gives, so a rule can be inspected on its own. They build only the joins the
rule needs; the fused plan in ``caresift.plans.screening`` combines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.functions.codes import format_codes, wide_code_set
from caresift.operators.codes import patient_code_sets as _patient_code_sets
from caresift.operators.codes import patient_matches, program_columns, row_matches
from caresift.operators.contacts import attach_directory, capitalized, cleaned_phones, filled_email, full_name
from caresift.operators.rules import (
    blank_key, by_profile, definitely, primary_payer_rejected, secondary_payer_rejected, site_rejected,
)
from caresift.plans.profiles import (
    OFFICE_VISITS, PAYER_ONLY, PROFILES, SINGLE_FACILITY, SOLO_PROVIDER, WIDE_CODES, Profile,
)
from caresift.plans.screening import excluded_keys, join_keys, key_table, with_clinic
from caresift.sources.tables import load_lookups, read_table


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_rows")


def _profile_rows(spark: SparkSession, folder: str, profiles: list[Profile]) -> DataFrame:
    clinics = read_table(spark, folder, "clinics")
    return with_clinic(_roster(spark, folder), clinics, profiles)


def join_patients(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Left-join one row per patient.

    ``patients`` is an aggregate that already lies by clinic and MRN. Comparing
    MRNs null-safely makes Spark exchange both sides anew, and only then can it
    split the placeholder MRN that many rows share. A null MRN matches nothing.
    """
    return join_keys(rows, patients.filter(F.col("mrn").isNotNull()))


def flag_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """excluded: the clinic's exclusion list holds exactly this MRN."""
    roster = _roster(spark, folder).select("row_id", "clinic_id", "mrn")
    marks = excluded_keys(read_table(spark, folder, "exclusion_list"))
    return (join_patients(roster, marks)
            .select("row_id", "clinic_id", definitely(F.col("_excluded")).alias("excluded")))


def flag_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """duplicate: a row of the same clinic with the same MRN has a lower row_id."""
    roster = _roster(spark, folder).select("row_id", "clinic_id", "mrn")
    keyed = join_keys(roster, key_table(roster, None, None))
    return keyed.select("row_id", "clinic_id", "mrn",
                        definitely(F.col("row_id") != F.col("_first_row_id")).alias("duplicate"))


def flag_blank_key(spark: SparkSession, folder: str) -> DataFrame:
    """blank: the MRN is NULL, '' or only U+0020 spaces."""
    return _roster(spark, folder).select("row_id", "mrn", blank_key(F.col("mrn")).alias("blank"))


def identity_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that are not excluded, not a repeat MRN of their clinic and not blank."""
    roster = _roster(spark, folder).select("row_id", "clinic_id", "mrn")
    keyed = join_keys(roster, key_table(roster, read_table(spark, folder, "exclusion_list"), None))
    rejected = (definitely(F.col("_excluded")) | definitely(F.col("row_id") != F.col("_first_row_id"))
                | blank_key(F.col("mrn")))
    return keyed.filter(~rejected).select("row_id", "clinic_id", "mrn")


def _rule(spark, folder, profiles, build) -> DataFrame:
    rows = _profile_rows(spark, folder, profiles)
    return rows.select("row_id", "clinic_id", by_profile(profiles, build, False).alias("rejected"))


def flag_primary_payer(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: the primary payer misses the profile's Medicare pattern (NULL passes)."""
    return _rule(spark, folder, [PAYER_ONLY, OFFICE_VISITS, SOLO_PROVIDER, WIDE_CODES],
                 lambda p: primary_payer_rejected(p, F.col("primary_insurance")))


def flag_payer_values(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: a single_facility primary payer that is not one of the two exact Medicare names."""
    return _rule(spark, folder, [SINGLE_FACILITY], lambda p: primary_payer_rejected(p, F.col("primary_insurance")))


def flag_denied_payer(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: the secondary payer is NULL, '' or on the profile's deny list."""
    return _rule(spark, folder, [PAYER_ONLY, WIDE_CODES, OFFICE_VISITS],
                 lambda p: secondary_payer_rejected(p, F.col("secondary_insurance")))


def flag_missing_secondary(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: a solo_provider row with a NULL or '' secondary payer."""
    return _rule(spark, folder, [SOLO_PROVIDER], lambda p: secondary_payer_rejected(p, F.col("secondary_insurance")))


def flag_place_of_service(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: an office_visits appointment whose place of service is not exactly '11'."""
    return _rule(spark, folder, [OFFICE_VISITS], lambda p: site_rejected(
        p, F.col("place_of_service"), F.col("facility_name"), F.col("_clinic_facility")))


def flag_other_facility(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: a single_facility appointment at a facility other than the clinic's own."""
    return _rule(spark, folder, [SINGLE_FACILITY], lambda p: site_rejected(
        p, F.col("place_of_service"), F.col("facility_name"), F.col("_clinic_facility")))


# ---------------------------------------------------------------- codes

def _code_rows(spark: SparkSession, folder: str, layouts=("long", "wide")) -> DataFrame:
    """Roster rows of clinics with the given code layouts, with their clinic's layout."""
    clinics = read_table(spark, folder, "clinics").filter(F.col("code_layout").isin(list(layouts)))
    return _roster(spark, folder).join(clinics.select("clinic_id", "code_layout"), "clinic_id", "inner")


def program_rows(spark: SparkSession, folder: str, layouts=("long", "wide")) -> DataFrame:
    """Roster rows of code-screening clinics with their code set, matches, labels and device."""
    lookups = load_lookups(spark, folder)
    rows = _code_rows(spark, folder, layouts)
    parts = []
    if "long" in layouts:
        long_rows = rows.filter(F.col("code_layout") == "long")
        diagnoses = lookups.diagnoses.join(
            lookups.clinics.filter(F.col("code_layout") == "long").select("clinic_id"), "clinic_id", "left_semi")
        matches = patient_matches(diagnoses, lookups.code_lists, lookups.device_map)
        parts.append(join_patients(long_rows, matches))
    if "wide" in layouts:
        wide_rows = rows.filter(F.col("code_layout") == "wide")
        wide = row_matches(wide_rows, lookups.code_lists, lookups.device_map)
        parts.append(wide_rows.join(wide, "row_id", "left")
                     .withColumn("_codes", wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS])))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part)
    return joined.withColumns(program_columns(F.col("_codes"), F.col("_ccm"), F.col("_rpm"),
                                              F.col("_device_entry"), F.col("code_layout")))


def patient_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each long-form patient's cleaned, distinct, sorted code set."""
    return _patient_code_sets(read_table(spark, folder, "diagnosis_rows"))


def attach_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every long-layout roster row with its patient's combined code set; row count unchanged."""
    rows = _code_rows(spark, folder, ("long",)).select("row_id", "clinic_id", "mrn")
    return join_patients(rows, patient_code_sets(spark, folder)).select(
        "row_id", "clinic_id", "mrn", "combined_diagnoses")


def wide_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide-layout row's code set from its four code columns and last-visit list."""
    rows = _code_rows(spark, folder, ("wide",))
    return rows.select("row_id", "clinic_id",
                       format_codes(wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS])).alias("combined_diagnoses"))


def match_ccm_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The row's codes that are on the shared CCM list."""
    return program_rows(spark, folder).select("row_id", "clinic_id", "ccm_filtered_diagnoses")


def match_rpm_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The row's codes that are on its own clinic's RPM list."""
    return program_rows(spark, folder).select("row_id", "clinic_id", "rpm_filtered_diagnoses")


def qualify_programs(spark: SparkSession, folder: str) -> DataFrame:
    """CCM and RPM labels and the monitoring reason."""
    return program_rows(spark, folder).select(
        "row_id", "clinic_id", "ccm_qualified", "rpm_qualified", "rpm_monitoring_reason")


def flag_unqualified(spark: SparkSession, folder: str) -> DataFrame:
    """rejected: the row qualifies for neither program."""
    rows = program_rows(spark, folder)
    return rows.select("row_id", "clinic_id", "ccm_qualified", "rpm_qualified",
                       (F.col("ccm_qualified").isNull() & F.col("rpm_qualified").isNull()).alias("rejected"))


def assign_device(spark: SparkSession, folder: str) -> DataFrame:
    """Long layout: the device of the RPM-matched code listed first, and its data point."""
    return program_rows(spark, folder, ("long",)).select("row_id", "clinic_id", "rpm_device", "rpm_data_point")


def assign_data_point(spark: SparkSession, folder: str) -> DataFrame:
    """Wide layout: the data point of the RPM-matched code listed first, and its device."""
    return program_rows(spark, folder, ("wide",)).select("row_id", "clinic_id", "rpm_data_point", "rpm_device")


# ---------------------------------------------------------------- contacts

def capitalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """First and last names re-cased: first character upper, the rest lower."""
    rows = _profile_rows(spark, folder, [PAYER_ONLY, OFFICE_VISITS, SINGLE_FACILITY, WIDE_CODES])
    return rows.select("row_id", capitalized(F.col("first_name")).alias("first_name"),
                       capitalized(F.col("last_name")).alias("last_name"))


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phones stripped by the clinic's rule, the cell phone preferred as contact number."""
    clinics = read_table(spark, folder, "clinics").select("clinic_id", "profile")
    rows = _roster(spark, folder).join(clinics, "clinic_id", "left")
    default = PROFILES["payer_only"]
    single = cleaned_phones(F.col("home_phone"), F.col("cell_phone"), SINGLE_FACILITY.phone_chars,
                            SINGLE_FACILITY.strip_cell_phone)
    other = cleaned_phones(F.col("home_phone"), F.col("cell_phone"), default.phone_chars, default.strip_cell_phone)
    is_single = definitely(F.col("profile") == SINGLE_FACILITY.name)
    return rows.select("row_id", F.when(is_single, single[0]).otherwise(other[0]).alias("home_phone"),
                       F.when(is_single, single[1]).otherwise(other[1]).alias("cell_phone"))


def fill_email(spark: SparkSession, folder: str) -> DataFrame:
    """Missing emails replaced by the clinic's placeholder address built from the MRN."""
    clinics = read_table(spark, folder, "clinics").select("clinic_id", "email_prefix", "email_domain")
    rows = _roster(spark, folder).join(clinics, "clinic_id", "left")
    return rows.select("row_id", filled_email(F.col("email"), F.col("mrn"), F.col("email_prefix"),
                                              F.col("email_domain")).alias("email"))


def attach_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Provider full name, and the email (and signature for wide_codes) listed first in the directory."""
    rows = _profile_rows(spark, folder, [PAYER_ONLY, WIDE_CODES]).withColumn(
        "provider_full_name", full_name(F.col("provider_first_name"), F.col("provider_last_name")))
    rows = attach_directory(rows, read_table(spark, folder, "provider_directory"))
    return rows.select("row_id", "provider_full_name", F.col("_provider_entry.email").alias("provider_email"),
                       F.when(F.col("profile") == WIDE_CODES.name, F.col("_provider_entry.signature"))
                       .alias("provider_signature"))
