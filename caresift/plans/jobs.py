"""Screening jobs over a folder of tables.

Each job takes a session and the folder holding the Parquet tables and returns
a DataFrame; nothing is collected. ``as_of`` is the enrollment date written on
every returned row (see ``resolve_as_of``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.plans.profiles import OFFICE_VISITS, PAYER_ONLY, PROFILES, SINGLE_FACILITY, SOLO_PROVIDER, WIDE_CODES
from caresift.plans.screening import all_rows, kept_rows, resolve_as_of, screen
from caresift.sources.tables import load_lookups, read_table


def screened_roster(spark: SparkSession, folder: str, as_of=None, profiles=None, batch_cols=()) -> DataFrame:
    """Every roster row of the chosen profiles' clinics, screened, with its rule flags."""
    lookups = load_lookups(spark, folder)
    roster = read_table(spark, folder, "roster_rows")
    return screen(roster, lookups, resolve_as_of(spark, as_of), profiles, batch_cols)


def screen_payer_only(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """payer_only clinics: identity and insurance rules, contact clean-up, provider email."""
    return kept_rows(screened_roster(spark, folder, as_of, [PAYER_ONLY]))


def screen_office_visits(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """office_visits clinics: identity, insurance, place of service, CCM/RPM codes and device."""
    return kept_rows(screened_roster(spark, folder, as_of, [OFFICE_VISITS]))


def screen_solo_provider(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """solo_provider clinics: identity, insurance, codes and device; the clinic's one provider."""
    return kept_rows(screened_roster(spark, folder, as_of, [SOLO_PROVIDER]))


def screen_single_facility(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """single_facility clinics: exact Medicare names, own facility only, codes and device."""
    return kept_rows(screened_roster(spark, folder, as_of, [SINGLE_FACILITY]))


def screen_wide_codes(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """wide_codes clinics: codes carried on each row; every row returned with its flag."""
    return all_rows(screened_roster(spark, folder, as_of, [WIDE_CODES]))


def screen_all_clinics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every clinic screened by its own profile in one run: the enrollment-ready roster."""
    return kept_rows(screened_roster(spark, folder, as_of, list(PROFILES.values())))


def screen_each_extract(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Each extract file screened on its own: duplicates are decided within a file,
    exclusions, diagnoses and lookups come from the whole tables."""
    screened = screened_roster(spark, folder, as_of, list(PROFILES.values()), batch_cols=("source_file",))
    return kept_rows(screened, extra=("source_file",))


def payer_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Which payer_only patients pass the identity and insurance rules; values unchanged."""
    screened = screened_roster(spark, folder, None, [PAYER_ONLY])
    return screened.filter(~F.col("delete")).select(
        "row_id", "clinic_id", "mrn", "primary_insurance", "secondary_insurance")
