"""The fused screening plan.

``screen`` runs every rule of every clinic profile in one plan:

1. Each roster row picks up its clinic's profile and values (``clinics`` is a
   small lookup; Spark broadcasts it).
2. A key table holds one row per (clinic_id, [batch], mrn): the lowest row_id
   of the key, whether the clinic excludes the MRN, and, for long-layout
   clinics, the patient's code set matched against the CCM and RPM lists.
   Building it needs only aggregations, whose map-side partial aggregation
   collapses a hot key (a placeholder MRN, or NULL) before the shuffle, and
   joins between tables that have one row per key.
3. The (row_id, clinic_id, mrn) ids join the key table. A placeholder MRN can
   hold a large share of the rows; only these narrow ids are shuffled by key,
   and AQE's skew-join handling splits the hot partition.
4. Wide-layout rows carry their own codes; only their (row, code) pairs that
   hit a list are shuffled and grouped by row_id.
5. The full-width rows meet both results on row_id: the roster is shuffled
   once, on a key that spreads evenly.
6. Every other rule and clean-up is a projection.

Rules only mark rows, so duplicates are decided among all rows, whatever the
other rules decide. Nothing is written back: the flags live in the plan, so no
staging table is left with a rejection flag set.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.columns import SCREENED_COLUMNS, WIDE_CODE_COLUMNS
from caresift.functions.codes import wide_code_set
from caresift.functions.text import is_missing
from caresift.operators.codes import patient_matches, program_columns, row_matches
from caresift.operators.contacts import attach_directory, capitalized, cleaned_phones, filled_email, full_name
from caresift.operators.rules import (
    any_of, blank_key, by_profile, definitely, primary_payer_rejected, secondary_payer_rejected, site_rejected,
)
from caresift.plans.profiles import PROFILES, Profile
from caresift.session import stored
from caresift.sources.tables import Lookups

# The reporting date used when a run gives none and the session sets no
# ``caresift.as_of``: the close of the 2026 screening year the extracts cover.
DEFAULT_AS_OF = _dt.date(2026, 12, 31)

# Rule flags of a screened row, in the order rejection reasons are reported.
PROGRAM_COLUMNS = [
    "combined_diagnoses", "ccm_filtered_diagnoses", "ccm_qualified", "rpm_filtered_diagnoses",
    "rpm_qualified", "rpm_monitoring_reason", "rpm_device", "rpm_data_point",
]
RULE_FLAGS = ["excluded", "duplicate", "blank_mrn", "primary_payer", "secondary_payer", "site", "unqualified"]


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    """The enrollment date of a run: the argument, else ``caresift.as_of``, else DEFAULT_AS_OF."""
    if as_of is None:
        configured = spark.conf.get("caresift.as_of", None)
        as_of = configured if configured else DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    return as_of


def with_clinic(roster: DataFrame, clinics: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Attach each row's profile and clinic values; rows of other clinics drop out."""
    params = (clinics.filter(F.col("profile").isin([p.name for p in profiles]))
              .select("clinic_id", "profile", "code_layout",
                      F.col("facility_name").alias("_clinic_facility"),
                      F.col("email_prefix").alias("_email_prefix"),
                      F.col("email_domain").alias("_email_domain"),
                      F.col("solo_provider_name").alias("_solo_name"),
                      F.col("solo_provider_email").alias("_solo_email")))
    return roster.join(params, "clinic_id", "inner")


def code_layouts(clinics: DataFrame, code_profiles: Sequence[str]) -> set[str]:
    """The code layouts ('long', 'wide') used by clinics of the code-screening profiles.

    Read from the small clinics table when the plan is built, so a run builds
    only the code branches its clinics need: no diagnosis aggregation without
    long-layout clinics, and no second roster pass without wide-layout ones.
    """
    if not code_profiles:
        return set()
    used = (clinics.filter(F.col("profile").isin(list(code_profiles)) & F.col("code_layout").isin("long", "wide"))
            .select("code_layout").distinct().collect())
    return {r.code_layout for r in used}


def pick_layout(uses_codes, layout, long_value, wide_value):
    """The long-layout value for long clinics, the wide-layout value for wide ones, NULL otherwise."""
    return F.when(uses_codes & (layout == "long"), long_value).when(uses_codes & (layout == "wide"), wide_value)


def excluded_keys(exclusions: DataFrame) -> DataFrame:
    """Distinct (clinic_id, mrn) of the exclusion list; NULL MRNs never match."""
    return (exclusions.filter(F.col("mrn").isNotNull())
            .select("clinic_id", "mrn").distinct()
            .withColumn("_excluded", F.lit(True)))


def key_table(rows: DataFrame, exclusions: DataFrame | None, matches: DataFrame | None,
              batch_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (clinic_id, *batch_cols, mrn) with _first_row_id, _excluded and long-form matches."""
    keys = ["clinic_id", *batch_cols, "mrn"]
    table = rows.groupBy(*keys).agg(F.min("row_id").alias("_first_row_id"))
    if exclusions is not None:
        table = table.join(excluded_keys(exclusions), ["clinic_id", "mrn"], "left")
    if matches is not None:
        table = table.join(matches, ["clinic_id", "mrn"], "left")
    return table


def join_keys(rows: DataFrame, table: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Left-join a key table on clinic_id, batch columns and a NULL-safe MRN."""
    keys = ["clinic_id", *batch_cols, "mrn"]
    renamed = table.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(F.col(f"_k_{k}")) if k == "mrn" else rows[k] == F.col(f"_k_{k}")
        cond = part if cond is None else cond & part
    return rows.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def row_rules(profiles: Sequence[Profile]) -> dict[str, Column]:
    """The rules that a row's own values and its clinic decide, as in ``RULE_FLAGS``; needs ``with_clinic``."""
    return {
        "blank_mrn": blank_key(F.col("mrn")),
        "primary_payer": by_profile(profiles, lambda p: primary_payer_rejected(p, F.col("primary_insurance")),
                                    False, key=lambda p: (p.primary_pattern, p.primary_values)),
        "secondary_payer": by_profile(profiles, lambda p: secondary_payer_rejected(p, F.col("secondary_insurance")),
                                      False, key=lambda p: (p.secondary, p.denied_secondary)),
        "site": by_profile(profiles, lambda p: site_rejected(
            p, F.col("place_of_service"), F.col("facility_name"), F.col("_clinic_facility")), False,
            key=lambda p: p.site),
    }


def long_form_matches(lookups: Lookups, code_profiles: Sequence[str]) -> DataFrame:
    """The matched code sets of the patients of long-layout clinics, one row per (clinic_id, mrn)."""
    if lookups.matches is not None:
        return lookups.matches
    long_clinics = (lookups.clinics
                    .filter((F.col("code_layout") == "long") & F.col("profile").isin(code_profiles))
                    .select("clinic_id"))
    diagnoses = lookups.diagnoses.join(long_clinics, "clinic_id", "left_semi")
    return patient_matches(diagnoses, lookups.code_lists, lookups.device_map)


def screen(roster: DataFrame, lookups: Lookups, as_of: _dt.date,
           profiles: Iterable[Profile] | None = None, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Screen roster rows of the clinics whose profile is in ``profiles``.

    Returns every such row with the roster columns, the screened values of the
    working columns, one boolean per rule (``RULE_FLAGS``), ``delete`` (any rule
    marked the row) and ``placeholder_email``. ``batch_cols`` restricts the
    duplicate rule to rows that share those columns (for example one extract file).
    """
    profiles = list(profiles if profiles is not None else PROFILES.values())
    code_profiles = [p.name for p in profiles if p.uses_codes]
    rows = with_clinic(roster, lookups.clinics, profiles)
    layouts = code_layouts(lookups.clinics, code_profiles)

    matches = None
    if "long" in layouts:
        matches = long_form_matches(lookups, code_profiles)

    # The key join runs on a narrow projection, so a hot key moves only ids;
    # its per-row result and the wide-layout matches then meet the full rows
    # on row_id, which shuffles the full-width roster once, evenly.
    ids = rows.select("row_id", "clinic_id", *batch_cols, "mrn")
    per_row = join_keys(ids, key_table(ids, lookups.exclusions, matches, batch_cols), batch_cols).drop(
        "clinic_id", "mrn", *batch_cols)
    keyed = rows.join(per_row, "row_id", "left")

    is_wide = F.col("code_layout") == "wide"
    if "wide" in layouts:
        wide_rows = rows.filter(is_wide & F.col("profile").isin(code_profiles))
        wide = row_matches(wide_rows, lookups.code_lists, lookups.device_map).select(
            "row_id", F.col("_ccm").alias("_w_ccm"), F.col("_rpm").alias("_w_rpm"),
            F.col("_device_entry").alias("_w_device_entry"))
        keyed = keyed.join(wide, "row_id", "left")

    uses_codes = by_profile(profiles, lambda p: F.lit(p.uses_codes), False, key=lambda p: p.uses_codes)
    layout = F.col("code_layout")

    if layouts:
        empty_codes = F.lit(None).cast("array<string>")
        no_device = F.lit(None).cast("struct<entry_no:bigint,device:string,data_point:string>")
        long_or = (lambda c, empty: F.col(c) if "long" in layouts else empty)
        wide_or = (lambda c, empty: F.col(c) if "wide" in layouts else empty)
        wide_codes = wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS]) if "wide" in layouts else empty_codes
        codes = F.when(uses_codes & (layout == "long"), long_or("_codes", empty_codes)).when(
            uses_codes & is_wide, wide_codes)
        programs = program_columns(
            codes,
            pick_layout(uses_codes, layout, long_or("_ccm", empty_codes), wide_or("_w_ccm", empty_codes)),
            pick_layout(uses_codes, layout, long_or("_rpm", empty_codes), wide_or("_w_rpm", empty_codes)),
            pick_layout(uses_codes, layout, long_or("_device_entry", no_device),
                        wide_or("_w_device_entry", no_device)),
            layout)
    else:
        programs = {c: F.lit(None).cast("string") for c in PROGRAM_COLUMNS}
    screened = keyed.withColumns(programs)

    # Identity, payer and site rules; the program rule needs the labels above.
    screened = screened.withColumns({
        "excluded": definitely(F.col("_excluded")),
        "duplicate": definitely(F.col("row_id") != F.col("_first_row_id")),
        **row_rules(profiles),
        "unqualified": uses_codes & F.col("ccm_qualified").isNull() & F.col("rpm_qualified").isNull(),
        "placeholder_email": is_missing(F.col("email")),
    })
    screened = screened.withColumn("delete", any_of(F.col(c) for c in RULE_FLAGS))

    # Contact clean-up.
    recase = by_profile(profiles, lambda p: F.lit(p.recase_names), False, key=lambda p: p.recase_names)

    def phone_rule(p: Profile):
        return (p.phone_chars, p.strip_cell_phone)

    phones = {}
    for p in profiles:
        if phone_rule(p) not in phones:
            phones[phone_rule(p)] = cleaned_phones(F.col("home_phone"), F.col("cell_phone"), p.phone_chars,
                                                   p.strip_cell_phone)
    screened = screened.withColumns({
        "first_name": F.when(recase, capitalized(F.col("first_name"))).otherwise(F.col("first_name")),
        "last_name": F.when(recase, capitalized(F.col("last_name"))).otherwise(F.col("last_name")),
        "home_phone": by_profile(profiles, lambda p: phones[phone_rule(p)][0], key=phone_rule),
        "cell_phone": by_profile(profiles, lambda p: phones[phone_rule(p)][1], key=phone_rule),
        "email": filled_email(F.col("email"), F.col("mrn"), F.col("_email_prefix"), F.col("_email_domain")),
        "enrollment_date": F.date_format(F.lit(as_of), "yyyy-MM-dd"),
    })

    # Providers: a directory lookup by full name, or the clinic's one provider.
    directory_profiles = [p for p in profiles if p.provider == "directory"]
    screened = screened.withColumn("provider_full_name", by_profile(profiles, lambda p: (
        full_name(F.col("provider_first_name"), F.col("provider_last_name")) if p.provider == "directory"
        else F.col("_solo_name") if p.provider == "solo" else F.lit(None).cast("string")),
        key=lambda p: p.provider))
    if directory_profiles:
        screened = attach_directory(screened, lookups.providers)
    else:
        screened = screened.withColumn("_provider_entry", F.lit(None).cast("struct<entry_no:bigint,email:string,signature:string>"))
    screened = screened.withColumns({
        "provider_email": by_profile(profiles, lambda p: (
            F.col("_provider_entry.email") if p.provider == "directory"
            else F.col("_solo_email") if p.provider == "solo" else F.lit(None).cast("string")),
            key=lambda p: p.provider),
        "provider_signature": by_profile(profiles, lambda p: (
            F.col("_provider_entry.signature") if p.provider_signature else F.lit(None).cast("string")),
            key=lambda p: p.provider_signature),
    })
    helpers = [c for c in screened.columns if c.startswith("_")]
    return screened.drop(*helpers)


def kept_rows(screened: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The enrollment-ready rows of a screened roster, with the output columns."""
    return screened.filter(~F.col("delete")).select(*SCREENED_COLUMNS, *extra)


def screen_kept(roster: DataFrame, lookups: Lookups, as_of: _dt.date, profiles: Iterable[Profile] | None = None,
                batch_cols: Sequence[str] = ()) -> DataFrame:
    """``kept_rows`` of ``screen`` with the batch columns, for rosters too large to move whole.

    Repeats are decided among all rows first, on their keys alone. Only rows that
    are the first of their key and pass the rules about their own values are
    stored and go on to exclusions, code sets and clean-up.
    """
    profiles = list(profiles if profiles is not None else PROFILES.values())
    first = roster.groupBy("clinic_id", *batch_cols, "mrn").agg(F.min("row_id").alias("row_id")).select("row_id")
    passing = with_clinic(roster, lookups.clinics, profiles).filter(~any_of(row_rules(profiles).values()))
    candidates = stored(passing.select(*roster.columns).join(first, "row_id", "left_semi"))
    return kept_rows(screen(candidates, lookups, as_of, profiles, batch_cols), extra=batch_cols)


def all_rows(screened: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every screened row with its flag, for profiles that return rejected rows too."""
    return screened.select(*SCREENED_COLUMNS, *extra, "delete")
