"""Screening steps as standalone DataFrame operators on one staged roster.

These are the building blocks a screening run is made of, usable one at a
time on a single clinic's roster with its working columns (see
``WORKING_DEFAULTS``). Each takes and returns a DataFrame, keeps every row
unless it is a selection step, and writes only where its rule applies: rows a
rule does not touch keep their values, so steps compose in any order a
profile needs. ``caresift.plans.screening`` fuses the same rules into one plan
for many clinics at once.

Row order: steps that need "the first row" (duplicates, the first matching
device or provider entry) take the name of an orderable column, by default
``_row_id`` as made by ``with_row_order``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.functions.codes import CODE_SEPARATOR, code_set, format_codes, parse_codes
from caresift.functions.text import capitalize_first, is_blank, is_missing, strip_chars
from caresift.operators.rules import any_of, definitely, flag_rows, reset_flags
from caresift.plans.profiles import (
    CCM_LABEL, CCM_MIN_CODES, DATA_POINT_DEVICES, DEVICE_DATA_POINTS, MONITORING_REASON, OFFICE_PLACE_OF_SERVICE,
    RPM_LABEL, RPM_MIN_CODES,
)
from caresift.sources.sinks import read_csv_files, write_csv_by

__all__ = [
    "read_extract", "with_row_order", "rename_columns", "ensure_columns", "select_kept", "select_all",
    "write_roster", "flag_rows", "flag_blank_key", "flag_payer_pattern", "flag_payer_values", "flag_denied_payer",
    "flag_missing_value", "flag_place_of_service", "flag_other_facility", "flag_unqualified", "reset_flags",
    "flag_excluded", "attach_codes", "match_ccm_codes", "match_rpm_codes", "assign_device", "assign_data_point",
    "attach_provider", "flag_duplicates", "collect_codes", "distinct_codes", "combine_code_columns",
    "clean_code_list", "qualify_ccm", "qualify_rpm", "set_monitoring_reason", "device_to_data_point",
    "data_point_to_device", "capitalize_names", "strip_phone", "choose_phone", "fill_email", "provider_full_name",
    "set_provider", "stamp_enrollment",
]

ROW_ORDER = "_row_id"

# The working columns a staged roster carries, with their starting values.
WORKING_DEFAULTS = {
    "delete": False,
    "provider_full_name": None, "provider_email": None, "provider_signature": None, "enrollment_date": None,
    "combined_diagnoses": None, "ccm_filtered_diagnoses": None, "ccm_qualified": None,
    "rpm_filtered_diagnoses": None, "rpm_qualified": None, "rpm_monitoring_reason": None, "rpm_device": None,
    "rpm_data_point": None,
}

# A character that never occurs in extract text, used so that an unquoted
# empty CSV field reads as NULL while a quoted empty field reads as ''.
_NULL_SENTINEL = "\u0001"


# ------------------------------------------------------------------ sources, schema and sinks

def read_extract(spark: SparkSession, path: str, expected: Sequence[str] | None = None,
                 multi_line: bool = False) -> DataFrame:
    """Load a CSV extract with a header; every column is text, nothing is trimmed.

    An unquoted empty field is NULL and a quoted empty field is ''; doubled
    quotes escape a quote. A file whose header differs from the first one's, or
    a record with another field count than its header, fails the run. With
    ``expected``, the header must hold exactly those names, in order.
    ``multi_line`` allows quoted line breaks, at the cost of reading each file
    in one piece.
    """
    df = (spark.read.options(header=True, inferSchema=False, escape='"', quote='"', nullValue=_NULL_SENTINEL,
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                             multiLine=multi_line, encoding="UTF-8", enforceSchema=False, mode="FAILFAST",
                             columnPruning=False)
          .csv(path))
    if expected is not None and list(df.columns) != list(expected):
        raise ValueError(f"extract header {df.columns} differs from the expected {list(expected)}")
    return df


def with_row_order(df: DataFrame, column: str = ROW_ORDER, source: str = "csv") -> DataFrame:
    """Give each row its load position.

    For Parquet sources the position is (file, row index in the file), exact
    whatever the split layout. For CSV it is (file, block, position within the
    split), stable for a fixed split layout, so take it at the scan and
    persist it before any self-join. Use a real ordering column instead where
    the data has one.
    """
    file_path = F.col("_metadata.file_path").alias("file")
    if source == "parquet":
        return df.withColumn(column, F.struct(file_path, F.col("_metadata.row_index").alias("position")))
    return df.withColumn(column, F.struct(file_path, F.col("_metadata.file_block_start").alias("block"),
                                          F.monotonically_increasing_id().alias("position")))


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename in order; a pair is skipped when its old name is absent or its new name is taken.

    Names compare case-sensitively, and the result is one projection.
    """
    names = list(df.columns)
    for old, new in (mapping.items() if isinstance(mapping, Mapping) else mapping):
        if old in names and new not in names:
            names[names.index(old)] = new
    return df.toDF(*names)


def ensure_columns(df: DataFrame, defaults: Mapping[str, object] = WORKING_DEFAULTS) -> DataFrame:
    """Append missing working columns: ``delete`` FALSE, the others NULL text; existing columns stay."""
    missing = {c: (F.lit(v) if v is not None else F.lit(None).cast("string"))
               for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def select_kept(df: DataFrame) -> DataFrame:
    """All columns of the rows no rule flagged."""
    return df.filter(~F.col("delete"))


def select_all(df: DataFrame) -> DataFrame:
    """Every row with its flag."""
    return df


def write_roster(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Persist a screened roster and return it as read back ('parquet' or 'csv')."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    if fmt == "csv":
        keyed = df.withColumn("_file_set", F.lit("all"))
        write_csv_by(keyed, path, "_file_set", "part")
        return read_csv_files(df.sparkSession, path, keyed.schema).drop("_file_set")
    raise ValueError(f"unknown format {fmt!r}")


# ------------------------------------------------------------------ filters and predicates

def flag_blank_key(df: DataFrame, key: str = "mrn") -> DataFrame:
    """Flag a NULL, empty or spaces-only key."""
    return flag_rows(df, is_blank(F.col(key)))


def flag_payer_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Flag a payer that misses a case-sensitive LIKE pattern; NULL passes."""
    return flag_rows(df, ~F.col(column).like(pattern))


def flag_payer_values(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Flag a payer outside a list of exact names; NULL passes."""
    return flag_rows(df, ~F.col(column).isin(list(allowed)))


def flag_denied_payer(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Flag a payer that is NULL, '' or matches any deny pattern."""
    c = F.col(column)
    return flag_rows(df, is_missing(c) | any_of(c.like(p) for p in patterns))


def flag_missing_value(df: DataFrame, column: str) -> DataFrame:
    """Flag a NULL or '' value; a value of spaces is present."""
    return flag_rows(df, is_missing(F.col(column)))


def flag_place_of_service(df: DataFrame, column: str, code: str = OFFICE_PLACE_OF_SERVICE) -> DataFrame:
    """Flag a place-of-service code other than ``code``; NULL passes."""
    return flag_rows(df, F.col(column) != F.lit(code))


def flag_other_facility(df: DataFrame, column: str, name: str) -> DataFrame:
    """Flag an appointment at any facility but ``name``; NULL passes."""
    return flag_rows(df, F.col(column) != F.lit(name))


def flag_unqualified(df: DataFrame, program_columns: Sequence[str] = ("ccm_qualified", "rpm_qualified")) -> DataFrame:
    """Flag rows whose program labels are all NULL or ''."""
    unqualified = None
    for c in program_columns:
        part = F.coalesce(F.col(c), F.lit("")) == ""
        unqualified = part if unqualified is None else unqualified & part
    return flag_rows(df, unqualified)


# ------------------------------------------------------------------ joins

def flag_excluded(df: DataFrame, exclusions: DataFrame, key: str = "mrn", list_key: str | None = None) -> DataFrame:
    """Flag rows whose key is on the exclusion list (exact match; NULLs and repeats are harmless)."""
    marks = (exclusions.select(F.col(list_key or key).alias("_excluded_key"))
             .filter(F.col("_excluded_key").isNotNull()).distinct())
    joined = df.join(marks, df[key] == marks["_excluded_key"], "left")
    return flag_rows(joined, F.col("_excluded_key").isNotNull()).drop("_excluded_key")


def _replace_where(df: DataFrame, column: str, matched: Column, value: Column) -> DataFrame:
    return df.withColumn(column, F.when(matched, value).otherwise(F.col(column)))


def attach_codes(df: DataFrame, codes: DataFrame, key: str = "mrn", column: str = "combined_diagnoses") -> DataFrame:
    """Set ``column`` from a (key, combined codes) table on every row with that key; others keep theirs."""
    lookup = codes.select(F.col(key).alias("_codes_key"), F.col(column).alias("_codes_value"),
                          F.lit(True).alias("_codes_hit"))
    joined = df.join(lookup, df[key] == lookup["_codes_key"], "left")
    return _replace_where(joined, column, definitely(F.col("_codes_hit")), F.col("_codes_value")).drop(
        "_codes_key", "_codes_value", "_codes_hit")


def _codes_of(df: DataFrame, column: str, order: str) -> DataFrame:
    return df.select(F.col(order).alias("_owner"), F.explode(parse_codes(F.col(column))).alias("_code"))


def _match_codes(df: DataFrame, code_list: DataFrame, target: str, source: str, order: str,
                 list_column: str) -> DataFrame:
    listed = code_list.select(F.col(list_column).alias("_code")).distinct()
    matched = (_codes_of(df, source, order).join(listed, "_code", "inner")
               .groupBy("_owner").agg(format_codes(F.array_sort(F.collect_set("_code"))).alias("_matched")))
    joined = df.join(matched, df[order] == matched["_owner"], "left")
    return joined.withColumn(target, F.col("_matched")).drop("_owner", "_matched")


def match_ccm_codes(df: DataFrame, code_list: DataFrame, order: str = ROW_ORDER, list_column: str = "code",
                    source: str = "combined_diagnoses") -> DataFrame:
    """Set ccm_filtered_diagnoses: the row's codes on the CCM list, distinct and sorted; NULL if none."""
    return _match_codes(df, code_list, "ccm_filtered_diagnoses", source, order, list_column)


def match_rpm_codes(df: DataFrame, code_list: DataFrame, order: str = ROW_ORDER, list_column: str = "code",
                    source: str = "combined_diagnoses") -> DataFrame:
    """Set rpm_filtered_diagnoses: the row's codes on the RPM list, distinct and sorted; NULL if none."""
    return _match_codes(df, code_list, "rpm_filtered_diagnoses", source, order, list_column)


def _first_match(df: DataFrame, devices: DataFrame, value: str, target: str, order: str,
                 device_order: str) -> DataFrame:
    entries = devices.select(F.col("code").alias("_code"), F.struct(F.col(device_order).alias("o"),
                                                                  F.col(value).alias("v")).alias("_entry"))
    picked = (_codes_of(df, "rpm_filtered_diagnoses", order).join(entries, "_code", "inner")
              .groupBy("_owner").agg(F.min("_entry").alias("_entry")))
    joined = df.join(picked, df[order] == picked["_owner"], "left")
    return joined.withColumn(target, F.col("_entry.v")).drop("_owner", "_entry")


def assign_device(df: DataFrame, devices: DataFrame, order: str = ROW_ORDER, device_order: str = ROW_ORDER) -> DataFrame:
    """Set rpm_device: the device of the first device row whose code is RPM-matched; NULL if none."""
    return _first_match(df, devices, "device", "rpm_device", order, device_order)


def assign_data_point(df: DataFrame, devices: DataFrame, order: str = ROW_ORDER,
                      device_order: str = ROW_ORDER) -> DataFrame:
    """Set rpm_data_point: the data point of the first device row whose code is RPM-matched; NULL if none."""
    return _first_match(df, devices, "data_point", "rpm_data_point", order, device_order)


def attach_provider(df: DataFrame, providers: DataFrame, name_column: str = "provider_full_name",
                    fields: Mapping[str, str] = None, order: str = ROW_ORDER) -> DataFrame:
    """Look up provider fields by exact full name; all from the first directory row with that name.

    ``fields`` maps directory columns to roster columns (default email to
    provider_email). Rows without a match keep their values.
    """
    fields = dict(fields or {"email": "provider_email"})
    firsts = providers.groupBy(F.col("name").alias("_provider_name")).agg(
        F.min(F.struct(F.col(order).alias("o"), *[F.col(c) for c in fields])).alias("_provider"))
    joined = df.join(firsts, df[name_column] == firsts["_provider_name"], "left")
    hit = F.col("_provider").isNotNull()
    for source, target in fields.items():
        joined = _replace_where(joined, target, hit, F.col(f"_provider.{source}"))
    return joined.drop("_provider_name", "_provider")


# ------------------------------------------------------------------ aggregation and deduplication

def flag_duplicates(df: DataFrame, key: str = "mrn", order: str = ROW_ORDER) -> DataFrame:
    """Flag every row but the first (lowest ``order``) per key; flagged rows compete too, NULL keys form one group.

    The first row per key is a partial aggregation, so a key held by a large
    share of the rows is collapsed on the map side before the shuffle.
    """
    firsts = df.groupBy(F.col(key).alias("_dup_key")).agg(F.min(order).alias("_first"))
    joined = df.join(firsts, df[key].eqNullSafe(firsts["_dup_key"]), "left")
    return flag_rows(joined, F.col(order) != F.col("_first")).drop("_dup_key", "_first")


def collect_codes(diagnoses: DataFrame, key: str = "mrn", code: str = "code",
                  column: str = "combined_diagnoses") -> DataFrame:
    """One row per key with its code cells joined by commas; NULL cells skipped, NULL if all are NULL."""
    return diagnoses.groupBy(key).agg(
        F.when(F.count(code) > 0, F.array_join(F.array_sort(F.collect_list(code)), ",")).alias(column))


def distinct_codes(df: DataFrame, column: str = "combined_diagnoses", keep_empty: bool = False) -> DataFrame:
    """Split on commas, remove spaces, deduplicate, sort and rejoin with ', '.

    Empty codes are dropped and an empty result is NULL; ``keep_empty`` keeps
    empty codes and gives '' for a list with nothing in it.
    """
    c = F.col(column)
    if keep_empty:
        pieces = F.array_sort(F.array_distinct(F.split(F.replace(c, F.lit(" "), F.lit("")), ",")))
        return df.withColumn(column, F.when(c.isNotNull(), F.array_join(pieces, CODE_SEPARATOR)))
    return df.withColumn(column, format_codes(code_set(c)))


# ------------------------------------------------------------------ projections

def combine_code_columns(df: DataFrame, columns: Sequence[str], target: str = "combined_diagnoses") -> DataFrame:
    """Join code columns with commas; a NULL column leaves an empty slot."""
    return df.withColumn(target, F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def clean_code_list(df: DataFrame, column: str = "combined_diagnoses") -> DataFrame:
    """Collapse runs of commas, then remove spaces."""
    return df.withColumn(column, F.replace(F.regexp_replace(F.col(column), ",+", ","), F.lit(" "), F.lit("")))


def _count_codes(column: str) -> Column:
    return F.coalesce(F.size(parse_codes(F.col(column))), F.lit(0))


def qualify_ccm(df: DataFrame, min_codes: int = CCM_MIN_CODES) -> DataFrame:
    """Label 'CCM' where at least ``min_codes`` CCM codes matched; others keep their label."""
    return _replace_where(df, "ccm_qualified", _count_codes("ccm_filtered_diagnoses") >= min_codes, F.lit(CCM_LABEL))


def qualify_rpm(df: DataFrame, min_codes: int = RPM_MIN_CODES) -> DataFrame:
    """Label 'RPM' where at least ``min_codes`` RPM codes matched; others keep their label."""
    return _replace_where(df, "rpm_qualified", _count_codes("rpm_filtered_diagnoses") >= min_codes, F.lit(RPM_LABEL))


def set_monitoring_reason(df: DataFrame, reason: str = MONITORING_REASON) -> DataFrame:
    """Give RPM rows the monitoring reason, even those with no device."""
    return _replace_where(df, "rpm_monitoring_reason", definitely(F.col("rpm_qualified") == RPM_LABEL), F.lit(reason))


def _map_column(df: DataFrame, source: str, target: str, mapping: Mapping[str, str]) -> DataFrame:
    expr = F.col(target)
    for k, v in reversed(list(mapping.items())):
        expr = F.when(F.col(source) == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(target, expr)


def device_to_data_point(df: DataFrame, mapping: Mapping[str, str] = DEVICE_DATA_POINTS) -> DataFrame:
    """Set the data point a known device measures; other rows keep theirs."""
    return _map_column(df, "rpm_device", "rpm_data_point", mapping)


def data_point_to_device(df: DataFrame, mapping: Mapping[str, str] = DATA_POINT_DEVICES) -> DataFrame:
    """Set the device that measures a known data point; other rows keep theirs."""
    return _map_column(df, "rpm_data_point", "rpm_device", mapping)


def capitalize_names(df: DataFrame, columns: Sequence[str] = ("first_name", "last_name")) -> DataFrame:
    """First character upper case, the rest lower case ('aNN mARIE' becomes 'Ann marie')."""
    return df.withColumns({c: capitalize_first(F.col(c)) for c in columns})


def strip_phone(df: DataFrame, columns: Sequence[str] = ("home_phone",), chars: str = "()- ") -> DataFrame:
    """Remove each character of ``chars`` from the phone columns."""
    return df.withColumns({c: strip_chars(F.col(c), chars) for c in columns})


def choose_phone(df: DataFrame, prefer: str = "cell") -> DataFrame:
    """Pick the contact number into home_phone.

    'cell' overwrites the home phone with the cell phone whenever that is
    neither NULL nor ''; 'home' uses the cell phone only when the home phone
    is missing.
    """
    if prefer == "cell":
        return _replace_where(df, "home_phone", ~is_missing(F.col("cell_phone")), F.col("cell_phone"))
    if prefer == "home":
        return _replace_where(df, "home_phone", is_missing(F.col("home_phone")), F.col("cell_phone"))
    raise ValueError(f"prefer must be 'cell' or 'home', not {prefer!r}")


def fill_email(df: DataFrame, prefix: str, domain: str, key: str = "mrn") -> DataFrame:
    """Replace a NULL or '' email with ``<prefix>+<key>@<domain>``; a NULL key counts as ''."""
    placeholder = F.concat(F.lit(f"{prefix}+"), F.coalesce(F.col(key), F.lit("")), F.lit(f"@{domain}"))
    return _replace_where(df, "email", is_missing(F.col("email")), placeholder)


def provider_full_name(df: DataFrame, first: str = "provider_first_name", last: str = "provider_last_name") -> DataFrame:
    """First and last name joined by a space; NULL if either is NULL."""
    return df.withColumn("provider_full_name", F.concat(F.col(first), F.lit(" "), F.col(last)))


def set_provider(df: DataFrame, name: str, email: str) -> DataFrame:
    """Give every row one fixed provider."""
    return df.withColumns({"provider_full_name": F.lit(name), "provider_email": F.lit(email)})


def stamp_enrollment(df: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Set the enrollment date, as yyyy-MM-dd text; today when ``as_of`` is None."""
    day = F.current_date() if as_of is None else F.lit(
        _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    return df.withColumn("enrollment_date", F.date_format(day, "yyyy-MM-dd"))
