"""Diagnosis code sets and their match against the CCM and RPM code lists.

Matching never compares arrays row by row against a list. Codes are exploded to
one row per (entity, code), equi-joined to lookups that hold one row per code
(small, so Spark broadcasts them), and grouped back once per entity. The groups
are bounded by the number of distinct codes an entity holds, and partial
aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.functions.codes import code_pieces, format_codes, wide_code_set
from caresift.plans.profiles import (
    CCM_LABEL, CCM_MIN_CODES, DATA_POINT_DEVICES, DEVICE_DATA_POINTS, MONITORING_REASON,
    RPM_LABEL, RPM_MIN_CODES,
)


def ccm_lookup(code_lists: DataFrame) -> DataFrame:
    """Distinct codes of the shared chronic-care list: (code, _is_ccm)."""
    return (code_lists.filter(F.col("program") == "CCM")
            .select("code").distinct()
            .withColumn("_is_ccm", F.lit(True)))


def best_devices(device_map: DataFrame) -> DataFrame:
    """One row per (clinic_id, code): the device-map entry with the lowest entry_no."""
    return (device_map.groupBy("clinic_id", "code")
            .agg(F.min(F.struct("entry_no", "device", "data_point")).alias("_device_entry")))


def rpm_lookup(code_lists: DataFrame, device_map: DataFrame) -> DataFrame:
    """Each clinic's distinct RPM codes with their best device entry:
    (clinic_id, code, _is_rpm, _device_entry). Devices of codes that are not on
    the clinic's RPM list can never be chosen, so they are not carried."""
    rpm = (code_lists.filter((F.col("program") == "RPM") & F.col("clinic_id").isNotNull())
           .select("clinic_id", "code").distinct())
    return rpm.join(best_devices(device_map), ["clinic_id", "code"], "left").withColumn("_is_rpm", F.lit(True))


def explode_long_codes(diagnoses: DataFrame) -> DataFrame:
    """(clinic_id, mrn, code) per cleaned piece of each diagnosis cell.

    A cell with no code still yields one row with a NULL code, so a patient
    whose cells are all NULL or empty keeps a (NULL) code set. NULL MRNs are
    not patients and are left out.
    """
    return (diagnoses.filter(F.col("mrn").isNotNull())
            .select("clinic_id", "mrn", F.explode_outer(code_pieces(F.col("code"))).alias("code")))


def explode_row_codes(rows: DataFrame, key_cols: Sequence[str] = ("row_id",),
                      columns: Sequence[str] = WIDE_CODE_COLUMNS) -> DataFrame:
    """(key..., clinic_id, code) for each distinct code carried on a wide-layout row."""
    codes = wide_code_set(*[F.col(c) for c in columns])
    return rows.select(*key_cols, "clinic_id", F.explode(codes).alias("code"))


def with_code_flags(code_rows: DataFrame, code_lists: DataFrame, device_map: DataFrame) -> DataFrame:
    """Add _is_ccm, _is_rpm and the code's _device_entry to (…, clinic_id, code) rows."""
    return (code_rows
            .join(ccm_lookup(code_lists), "code", "left")
            .join(rpm_lookup(code_lists, device_map), ["clinic_id", "code"], "left"))


def match_aggregates(with_codes: bool = True) -> list[Column]:
    """Per-entity aggregates over flagged code rows: sorted distinct codes (all,
    CCM-matched, RPM-matched) and the RPM-matched code's device entry with the
    lowest entry_no."""
    aggs = []
    if with_codes:
        aggs.append(F.array_sort(F.collect_set("code")).alias("_codes"))
    aggs += [
        F.array_sort(F.collect_set(F.when(F.col("_is_ccm"), F.col("code")))).alias("_ccm"),
        F.array_sort(F.collect_set(F.when(F.col("_is_rpm"), F.col("code")))).alias("_rpm"),
        F.min(F.when(F.col("_is_rpm"), F.col("_device_entry"))).alias("_device_entry"),
    ]
    return aggs


def patient_matches(diagnoses: DataFrame, code_lists: DataFrame, device_map: DataFrame) -> DataFrame:
    """One row per long-form patient (clinic_id, mrn) with _codes, _ccm, _rpm and _device_entry."""
    # Distinct (patient, code) pairs first: a cheap hash aggregation that also
    # spreads a heavily charted patient's rows over their codes.
    pairs = explode_long_codes(diagnoses).select("clinic_id", "mrn", "code").distinct()
    flagged = with_code_flags(pairs, code_lists, device_map)
    return flagged.groupBy("clinic_id", "mrn").agg(*match_aggregates(with_codes=True))


def patient_code_sets(diagnoses: DataFrame) -> DataFrame:
    """One row per (clinic_id, mrn) of the diagnosis rows with its combined code set."""
    return (explode_long_codes(diagnoses).select("clinic_id", "mrn", "code").distinct()
            .groupBy("clinic_id", "mrn")
            .agg(F.array_sort(F.collect_set("code")).alias("_codes"))
            .select("clinic_id", "mrn", format_codes(F.col("_codes")).alias("combined_diagnoses")))


def row_matches(rows: DataFrame, code_lists: DataFrame, device_map: DataFrame,
                key_cols: Sequence[str] = ("row_id",)) -> DataFrame:
    """Matches of each wide-layout row's own codes, keyed by ``key_cols``.

    Only (row, code) pairs that hit a list are shuffled; rows without a match
    are absent and read as no match.
    """
    flagged = with_code_flags(explode_row_codes(rows, key_cols), code_lists, device_map)
    flagged = flagged.filter(F.col("_is_ccm") | F.col("_is_rpm"))
    return flagged.groupBy(*key_cols).agg(*match_aggregates(with_codes=False))


def map_value(value: Column, mapping: dict[str, str]) -> Column:
    """Translate through a fixed mapping; anything else, or NULL, gives NULL."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(value == F.lit(k), F.lit(v)) if expr is None else expr.when(value == F.lit(k), F.lit(v))
    return expr


def program_columns(codes: Column, ccm: Column, rpm: Column, device_entry: Column, layout: Column) -> dict[str, Column]:
    """The diagnosis, program and device output columns from code arrays.

    Long-layout clinics pick a device and derive its data point; wide-layout
    clinics pick a data point and derive its device.
    """
    rpm_qualified = F.when(F.coalesce(F.size(rpm), F.lit(0)) >= RPM_MIN_CODES, F.lit(RPM_LABEL))
    device = F.when(layout == "long", device_entry.getField("device")).otherwise(
        map_value(device_entry.getField("data_point"), DATA_POINT_DEVICES))
    data_point = F.when(layout == "long", map_value(device_entry.getField("device"), DEVICE_DATA_POINTS)).otherwise(
        device_entry.getField("data_point"))
    return {
        "combined_diagnoses": format_codes(codes),
        "ccm_filtered_diagnoses": format_codes(ccm),
        "ccm_qualified": F.when(F.coalesce(F.size(ccm), F.lit(0)) >= CCM_MIN_CODES, F.lit(CCM_LABEL)),
        "rpm_filtered_diagnoses": format_codes(rpm),
        "rpm_qualified": rpm_qualified,
        "rpm_monitoring_reason": F.when(rpm_qualified.isNotNull(), F.lit(MONITORING_REASON)),
        "rpm_device": device,
        "rpm_data_point": data_point,
    }
