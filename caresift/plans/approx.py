"""Approximate counts for dashboards over very large tables.

Distinct patients use mergeable HLL sketches (``hll_sketch_agg``): one pass,
partial sketches per task, no shuffle of the distinct values themselves. At
small cardinalities the sketch holds the values' hashes exactly, so small
clinics get exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.columns import WIDE_CODE_COLUMNS
from caresift.functions.codes import wide_code_set
from caresift.functions.text import is_blank
from caresift.operators.codes import explode_long_codes
from caresift.sources.tables import read_table

# Sketch size: 2^14 buckets, about 0.8% relative standard error.
DISTINCT_LG_K = 14
# Codes are reported at or above this share of a clinic's holders: midway
# between the share that must be found (2%) and the share that must not (1%).
FREQUENT_SHARE = 0.015
# percentile_approx accuracy: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def _sketch_count(col: str, lg_k: int = DISTINCT_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_patients_by_clinic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-blank MRNs per clinic."""
    roster = read_table(spark, folder, "roster_rows")
    keyed = roster.select("clinic_id", F.when(~is_blank(F.col("mrn")), F.col("mrn")).alias("_mrn"))
    return keyed.groupBy("clinic_id").agg(
        F.coalesce(_sketch_count("_mrn"), F.lit(0)).cast("double").alias("approx_patients"))


def _wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    wide = read_table(spark, folder, "clinics").filter(F.col("code_layout") == "wide").select("clinic_id")
    return read_table(spark, folder, "roster_rows").join(wide, "clinic_id", "left_semi")


def approx_top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each clinic's frequent codes with estimated holder counts, in one pass over the diagnoses."""
    diag = read_table(spark, folder, "diagnosis_rows")
    pieces = explode_long_codes(diag)
    long_codes = (pieces.filter(F.col("code").isNotNull()).groupBy("clinic_id", "code")
                  .agg(_sketch_count("mrn").cast("double").alias("_est")))
    long_totals = pieces.groupBy("clinic_id").agg(_sketch_count("mrn").cast("double").alias("_total"))
    wide = _wide_rows(spark, folder)
    wide_codes = (wide.select("clinic_id", F.explode(wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS])).alias("code"))
                  .groupBy("clinic_id", "code").agg(F.count(F.lit(1)).cast("double").alias("_est")))
    wide_totals = wide.groupBy("clinic_id").agg(F.count(F.lit(1)).cast("double").alias("_total"))
    estimates = long_codes.unionByName(wide_codes).groupBy("clinic_id", "code").agg(F.sum("_est").alias("est_holders"))
    totals = long_totals.unionByName(wide_totals).groupBy("clinic_id").agg(F.sum("_total").alias("_total"))
    return (estimates.join(totals, "clinic_id", "inner")
            .filter(F.col("est_holders") >= F.lit(FREQUENT_SHARE) * F.col("_total"))
            .select("clinic_id", "code", "est_holders"))


def approx_codes_per_patient_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per clinic: patients, and approximate median and 90th percentile of distinct codes per patient."""
    diag = read_table(spark, folder, "diagnosis_rows")
    long_n = (explode_long_codes(diag).groupBy("clinic_id", "mrn")
              .agg(F.count_distinct("code").alias("n")).select("clinic_id", "n"))
    wide_n = _wide_rows(spark, folder).select(
        "clinic_id", F.size(wide_code_set(*[F.col(c) for c in WIDE_CODE_COLUMNS])).cast("bigint").alias("n"))
    quantiles = F.percentile_approx("n", [0.5, 0.9], QUANTILE_ACCURACY)
    return (long_n.unionByName(wide_n).groupBy("clinic_id")
            .agg(F.count(F.lit(1)).alias("patients"), quantiles.alias("_q"))
            .select("clinic_id", "patients", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))
