"""Small hand-built tables for operator tests. All names, numbers and addresses are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caresift.columns import ROSTER_FIELDS
from caresift.sources.tables import Lookups

ROSTER_SCHEMA = ("row_id bigint, clinic_id string, source_file string, extracted_at timestamp_ntz, "
                 "loaded_at timestamp_ntz, " + ", ".join(f"{c} string" for c in ROSTER_FIELDS))
CLINIC_SCHEMA = ("clinic_id string, clinic_name string, profile string, code_layout string, facility_name string, "
                 "email_prefix string, email_domain string, solo_provider_name string, solo_provider_email string")
LAYOUT = {"payer_only": "none", "wide_codes": "wide"}


def roster(spark: SparkSession, rows: list[dict], clinic_id: str = "C1") -> DataFrame:
    names = [f.split()[0] for f in ROSTER_SCHEMA.split(", ")]
    filled = []
    for i, r in enumerate(rows):
        base = {"row_id": i + 1, "clinic_id": clinic_id, "source_file": "f1.csv"}
        base.update(r)
        filled.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(filled, ROSTER_SCHEMA)


def clinics(spark: SparkSession, profile: str, clinic_id: str = "C1", facility: str = "Main Clinic") -> DataFrame:
    return spark.createDataFrame(
        [(clinic_id, "Test clinic", profile, LAYOUT.get(profile, "long"), facility, "clinic", "example.org",
          "Dr Solo", "solo@example.org")], CLINIC_SCHEMA)


def lookups(spark: SparkSession, profile: str, *, exclusions=(), diagnoses=(), ccm=(), rpm=(), devices=(),
            providers=(), clinic_id: str = "C1") -> Lookups:
    return Lookups(
        clinics=clinics(spark, profile, clinic_id),
        exclusions=spark.createDataFrame([(clinic_id, m, None, None) for m in exclusions],
                                         "clinic_id string, mrn string, reason string, listed_on date"),
        diagnoses=spark.createDataFrame([(i + 1, clinic_id, m, c) for i, (m, c) in enumerate(diagnoses)],
                                        "diag_id bigint, clinic_id string, mrn string, code string"),
        code_lists=spark.createDataFrame([("CCM", None, c) for c in ccm] + [("RPM", clinic_id, c) for c in rpm],
                                         "program string, clinic_id string, code string"),
        device_map=spark.createDataFrame([(i + 1, clinic_id, c, d, p) for i, (c, d, p) in enumerate(devices)],
                                         "entry_no bigint, clinic_id string, code string, device string, data_point string"),
        providers=spark.createDataFrame([(i + 1, clinic_id, n, e, s) for i, (n, e, s) in enumerate(providers)],
                                        "entry_no bigint, clinic_id string, name string, email string, signature string"),
    )


def written(folder, **tables: DataFrame) -> str:
    """Write tables as Parquet files of a job's input folder."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
