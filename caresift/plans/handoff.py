"""Persist the screened roster: a table partitioned by clinic, and CSV files per clinic.

The screened rows are stored first: writing them and finding the clinics that
have none left both read that table, so the roster is screened once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caresift.plans.jobs import screen_all_clinics
from caresift.session import checkpoint_dir, stored
from caresift.sources.sinks import read_csv_files, write_csv_by, write_partitioned_table
from caresift.sources.tables import read_table


def write_screened_roster(spark: SparkSession, folder: str, target: str | None = None, as_of=None) -> DataFrame:
    """Write the enrollment-ready roster partitioned by clinic_id; return it as read back.

    Rerunning replaces only the clinics in the run, also those that no longer
    have an eligible patient. Without ``target`` a fresh
    folder in the session's checkpoint folder is used.
    """
    target = target or f"{checkpoint_dir(spark)}/screened-roster-{uuid.uuid4().hex}"
    return write_partitioned_table(stored(screen_all_clinics(spark, folder, as_of)), target,
                                   run=read_table(spark, folder, "roster_rows"))


def export_enrollment_csv(spark: SparkSession, folder: str, target: str | None = None, as_of=None) -> DataFrame:
    """Write one folder of CSV files per clinic for enrollment staff; return the files as read back."""
    target = target or f"{checkpoint_dir(spark)}/enrollment-csv-{uuid.uuid4().hex}"
    roster = stored(screen_all_clinics(spark, folder, as_of))
    write_csv_by(roster, target, run=read_table(spark, folder, "roster_rows"))
    return read_csv_files(spark, target, roster.schema)
