"""Read clinics' CSV extract files from a folder with one subfolder per clinic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresift.session import stored
from caresift.sources.sinks import csv_field


def path_part(path: Column, from_end: int) -> Column:
    """The last part of a file's address (1), its folder (2) and so on, as plain text."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -from_end), F.lit("+"), F.lit("%2B")))


def extract_records(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, clinic_id, file_name, line_no, line) for every record of ``<path>/<clinic>/<file>``.

    A record may hold quoted line breaks, so one task streams through each
    file; many files are read at once. ``line`` is the record as written, to be
    split by the header of its own file, which has line_no 0. ``file_name``
    includes the clinic, as two clinics may use one name.
    """
    # Every record with more than the one declared field arrives whole in _record.
    raw = (spark.read.schema("_first string, _record string")
           .options(multiLine=True, lineSep="\n", quote='"', escape='"', columnPruning=False, maxCharsPerColumn=-1,
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="",
                    columnNameOfCorruptRecord="_record")
           .csv(f"{path.rstrip('/')}/*/*"))
    address = F.col("_metadata.file_path")
    only = F.when(F.col("_first") != "\r", F.regexp_replace("_first", "\r$", ""))
    records = stored(raw.select(
        F.monotonically_increasing_id().alias("line_id"), path_part(address, 2).alias("clinic_id"),
        F.concat_ws("/", path_part(address, 2), path_part(address, 1)).alias("file_name"),
        F.coalesce("_record", csv_field(only)).alias("line")))
    # Ids of one file's records follow each other, as one task numbered them.
    first = stored(records.groupBy("file_name").agg(F.min("line_id").alias("_first_id")))
    return records.join(first, "file_name").select(
        "line_id", "clinic_id", "file_name", (F.col("line_id") - F.col("_first_id")).cast("int").alias("line_no"), "line")
