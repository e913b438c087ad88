"""Report an extract file as complete once its rows have stopped arriving.

A file's rows form batches, each ended by a quiet time without further rows.
These are Spark's session windows over the landing time, which Spark keeps as
state and gives out once the stream's own time has passed their end. Reports are
appended to a Parquet table whose log tells committed files from leftovers, so
a stopped stream goes on without losing or doubling a report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUIET_FOR = _dt.timedelta(days=3)
REPORT_SCHEMA = "clinic_id string, source_file string, batch_rows bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"


def finished_batches(rows: DataFrame, quiet_for: _dt.timedelta = QUIET_FOR) -> DataFrame:
    """Each batch of a streamed roster's files once it is complete; rows must arrive in order of ``loaded_at``."""
    # Session windows need an instant. Counting from 1970 as if in UTC keeps gaps true in any session time zone.
    landed = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', loaded_at)"))
    seconds = quiet_for / _dt.timedelta(seconds=1)
    return (rows.select("clinic_id", "source_file", "loaded_at", landed.alias("landed")).withWatermark("landed", "0 seconds")
            .groupBy("clinic_id", "source_file", F.session_window("landed", f"{seconds:.6f} seconds"))
            .agg(F.count(F.lit(1)).alias("batch_rows"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .drop("session_window"))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """All reports so far, numbered within their file, with the rows it had by then."""
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{path}/reports")
    so_far = Window.partitionBy("clinic_id", "source_file").orderBy("first_loaded_at")  # one row for each report of a file
    return reports.select(
        "clinic_id", "source_file", F.row_number().over(so_far).cast("bigint").alias("report_no"), "batch_rows",
        F.sum("batch_rows").over(so_far).alias("total_rows"), "first_loaded_at", "last_loaded_at")


def report_complete_files(spark: SparkSession, source: str, schema: StructType, path: str,
                          quiet_for: _dt.timedelta = QUIET_FOR, files_per_batch: int = 10) -> DataFrame:
    """Stream the Parquet files that have landed in ``source``, in order of landing, and return all reports so far.

    ``path`` holds the stream's state and the reports. Run again with the same
    ``path`` to go on with files that have landed since. A batch that may still
    grow is not reported.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    (finished_batches(rows, quiet_for).writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", f"{path}/state").trigger(availableNow=True).start(f"{path}/reports").awaitTermination())
    return read_reports(spark, path)
