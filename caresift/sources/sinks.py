"""Writers for the screened roster: a Parquet table and CSV hand-off files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_partitions(df: DataFrame, run: DataFrame, partition_col: str) -> list[str]:
    """The partition values of ``run`` of which ``df`` has no row."""
    return [r[0] for r in run.select(partition_col).distinct().join(
        df.select(partition_col).distinct(), partition_col, "left_anti").collect()]


def write_partitioned_table(df: DataFrame, path: str, partition_col: str = "clinic_id",
                            run: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet, one folder per ``partition_col`` value, and return it as read back.

    Dynamic partition overwrite replaces only the partitions present in ``df``.
    ``run`` names all those that the run covered: one without any row left is
    overwritten by an empty one. Other partitions stay as they were. The read uses the written
    schema, so partition values are not re-typed (an id like '0012' stays text).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    for value in empty_partitions(df, run, partition_col) if run is not None else []:
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    schema: StructType = df.schema
    return df.sparkSession.read.schema(schema).parquet(path).select(*df.columns)


def csv_field(value: Column) -> Column:
    """One CSV field: NULL is an unquoted empty field; '' and values holding a comma,
    quote, line break or a leading or trailing space are quoted with quotes doubled."""
    needs_quotes = (value == "") | value.rlike('[,"\\r\\n]') | value.startswith(" ") | value.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def csv_line(columns: Sequence[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c).cast("string")) for c in columns])


def write_csv_by(df: DataFrame, path: str, partition_col: str = "clinic_id", folder_key: str = "clinic",
                 run: DataFrame | None = None) -> None:
    """Write one folder of CSV files per ``partition_col`` value, each file starting with a header.

    Lines are encoded by ``csv_line`` and handed to Spark's CSV writer as a
    single column whose name is the header line; with a separator that never
    occurs and quote escaping off, the writer emits each line unchanged and
    puts the header at the top of every file. It can't do so for a line break
    inside a value, which would come back as two wrong rows: such a value fails
    the run, and the Parquet table can hold it. Folders of ``run`` without any row
    left are overwritten by empty ones.
    """
    header = ",".join(df.columns)
    line = csv_line(df.columns)
    # The message names the folder only: records hold patient details.
    where = F.concat(F.lit(f"line break in a value of a CSV record, {partition_col} "), F.col(partition_col).cast("string"))
    whole = F.when(line.rlike("[\\r\\n]"), F.raise_error(where).cast("string")).otherwise(line)
    lines = df.select(whole.alias(header), F.col(partition_col).alias(folder_key))
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder_key)
     .options(header=True, sep="\u0001", quote='"', escapeQuotes=False, quoteAll=False,
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))
    for value in empty_partitions(df, run, partition_col) if run is not None else []:
        df.select(F.lit("").alias("value")).limit(0).write.mode("overwrite").text(f"{path}/{folder_key}={value}")


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv_by`` back into ``schema``, with the same quoting rules."""
    # Text never holds the null mark, so only unquoted empty fields read as NULL.
    return (spark.read.schema(schema).options(header=True, quote='"', escape='"', nullValue="\u0001", emptyValue="",
                                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path).select(schema.fieldNames()))
