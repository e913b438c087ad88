"""Load the screening tables from a folder of Parquet files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; a damaged table is an error."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class Lookups:
    """The inputs a screening run joins against, apart from the roster.

    ``matches`` may hold the patients' matched code sets of all code-screening
    profiles (``screening.long_form_matches``), so that several runs share them.
    """

    clinics: DataFrame
    exclusions: DataFrame
    diagnoses: DataFrame
    code_lists: DataFrame
    device_map: DataFrame
    providers: DataFrame
    matches: DataFrame | None = None


LOOKUP_TABLES = {
    "clinics": "clinics", "exclusions": "exclusion_list", "diagnoses": "diagnosis_rows",
    "code_lists": "code_lists", "device_map": "device_map", "providers": "provider_directory",
}


def load_lookups(spark: SparkSession, folder: str) -> Lookups:
    """Open the lookup tables; their file listings and footers are read concurrently."""
    with ThreadPoolExecutor(max_workers=len(LOOKUP_TABLES)) as pool:
        frames = dict(zip(LOOKUP_TABLES, pool.map(lambda name: read_table(spark, folder, name),
                                                  LOOKUP_TABLES.values())))
    return Lookups(**frames)
