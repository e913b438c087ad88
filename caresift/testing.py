"""Helpers to compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("roster_rows", "diagnosis_rows", "exclusion_list", "extract_lines", "incoming_lines", "clinics", "header_aliases",
          "code_lists", "device_map", "provider_directory", "exclusion_list_before", "code_lists_before", "device_map_before",
          "customer", "orders", "nation", "supplier")


def duckdb_result(folder: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object)
    return sorted((tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(result: DataFrame, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark result and an expected frame, as readable lines."""
    columns = result.columns
    got = rows_of(result.toPandas(), columns)
    want = rows_of(expected, columns)
    if got == want:
        return []
    gs, ws = set(got), set(want)
    problems = [f"rows: got {len(got)}, expected {len(want)}"]
    problems += [f"unexpected {r}" for r in sorted(gs - ws, key=str)[:5]]
    problems += [f"missing {r}" for r in sorted(ws - gs, key=str)[:5]]
    return problems
