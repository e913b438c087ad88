"""Headers recognised by their values. The renamed headers are made up for the test."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caresift.plans.header_mapping import assigned, suggest_header_mapping
from caresift.sources.tables import read_table
from tests.builders import written


def suggestions(spark, folder):
    return {(r.clinic_id, r.source_header): r.suggested_column for r in suggest_header_mapping(spark, folder).collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_most_headers_of_clinics_with_enough_lines_are_recognised(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    found = suggestions(spark, folder)
    lines = pd.read_parquet(os.path.join(folder, "incoming_lines.parquet")).query("line_no > 0").clinic_id.value_counts()
    aliases = read_table(spark, folder, "header_aliases").collect()
    judged = [(found[a.clinic_id, a.source_header], a.canonical_name) for a in aliases
              if lines.get(a.clinic_id, 0) >= 100 and (a.clinic_id, a.source_header) in found]
    assert len(judged) > 30 and sum(s == c for s, c in judged) >= 0.85 * len(judged)


def test_names_of_headers_do_not_count(spark, small, tmp_path):
    lines, aliases = read_table(spark, small, "incoming_lines"), read_table(spark, small, "header_aliases")
    clinic = lines.groupBy("clinic_id").count().orderBy(F.desc("count"), "clinic_id").first().clinic_id
    known = aliases.filter(F.col("clinic_id") == clinic).collect()
    own = (F.col("clinic_id") == clinic) & (F.col("line_no") == 0)
    renamed = lines.withColumn("line", F.when(own, F.regexp_replace("line", r"([^,\r]+)", "$1 zz")).otherwise(F.col("line")))
    before = suggestions(spark, written(tmp_path / "a", incoming_lines=lines, header_aliases=aliases))
    after = suggestions(spark, written(tmp_path / "b", incoming_lines=renamed, header_aliases=aliases.filter(F.col("clinic_id") != clinic)))
    pairs = [(before[clinic, a.source_header], after[clinic, f"{a.source_header} zz"]) for a in known if (clinic, a.source_header) in before]
    assert len(pairs) > 10 and all(x == y for x, y in pairs)


def test_headers_of_one_file_never_share_a_column():
    rows = [("C1", "a", "mrn", 5.0, [1]), ("C1", "b", "mrn", 4.0, [1]), ("C1", "b", "zip", 1.0, [1]), ("C1", "a", "zip", 3.0, [1]),
            ("C1", "A", "mrn", 2.0, [2]), ("C1", "c", "", 1.0, [1]), ("C1", "d", "", 1.0, [1]), ("C1", "e", "zip", 0.1, [1, 2])]
    out = assigned(pd.DataFrame(rows, columns=["clinic_id", "source_header", "canonical_name", "likeness", "layouts"]))
    assert dict(zip(out.source_header, out.suggested_column)) == {"a": "zip", "b": "mrn", "A": "mrn", "c": None, "d": None}
