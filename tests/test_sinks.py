"""Written tables and CSV files read back exactly."""

import datetime as dt

import pytest

from caresift.plans.handoff import export_enrollment_csv, write_screened_roster
from caresift.plans.jobs import screen_all_clinics
from caresift.sources.sinks import read_csv_files, write_csv_by, write_partitioned_table
from caresift.testing import compare


def odd_rows(spark):
    # Made-up values that CSV writers commonly get wrong.
    rows = [(1, "0012", None, "", " lead", "trail ", 'say "hi"', "a,b", "007"),
            (2, "0012", "x", None, "", "  ", "", "é", None),
            (3, "C2", "y", "z", "multi space", "tab\tin", '"', ",", "0"),
            (4, "C2", "#", "a\\", "\\", '\\"', "'", '""', " ")]
    return spark.createDataFrame(rows, "row_id bigint, clinic_id string, a string, b string, c string, d string, "
                                       "e string, f string, g string")


def test_csv_round_trip_keeps_null_empty_spaces_and_zeros(spark, tmp_path):
    df = odd_rows(spark)
    write_csv_by(df, str(tmp_path / "csv"))
    back = read_csv_files(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    folders = sorted(p.name for p in (tmp_path / "csv").iterdir() if p.is_dir())
    assert folders == ["clinic=0012", "clinic=C2"]


@pytest.mark.parametrize("value", ["a\nb", "a\r\nb", "\r"])
def test_line_break_in_a_value_fails_the_csv_run_and_not_the_table(spark, tmp_path, value):
    df = spark.createDataFrame([("C1", value), ("C1", "x")], "clinic_id string, a string")
    with pytest.raises(Exception, match="line break in a value"):
        write_csv_by(df, str(tmp_path / "csv"))
    back = write_partitioned_table(df, str(tmp_path / "table"))
    assert {r.a for r in back.collect()} == {value, "x"}


def test_partitioned_table_overwrites_only_clinics_in_run(spark, tmp_path):
    df = odd_rows(spark)
    path = str(tmp_path / "table")
    write_partitioned_table(df, path)
    rerun = df.filter("clinic_id = 'C2'").withColumn("a", df["a"].substr(1, 0))
    back = write_partitioned_table(rerun, path)
    rows = {r.row_id: r for r in back.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[3].a == "" and rows[1].c == " lead" and rows[1].clinic_id == "0012"


def test_screened_roster_round_trips(spark, small, tmp_path):
    expected = screen_all_clinics(spark, small, dt.date(2026, 12, 31)).toPandas()
    assert not compare(write_screened_roster(spark, small, str(tmp_path / "t")), expected)
    assert not compare(export_enrollment_csv(spark, small, str(tmp_path / "c")), expected)


def test_clinic_that_lost_all_rows_is_emptied_and_others_stay(spark, tmp_path):
    df = odd_rows(spark)
    table, files = str(tmp_path / "table"), str(tmp_path / "csv")
    write_partitioned_table(df, table)
    write_csv_by(df, files)
    covered, left = df.filter("clinic_id = 'C2'"), df.filter("clinic_id = 'C2' AND row_id > 4")
    back = write_partitioned_table(left, table, run=covered)
    write_csv_by(left, files, run=covered)
    assert {r.row_id for r in back.collect()} == {1, 2}
    assert {r.row_id for r in read_csv_files(spark, files, df.schema).collect()} == {1, 2}


def test_row_equal_to_the_header_stays(spark, tmp_path):
    df = spark.createDataFrame([("clinic_id", "a"), ("C1", "x")], "clinic_id string, a string")
    write_csv_by(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv_files(spark, str(tmp_path / "csv"), df.schema).collect())) == [("C1", "x"), ("clinic_id", "a")]
