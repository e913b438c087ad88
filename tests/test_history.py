"""Jobs over time on hand-made rows. All entries are made up for the test."""

from datetime import date, datetime, timedelta

from caresift.plans.history import exclusions_in_force, extract_differences, rejection_shifts
from tests.builders import lookups, roster, written


def test_listing_of_the_day_of_export_counts(spark, tmp_path):
    rows = roster(spark, [{"mrn": m, "extracted_at": datetime(2026, 3, d, 23, 59)} for m, d in
                          [("1", 9), ("1", 10), ("1", 11), ("1", 20), ("2", 10), (None, 10), ("3", 10)]])
    listed = spark.createDataFrame(
        [("C1", "1", None, date(2026, 3, 10)), ("C1", "1", "b", date(2026, 3, 10)), ("C1", "1", "a", date(2026, 3, 20)),
         ("C1", "1", "c", date(2026, 3, 20)), ("C1", "1", "z", date(2026, 4, 1)), ("C1", None, "n", date(2026, 1, 1)),
         ("C2", "3", "other clinic", date(2026, 1, 1)), ("C1", "2", None, date(2026, 5, 1))] * 2,
        "clinic_id string, mrn string, reason string, listed_on date")
    found = exclusions_in_force(spark, written(tmp_path, roster_rows=rows, exclusion_list=listed)).orderBy("row_id").collect()
    assert [(r.row_id, r.in_force, r.listed_on, r.reason) for r in found] == [
        (1, False, date(2026, 3, 10), "b"), (2, True, date(2026, 3, 10), "b"), (3, True, date(2026, 3, 10), "b"),
        (4, True, date(2026, 3, 20), "a"), (5, False, date(2026, 5, 1), None)]


def test_sets_of_values_are_compared_with_the_last_file_that_holds_the_patient(spark, tmp_path):
    day = lambda d: datetime(2026, 3, d)
    rows = [("f1", 1, "1", "Ann", "x"), ("f1", 1, "1", "Bo", "x"), ("f1", 1, "1", "Cy", "x"), ("f1", 1, "2", "Di", None),
            ("f2", 2, "2", "Di", None), ("f2", 2, "3", "Ed", "y"), ("f2", 2, None, "Flo", "y"),
            ("f0", 3, "1", "Cy", "x"), ("f0", 3, "1", "Ann", "x"), ("f0", 3, "1", "Bo", "x"), ("f0", 3, "1", "Bo", "x"),
            ("f0", 3, "2", "Di", ""), ("f0", 3, None, "Gus", "y"),
            ("f3", 4, "1", "Ann", "x"), ("f3", 4, "1", "Cy", "z"), ("f3", 4, "3", "Ed", "y")]
    df = roster(spark, [{"source_file": f, "extracted_at": day(d), "mrn": m, "first_name": n, "email": e} for f, d, m, n, e in rows])
    found = extract_differences(spark, written(tmp_path, roster_rows=df)).collect()
    assert sorted((r.mrn, r.source_file, r.previous_file, r.changed_columns) for r in found) == [
        ("1", "f3", "f0", ["email", "first_name"]), ("2", "f0", "f2", ["email"])]


def test_only_the_strongest_week_of_a_shift_is_reported(spark, tmp_path):
    monday = datetime(2026, 1, 5)
    rows = [{"mrn": f"{week}-{i}" if week < 6 or i % 2 else " ", "extracted_at": monday + timedelta(weeks=week, days=i % 7),
             "primary_insurance": "MEDICARE A AND B", "secondary_insurance": "Medigap"} for week in range(12) for i in range(20)]
    tables = lookups(spark, "payer_only")
    folder = written(tmp_path, roster_rows=roster(spark, rows), clinics=tables.clinics, exclusion_list=tables.exclusions,
                     diagnosis_rows=tables.diagnoses, code_lists=tables.code_lists, device_map=tables.device_map,
                     provider_directory=tables.providers)
    found = rejection_shifts(spark, folder).filter("reason = 'blank_mrn'").collect()
    assert [(r.week_start, r.share_before, r.share_after) for r in found] == [(date(2026, 2, 16), 0.0, 0.5)]
