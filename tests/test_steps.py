"""Standalone screening steps: edge cases, and a chain of steps against the fused plan."""

import datetime as dt

from pyspark.sql import functions as F

from caresift.operators import steps as S
from caresift.plans.profiles import DENIED_SECONDARY_BROAD, DENIED_SECONDARY_OFFICE, OFFICE_VISITS
from caresift.plans.screening import screen
from caresift.sources.tables import load_lookups, read_table


def frame(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" if c != "_row_id" else "_row_id bigint"
                                                 for c in columns))


def values(df, column, order="_row_id"):
    return [r[column] for r in df.orderBy(order).collect()]


def test_read_extract_keeps_null_empty_and_zeros(spark, tmp_path):
    path = tmp_path / "extract.csv"
    # Made-up extract text.
    path.write_text('MRN,Name,Payer,Note\n007,,"","p""q"\n')
    df = S.read_extract(spark, str(path), expected=["MRN", "Name", "Payer", "Note"])
    assert tuple(df.first()) == ("007", None, "", 'p"q')


def test_rename_and_ensure_columns(spark):
    df = frame(spark, [("1", "a", "b")], ["Acct", "mrn", "First"])
    renamed = S.rename_columns(df, [("Acct", "mrn"), ("First", "first_name"), ("acct", "x"), ("Gone", "y")])
    assert renamed.columns == ["Acct", "mrn", "first_name"]
    flagged = S.ensure_columns(renamed.withColumn("delete", F.lit(True)))
    assert flagged.first()["delete"] is True and "rpm_device" in flagged.columns
    assert S.ensure_columns(flagged).columns == flagged.columns


def test_identity_flags(spark):
    df = S.ensure_columns(frame(spark, [(1, "1"), (2, " 1"), (3, None), (4, None), (5, "  "), (6, "\t")],
                                ["_row_id", "mrn"]))
    excl = frame(spark, [("1",), ("1",), (None,)], ["mrn"])
    assert values(S.flag_excluded(df, excl), "delete") == [True, False, False, False, False, False]
    assert values(S.flag_duplicates(df), "delete") == [False, False, False, True, False, False]
    assert values(S.flag_blank_key(df), "delete") == [False, False, True, True, True, False]


def test_payer_and_site_flags(spark):
    cols = ["_row_id", "p", "s", "pos"]
    rows = [(1, "Medicare Advantage", "VA ChampVA", "11"), (2, None, "TRICARE EAST", None),
            (3, "MEDICARE", " ", "22"), (4, "", "East Tricare", " 11"), (5, "x", "", ""), (6, "x", None, "11")]
    df = S.ensure_columns(frame(spark, rows, cols))
    assert values(S.flag_payer_pattern(df, "p", "Medicare%"), "delete") == [False, False, True, True, True, True]
    assert values(S.flag_payer_values(df, "p", ["MEDICARE"]), "delete") == [True, False, False, True, True, True]
    assert values(S.flag_denied_payer(df, "s", DENIED_SECONDARY_OFFICE), "delete") == [
        False, False, False, True, True, True]
    assert values(S.flag_denied_payer(df, "s", DENIED_SECONDARY_BROAD), "delete") == [
        True, True, False, False, True, True]
    assert values(S.flag_missing_value(df, "s"), "delete") == [False, False, False, False, True, True]
    assert values(S.flag_place_of_service(df, "pos"), "delete") == [False, False, True, True, True, False]
    assert values(S.flag_other_facility(df, "pos", "11"), "delete") == [False, False, True, True, True, False]
    assert values(S.reset_flags(S.flag_blank_key(df, "s")), "delete") == [False] * 6


def test_code_lists_from_columns(spark):
    cols = ["_row_id", "d1", "d2", "d3", "d4", "d5"]
    df = S.ensure_columns(frame(spark, [(1, None, "I10", None, "E11.9", "I10, J44.9"), (2, None, None, None, None, None)],
                                cols))
    combined = S.clean_code_list(S.combine_code_columns(df, cols[1:]))
    assert values(S.distinct_codes(combined), "combined_diagnoses") == ["E11.9, I10, J44.9", None]
    assert values(S.distinct_codes(combined, keep_empty=True), "combined_diagnoses") == [", E11.9, I10, J44.9", ""]


def test_codes_programs_and_devices(spark):
    cols = ["_row_id", "mrn"]
    df = S.ensure_columns(frame(spark, [(1, "A"), (2, "B"), (3, "C"), (4, "D")], cols))
    diagnoses = frame(spark, [("A", "I10"), ("A", "I10"), ("B", "I10"), ("B", "E11.9"), ("C", "i10"), ("C", "E119"),
                              ("D", None)], ["mrn", "code"])
    coded = S.distinct_codes(S.clean_code_list(S.attach_codes(df, S.collect_codes(diagnoses))))
    assert values(coded, "combined_diagnoses") == ["I10", "E11.9, I10", "E119, i10", None]
    ccm = frame(spark, [("I10",), ("I10",), ("E11.9",)], ["code"])
    matched = S.qualify_ccm(S.match_ccm_codes(coded, ccm))
    assert values(matched, "ccm_filtered_diagnoses") == ["I10", "E11.9, I10", None, None]
    assert values(matched, "ccm_qualified") == [None, "CCM", None, None]
    rpm = S.set_monitoring_reason(S.qualify_rpm(S.match_rpm_codes(matched, ccm)))
    assert values(rpm, "rpm_qualified") == ["RPM", "RPM", None, None]
    devices = spark.createDataFrame([(1, "I10", "Blood Pressure Monitor", None), (2, "E11.9", "Glucose Meter", None)],
                                    "_row_id bigint, code string, device string, data_point string")
    with_device = S.device_to_data_point(S.assign_device(rpm, devices))
    assert values(with_device, "rpm_device") == ["Blood Pressure Monitor", "Blood Pressure Monitor", None, None]
    assert values(with_device, "rpm_data_point") == ["Blood Pressure", "Blood Pressure", None, None]
    assert values(S.flag_unqualified(with_device), "delete") == [False, False, True, True]


def test_data_point_mapping(spark):
    df = S.ensure_columns(frame(spark, [(1, "Oxygen Saturation"), (2, "Oxygen Satuation"), (3, "Weight")],
                                ["_row_id", "rpm_data_point"]))
    assert values(S.data_point_to_device(df), "rpm_device") == ["Pulse Oximeter", "Pulse Oximeter", None]


def test_contacts_and_providers(spark):
    cols = ["_row_id", "mrn", "first_name", "home_phone", "cell_phone", "email", "provider_first_name",
            "provider_last_name"]
    rows = [(1, "7", "aNN mARIE", "(202) 555-0101", "", None, "Dr", "P0"),
            (2, None, " BO", "(202) 555-0101", "303-555-0102", None, None, "P0"),
            (3, "9", "", None, None, " ", "Dr", "P1")]
    df = S.ensure_columns(frame(spark, rows, cols))
    assert values(S.capitalize_names(df, ["first_name"]), "first_name") == ["Ann marie", " bo", ""]
    phones = S.choose_phone(S.strip_phone(df))
    assert values(phones, "home_phone") == ["2025550101", "303-555-0102", None]
    assert values(S.choose_phone(df, prefer="home"), "home_phone") == ["(202) 555-0101", "(202) 555-0101", None]
    assert values(S.fill_email(df, "clinic", "example.org"), "email") == [
        "clinic+7@example.org", "clinic+@example.org", " "]
    named = S.provider_full_name(df)
    assert values(named, "provider_full_name") == ["Dr P0", None, "Dr P1"]
    directory = spark.createDataFrame([(2, "Dr P0", "second@example.org"), (1, "Dr P0", "first@example.org")],
                                      "_row_id bigint, name string, email string")
    looked_up = S.attach_provider(named, directory)
    assert looked_up.count() == 3
    assert values(looked_up, "provider_email") == ["first@example.org", None, None]
    solo = S.set_provider(df, "Dr Solo", "solo@example.org")
    assert set(values(solo, "provider_full_name")) == {"Dr Solo"}
    assert set(values(S.stamp_enrollment(df, "2024-01-15"), "enrollment_date")) == {"2024-01-15"}


def test_write_roster_round_trip(spark, tmp_path):
    df = S.ensure_columns(frame(spark, [(1, "007", None, ""), (2, " x ", "a,b", 'q"')], ["_row_id", "a", "b", "c"]))
    for fmt in ("parquet", "csv"):
        back = S.write_roster(df, str(tmp_path / fmt), fmt)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_chain_of_steps_equals_fused_plan(spark, small):
    lookups = load_lookups(spark, small)
    clinic = lookups.clinics.filter(F.col("profile") == OFFICE_VISITS.name).orderBy("clinic_id").first()
    cid = clinic.clinic_id
    roster = read_table(spark, small, "roster_rows").filter(F.col("clinic_id") == cid)
    fused = screen(roster, lookups, dt.date(2026, 12, 31), [OFFICE_VISITS])

    df = S.ensure_columns(roster.withColumn("_row_id", F.col("row_id")))
    df = S.flag_excluded(df, lookups.exclusions.filter(F.col("clinic_id") == cid))
    df = S.flag_duplicates(df)
    df = S.flag_blank_key(df)
    df = S.flag_payer_pattern(df, "primary_insurance", OFFICE_VISITS.primary_pattern)
    df = S.flag_denied_payer(df, "secondary_insurance", OFFICE_VISITS.denied_secondary)
    df = S.flag_place_of_service(df, "place_of_service")
    diagnoses = lookups.diagnoses.filter((F.col("clinic_id") == cid) & F.col("mrn").isNotNull())
    df = S.distinct_codes(S.clean_code_list(S.attach_codes(df, S.collect_codes(diagnoses))))
    ccm = lookups.code_lists.filter(F.col("program") == "CCM")
    rpm = lookups.code_lists.filter((F.col("program") == "RPM") & (F.col("clinic_id") == cid))
    df = S.qualify_ccm(S.match_ccm_codes(df, ccm))
    df = S.set_monitoring_reason(S.qualify_rpm(S.match_rpm_codes(df, rpm)))
    devices = lookups.device_map.filter(F.col("clinic_id") == cid)
    df = S.device_to_data_point(S.assign_device(df, devices, device_order="entry_no"))
    df = S.flag_unqualified(df)
    df = S.capitalize_names(df)
    df = S.choose_phone(S.strip_phone(df))
    df = S.fill_email(df, clinic.email_prefix, clinic.email_domain)
    df = S.stamp_enrollment(df, dt.date(2026, 12, 31))

    columns = ["row_id", "first_name", "last_name", "home_phone", "cell_phone", "email", "enrollment_date",
               "combined_diagnoses", "ccm_filtered_diagnoses", "ccm_qualified", "rpm_filtered_diagnoses",
               "rpm_qualified", "rpm_monitoring_reason", "rpm_device", "rpm_data_point", "delete"]
    chained = sorted(tuple(r) for r in df.select(*columns).collect())
    assert chained == sorted(tuple(r) for r in fused.select(*columns).collect())
    assert len(chained) > 0


def test_row_order_follows_the_files(spark, tmp_path):
    df = spark.range(0, 50, numPartitions=1).selectExpr("CAST(id AS STRING) AS mrn")
    df.write.parquet(str(tmp_path / "pq"))
    df.write.option("header", True).csv(str(tmp_path / "csv"))
    for source, frame_ in (("parquet", spark.read.parquet(str(tmp_path / "pq"))),
                           ("csv", S.read_extract(spark, str(tmp_path / "csv")))):
        ordered = S.with_row_order(frame_, source=source).orderBy("_row_id").select("mrn").collect()
        assert [r.mrn for r in ordered] == [str(i) for i in range(50)]
