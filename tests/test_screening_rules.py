"""Screening rules on hand-built rows, including NULL, empty, padded and repeated values."""

import datetime as dt

from caresift.plans import screening
from caresift.plans.profiles import PROFILES
from caresift.plans.screening import screen, screen_kept
from tests.builders import lookups, roster

AS_OF = dt.date(2024, 1, 15)


def run(spark, profile, rows, **kw):
    df = screen(roster(spark, rows), lookups(spark, profile, **kw), AS_OF, [PROFILES[profile]])
    return {r["row_id"]: r for r in (x.asDict() for x in df.collect())}


def ok_payer(profile):
    return {"payer_only": "MEDICARE A AND B", "office_visits": "Medicare Part B", "solo_provider": "MCR MEDICARE B",
            "single_facility": "MEDICARE", "wide_codes": "MEDICARE B"}[profile]


def test_exclusions_match_exactly(spark):
    rows = [{"mrn": "1"}, {"mrn": " 1"}, {"mrn": None}]
    out = run(spark, "payer_only", rows, exclusions=["1", "1", None])
    assert [out[i]["excluded"] for i in (1, 2, 3)] == [True, False, False]
    assert len(out) == 3


def test_first_row_survives_even_if_it_fails_later_rules(spark):
    rows = [{"mrn": "7", "place_of_service": "22"}, {"mrn": "7", "place_of_service": "11"}]
    out = run(spark, "office_visits", rows)
    assert out[1]["site"] and not out[1]["duplicate"]
    assert out[2]["duplicate"] and not out[2]["site"]
    assert out[1]["delete"] and out[2]["delete"]


def test_null_mrns_form_one_duplicate_group(spark):
    out = run(spark, "payer_only", [{"mrn": None}, {"mrn": None}, {"mrn": ""}, {"mrn": "  "}])
    assert [out[i]["duplicate"] for i in (1, 2, 3, 4)] == [False, True, False, False]


def test_blank_mrn(spark):
    out = run(spark, "payer_only", [{"mrn": None}, {"mrn": ""}, {"mrn": "  "}, {"mrn": "\t"}, {"mrn": " 5"}])
    assert [out[i]["blank_mrn"] for i in range(1, 6)] == [True, True, True, False, False]


def test_primary_payer_patterns(spark):
    payers = ["Medicare Advantage", None, "MEDICARE", ""]
    out = run(spark, "office_visits", [{"mrn": str(i), "primary_insurance": p} for i, p in enumerate(payers)])
    assert [out[i]["primary_payer"] for i in range(1, 5)] == [False, False, True, True]


def test_primary_payer_exact_values(spark):
    payers = ["MEDICARE", None, "MEDICARE A AND B", "MEDICARE ", "Medicare Railroad"]
    out = run(spark, "single_facility", [{"mrn": str(i), "primary_insurance": p} for i, p in enumerate(payers)])
    assert [out[i]["primary_payer"] for i in range(1, 6)] == [False, False, True, True, False]


def test_denied_secondary_office_visits(spark):
    payers = ["VA ChampVA", "TRICARE EAST", " ", "East Tricare", "", None]
    out = run(spark, "office_visits", [{"mrn": str(i), "secondary_insurance": p} for i, p in enumerate(payers)])
    assert [out[i]["secondary_payer"] for i in range(1, 7)] == [False, False, False, True, True, True]


def test_denied_secondary_payer_only(spark):
    payers = ["East Tricare", "Medicaid GA", "VA ChampVA", "SC MEDICAID"]
    out = run(spark, "payer_only", [{"mrn": str(i), "secondary_insurance": p} for i, p in enumerate(payers)])
    assert [out[i]["secondary_payer"] for i in range(1, 5)] == [False, False, True, True]


def test_missing_secondary_solo(spark):
    payers = [None, "", " ", "x"]
    out = run(spark, "solo_provider", [{"mrn": str(i), "secondary_insurance": p} for i, p in enumerate(payers)])
    assert [out[i]["secondary_payer"] for i in range(1, 5)] == [True, True, False, False]


def test_site_rules(spark):
    out = run(spark, "office_visits", [{"mrn": str(i), "place_of_service": p}
                                       for i, p in enumerate(["11", " 11", "", None])])
    assert [out[i]["site"] for i in range(1, 5)] == [False, True, True, False]
    out = run(spark, "single_facility", [{"mrn": str(i), "facility_name": f}
                                         for i, f in enumerate(["Main Clinic", "MAIN CLINIC", None])])
    assert [out[i]["site"] for i in range(1, 4)] == [False, True, False]


def test_long_codes_and_programs(spark):
    rows = [{"mrn": "A"}, {"mrn": "B"}, {"mrn": "C"}, {"mrn": "D"}]
    diagnoses = [("A", "I10"), ("A", "I10"), ("B", "I10, E11.9"), ("C", "i10"), ("C", "E119"), ("C", None),
                 ("D", None), ("D", "")]
    out = run(spark, "office_visits", rows, diagnoses=diagnoses, ccm=["I10", "I10", "E11.9"], rpm=["I10", "E11.9"],
              devices=[("I10", "Blood Pressure Monitor", None), ("E11.9", "Glucose Meter", None)])
    assert out[1]["combined_diagnoses"] == "I10" and out[1]["ccm_qualified"] is None
    assert out[2]["ccm_filtered_diagnoses"] == "E11.9, I10" and out[2]["ccm_qualified"] == "CCM"
    assert out[2]["rpm_device"] == "Blood Pressure Monitor" and out[2]["rpm_data_point"] == "Blood Pressure"
    assert out[3]["combined_diagnoses"] == "E119, i10" and out[3]["rpm_filtered_diagnoses"] is None
    assert out[3]["unqualified"]
    assert out[4]["combined_diagnoses"] is None and out[4]["unqualified"]


def test_device_rules(spark):
    rows = [{"mrn": "A"}, {"mrn": "B"}, {"mrn": "C"}]
    diagnoses = [("A", "D13"), ("B", "D20"), ("C", "D9,D12")]
    out = run(spark, "office_visits", rows, diagnoses=diagnoses, rpm=["D13", "D12", "D9"],
              devices=[("D20", "Glucose Meter", None), ("D9", None, None), ("D12", "Scale", None),
                       ("D12", "Pulse Oximeter", None)])
    assert out[1]["rpm_qualified"] == "RPM" and out[1]["rpm_monitoring_reason"] == "Monitoring Physiological Data"
    assert out[1]["rpm_device"] is None
    assert out[2]["rpm_device"] is None and out[2]["rpm_qualified"] is None
    assert out[3]["rpm_device"] is None and out[3]["rpm_data_point"] is None


def test_wide_codes_and_data_points(spark):
    rows = [{"mrn": "A", "diag_2": "I10", "diag_4": "E11.9", "last_visit_codes": "I10, J44.9"},
            {"mrn": "B"},
            {"mrn": "C", "diag_1": "X1"}, {"mrn": "D", "diag_1": "X2"}, {"mrn": "E", "diag_1": "X3"}]
    out = run(spark, "wide_codes", rows, ccm=["I10", "E11.9"], rpm=["X1", "X2", "X3"],
              devices=[("X1", None, "Oxygen Saturation"), ("X2", None, "Oxygen Satuation"), ("X3", None, "Weight")])
    assert out[1]["combined_diagnoses"] == "E11.9, I10, J44.9" and out[1]["ccm_qualified"] == "CCM"
    assert out[2]["combined_diagnoses"] is None
    assert [out[i]["rpm_device"] for i in (3, 4, 5)] == ["Pulse Oximeter", "Pulse Oximeter", None]
    assert out[4]["rpm_data_point"] == "Oxygen Satuation"


def test_contacts(spark):
    rows = [{"mrn": "7", "first_name": "aNN mARIE", "last_name": " BO", "home_phone": "(202) 555-0101",
             "cell_phone": "", "email": None},
            {"mrn": None, "first_name": "", "last_name": None, "home_phone": "(202) 555-0101",
             "cell_phone": "303-555-0102", "email": None},
            {"mrn": "9", "first_name": "ßa", "email": " "}]
    out = run(spark, "office_visits", rows)
    assert (out[1]["first_name"], out[1]["last_name"]) == ("Ann marie", " bo")
    assert (out[2]["first_name"], out[2]["last_name"]) == ("", None)
    assert out[3]["first_name"] == "SSa"
    assert out[1]["home_phone"] == "2025550101" and out[2]["home_phone"] == "303-555-0102"
    assert out[1]["email"] == "clinic+7@example.org" and out[2]["email"] == "clinic+@example.org"
    assert out[3]["email"] == " "
    facility = run(spark, "single_facility", rows)
    assert facility[1]["home_phone"] == "(202) 5550101" and facility[2]["home_phone"] == "3035550102"


def test_providers(spark):
    rows = [{"mrn": "1", "provider_first_name": "Dr", "provider_last_name": "P0"},
            {"mrn": "2", "provider_first_name": None, "provider_last_name": "P0"},
            {"mrn": "3", "provider_first_name": "Dr", "provider_last_name": "P9"}]
    providers = [("Dr P0", "first@example.org", "Sig one"), ("Dr P0", "second@example.org", "Sig two")]
    out = run(spark, "wide_codes", rows, providers=providers)
    assert len(out) == 3
    assert (out[1]["provider_email"], out[1]["provider_signature"]) == ("first@example.org", "Sig one")
    assert out[2]["provider_full_name"] is None and out[2]["provider_email"] is None
    assert out[3]["provider_email"] is None
    solo = run(spark, "solo_provider", rows)
    assert {r["provider_full_name"] for r in solo.values()} == {"Dr Solo"}
    assert run(spark, "payer_only", rows, providers=providers)[1]["provider_signature"] is None


def test_enrollment_date_and_flags_never_null(spark):
    out = run(spark, "wide_codes", [{"mrn": None}, {"mrn": "1", "primary_insurance": "MEDICARE"}])
    assert {r["enrollment_date"] for r in out.values()} == {"2024-01-15"}
    assert all(r["delete"] is not None for r in out.values())


def test_batches_decide_duplicates_per_file(spark):
    rows = [{"mrn": "1", "source_file": "a.csv"}, {"mrn": "1", "source_file": "b.csv"},
            {"mrn": "1", "source_file": "b.csv"}]
    df = screen(roster(spark, rows), lookups(spark, "payer_only"), AS_OF, [PROFILES["payer_only"]],
                batch_cols=("source_file",))
    out = {r.row_id: r.duplicate for r in df.collect()}
    assert out == {1: False, 2: False, 3: True}


def test_hot_key_holding_a_third_of_rows(spark):
    rows = [{"mrn": "000000", "primary_insurance": ok_payer("payer_only"), "secondary_insurance": "Plan G"}
            for _ in range(40)]
    rows += [{"mrn": str(i), "primary_insurance": ok_payer("payer_only"), "secondary_insurance": "Plan G"}
             for i in range(80)]
    out = run(spark, "payer_only", rows, exclusions=["5"])
    hot = sorted(r for r, v in out.items() if v["mrn"] == "000000" and not v["delete"])
    assert hot == [1]
    assert sum(1 for v in out.values() if not v["delete"]) == 1 + 79


def test_only_first_rows_that_pass_their_own_rules_meet_the_code_sets(spark, monkeypatch):
    good = {"primary_insurance": "Medicare Part B", "secondary_insurance": "Some Plan", "place_of_service": "11"}
    rows = [good | r for r in (
        {"mrn": "1"}, {"mrn": "1"}, {"mrn": "1", "source_file": "f2.csv"},
        {"mrn": "2", "place_of_service": "22"}, {"mrn": "2"},  # the repeat does not take the place of the rejected first row
        {"mrn": "3"}, {"mrn": "4"}, {"mrn": None}, {"mrn": "5", "primary_insurance": "Other"})]
    tables = lookups(spark, "office_visits", exclusions=["4"], diagnoses=[(m, "E11") for m in "1245"], rpm=["E11"])
    profiles, went_on = [PROFILES["office_visits"]], []
    monkeypatch.setattr(screening, "stored", lambda df: went_on.append(df) or df)
    kept = screen_kept(roster(spark, rows), tables, AS_OF, profiles, ("source_file",))
    assert sorted(r.row_id for r in went_on[0].collect()) == [1, 3, 6, 7]
    whole = screening.kept_rows(screen(roster(spark, rows), tables, AS_OF, profiles, ("source_file",)), ("source_file",))
    assert sorted(kept.collect()) == sorted(whole.collect()) and sorted(r.row_id for r in kept.collect()) == [1, 3]
