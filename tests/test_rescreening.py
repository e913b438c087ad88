"""Which clinics count as changed. All entries are made up for the test."""

from dataclasses import replace

import pytest

from caresift.plans.rescreening import changed_clinics
from caresift.sources.tables import load_lookups
from tests.builders import lookups


def test_repeats_order_and_entry_numbers_change_nothing(spark):
    old = lookups(spark, "solo_provider", exclusions=["1", "2"], ccm=["A", "B"], rpm=["X"],
                  devices=[("X", "Scale", None), ("Y", "Cuff", None)])
    new = lookups(spark, "solo_provider", exclusions=["2", "1", "1", None], ccm=["B", "A", "A"], rpm=["X", "X"],
                  devices=[("X", "Scale", None), ("X", "Cuff", None), ("Y", "Cuff", None)])
    assert changed_clinics(old, new).isEmpty()


@pytest.mark.parametrize("change", [
    {"exclusions": ["2"]}, {"ccm": ["C"]}, {"rpm": ["Y"]},
    {"devices": [("Y", "Cuff", None), ("X", "Scale", None)]}, {"devices": [("X", None, None), ("Y", "Cuff", None)]}])
def test_any_list_that_differs_counts(spark, change):
    lists = {"exclusions": ["1"], "ccm": ["A"], "rpm": ["X"], "devices": [("X", "Scale", None), ("Y", "Cuff", None)]}
    old, new = lookups(spark, "solo_provider", **lists), lookups(spark, "solo_provider", **{**lists, **change})
    assert [r.clinic_id for r in changed_clinics(old, new).collect()] == ["C1"]


def test_only_clinics_with_changes_are_found(spark, small):
    now = load_lookups(spark, small)
    one = now.exclusions.filter("mrn IS NOT NULL").orderBy("clinic_id", "mrn").first()
    before = replace(now, exclusions=now.exclusions.filter((now.exclusions.mrn != one.mrn) | (now.exclusions.clinic_id != one.clinic_id)))
    assert [r.clinic_id for r in changed_clinics(before, now).collect()] == [one.clinic_id]
