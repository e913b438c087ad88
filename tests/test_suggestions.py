"""Suggested additions to lookup tables on hand-made rows. All entries are made up for the test."""

import os
from collections import Counter
from itertools import combinations

import pytest

from caresift.plans.operator_jobs import patient_code_sets, wide_code_sets
from caresift.plans.suggestions import common_code_sets, match_code_families
from caresift.sources.tables import read_table
from tests.builders import lookups, roster, written


def test_longest_entry_covers_and_a_listed_code_needs_none(spark, tmp_path):
    held = ["E11.9", "E11.65", "E11.6", "E1", "E12", "I10", "e11.9", "I10.1"]
    tables = lookups(spark, "solo_provider", diagnoses=[("1", c) for c in held] + [("2", "E11.65, E11.65"), (None, "E11.7")],
                     ccm=["E11", "E11", "E11.6", "E1", "I1"], rpm=["I10", "I10.1"])
    folder = written(tmp_path, roster_rows=roster(spark, []), clinics=tables.clinics, diagnosis_rows=tables.diagnoses,
                     code_lists=tables.code_lists)
    assert sorted(map(tuple, match_code_families(spark, folder).collect())) == [
        ("C1", "CCM", "E11.65", "E11.6", 2), ("C1", "CCM", "E11.9", "E11", 1)]


def test_sets_that_enough_patients_have_in_full(spark, tmp_path):
    held = {"1": "A,B,C", "2": "A,B,C, C", "3": "A,B", "4": "D", "5": "D", "6": ""}
    tables = lookups(spark, "solo_provider", diagnoses=list(held.items()), ccm=["A", "A", "C"])
    folder = written(tmp_path, roster_rows=roster(spark, []), clinics=tables.clinics, diagnosis_rows=tables.diagnoses,
                     code_lists=tables.code_lists)
    found = {tuple(r.codes): (r.holders, r.share, r.ccm_codes) for r in common_code_sets(spark, folder, 0.4).collect()}
    assert found == {("A", "B"): (3, 0.6, 1), ("A", "C"): (2, 0.4, 2), ("B", "C"): (2, 0.4, 1), ("A", "B", "C"): (2, 0.4, 2)}
    assert {tuple(r.codes) for r in common_code_sets(spark, folder, 0.6).collect()} == {("A", "B")}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_sets_equal_a_level_by_level_search(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    holders = [frozenset(r.combined_diagnoses.split(", ")) for job in (patient_code_sets, wide_code_sets)
               for r in job(spark, folder).collect() if r.combined_diagnoses]
    ccm = {r.code for r in read_table(spark, folder, "code_lists").filter("program = 'CCM'").collect()}
    enough = lambda counts: {s: n for s, n in counts.items() if n / len(holders) >= 0.01}
    level, expected = enough(Counter(frozenset([c]) for h in holders for c in h)), {}
    while level:
        known = set().union(*level)
        size = len(next(iter(level))) + 1
        level = enough(Counter(frozenset(s) for h in holders for s in combinations(sorted(h & known), size)
                               if all(frozenset(t) in level for t in combinations(s, size - 1))))
        expected |= level
    found = common_code_sets(spark, folder).collect()
    assert len(found) == len(expected)
    assert {frozenset(r.codes): (r.holders, r.share, r.ccm_codes) for r in found} == {
        s: (n, n / len(holders), len(s & ccm)) for s, n in expected.items()}
    assert all(r.codes == sorted(r.codes) for r in found)
