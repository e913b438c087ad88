"""Names against a directory with typing errors. All names are made up for the test."""

import os
import random
import re

import pandas as pd
import pytest

from caresift.operators.similar_names import nearest_entries
from caresift.plans.suggestions import suggest_providers


def spaced(name):
    return re.sub(" +", " ", name.lower()).strip(" ")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(names, entries, most):
    found = {}
    for scope, name in names:
        near = [(distance(spaced(name), spaced(e)), no, e) for s, no, e in entries if s == scope and e is not None]
        if near and min(near)[0] <= most:
            found[scope, name] = min(near)
    return found


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_equals_comparison_with_every_entry(spark, most):
    rnd = random.Random(most)
    word = lambda a, b: "".join(rnd.choices("abé ", k=rnd.randint(a, b)))
    entries = [("C1" if i % 3 else "C2", i, word(0, 9)) for i in range(60)] + [("C1", 90, None), ("C1", 91, "x" * 3000)]
    names = list({("C1" if i % 2 else "C2", word(0, 10)) for i in range(150)} | {("C1", "x" * 2999 + "Y"), ("C3", "a")})
    found = nearest_entries(spark.createDataFrame([*names, ("C1", None)], "clinic_id string, name string"),
                            spark.createDataFrame(entries, "clinic_id string, entry_no bigint, name string"), most).collect()
    assert len({(r.clinic_id, r.name) for r in found}) == len(found)
    assert {(r.clinic_id, r.name): (r.distance, r.entry_no, r.entry_name) for r in found} == brute_force(names, entries, most)


def test_suggestions_are_the_nearest_entries_of_unlisted_names(spark, odd):
    found = suggest_providers(spark, odd).toPandas()
    directory = pd.read_parquet(os.path.join(odd, "provider_directory.parquet"))
    entries = list(directory[["clinic_id", "entry_no", "name"]].itertuples(index=False, name=None))
    listed = {(c, n) for c, _, n in entries}
    names = list(found[["clinic_id", "provider_full_name"]].itertuples(index=False, name=None))
    assert len(names) == len(set(names)) > 50 and not listed & set(names)
    best = brute_force(names, entries, 2)
    assert {(r.clinic_id, r.provider_full_name): (r.distance, r.suggested_entry_no, r.suggested_name)
            for r in found.itertuples()} == best
    roster = pd.read_parquet(os.path.join(odd, "roster_rows.parquet"))
    clinics = pd.read_parquet(os.path.join(odd, "clinics.parquet")).query("profile in ['payer_only', 'wide_codes']")
    roster = roster[roster.clinic_id.isin(clinics.clinic_id)]
    staged = (roster.provider_first_name + " " + roster.provider_last_name).groupby(roster.clinic_id).value_counts()
    known = {k: n for k, n in staged.items() if k not in listed}
    assert set(brute_force(list(known), entries, 2)) <= set(names)  # no misspelt name of the staged roster is missed
    counts = {(r.clinic_id, r.provider_full_name): r.row_count for r in found.itertuples()}
    assert all(counts[k] >= known[k] for k in counts.keys() & known.keys())
