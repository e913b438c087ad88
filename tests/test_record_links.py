"""Linking people entered twice. All names and addresses are made up for the test."""

import random

from caresift.operators.record_links import link_records

SCHEMA = ("row_id bigint, clinic_id string, first_name string, last_name string, address_line1 string, city string, "
          "state string, zip string, note string")


def people(rnd, households):
    """Families share a last name and an address; first names are few and come up again and again."""
    firsts = ["Ana", "Ben", "Cleo", "Dov", "Eva", "Finn", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lea"]
    rows = []
    for _ in range(households):
        last = "".join(rnd.choices("abcdefgilmnorstu", k=6)).capitalize()
        home = (f"{rnd.randint(1, 999)} {rnd.choice(['Oak', 'Elm', 'Ash'])} St", f"Town{rnd.randint(1, 30)}", "NC", f"{rnd.randint(20000, 20200)}")
        for first in rnd.sample(firsts, rnd.randint(1, 3)):
            rows.append((len(rows), f"C{rnd.randint(1, 2)}", first, last, *home, "x"))
    return rows


def flawed(row, rnd):
    i, clinic, first, last, street, city, state, code, _ = row
    kind = rnd.randrange(5)
    if kind == 0:
        last = last[0] + last[2:]
    elif kind == 1:
        street = None
    elif kind == 2:
        first, last = last.upper(), first
    elif kind == 3:
        street = "7 New Rd"  # moved within the town
    return (i + 100_000, clinic, first, last, street, city, state, code, "y")


def test_finds_copies_among_families_and_namesakes(spark):
    rnd = random.Random(5)
    rows = people(rnd, 400)
    copies = [flawed(r, rnd) for r in rows if rnd.random() < 0.7]
    unknown = [(200_000 + i, *r[1:]) for i, r in enumerate(people(random.Random(6), 100))]
    links = link_records(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(copies + unknown, SCHEMA)).collect()
    right = sum(r.other_id == r.id + 100_000 for r in links)
    assert right >= 0.95 * len(links) and right >= 0.9 * len(copies)
    assert len({r.other_id for r in links}) == len(links) and all(0.5 <= r.probability <= 1 for r in links)


def test_missing_values_and_empty_tables_link_nothing(spark):
    blank = [(1, "C1", None, None, None, None, None, None, None), (2, "C1", " ", "", "-", None, None, "", None), (3,) + (None,) * 8]
    rows, empty = spark.createDataFrame(blank, SCHEMA), spark.createDataFrame([], SCHEMA)
    for a, b in ((rows, rows), (rows, empty), (empty, rows), (empty, empty)):
        assert link_records(a, b).count() == 0
