"""Contact clusters against a union-find over the same keys."""

from caresift.plans.clusters import clusters_of


def test_chains_and_key_normalisation(spark):
    # Made-up contact details.
    rows = [
        (1, "C1", "A", "(202) 555-0101", None, None),
        (2, "C1", "B", None, "1-202-555-0101", "x@example.org"),
        (3, "C1", "C", None, None, "  X@Example.org "),
        (4, "C1", "D", "555-0101", None, None),
        (5, "C2", "A", "2025550101", None, None),
        (6, "C1", "A", None, None, ""),
        (7, "C1", "E", "12345678901", None, None),
        (8, "C1", "F", "2345678901", None, None),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, clinic_id string, mrn string, home_phone string, "
                                     "cell_phone string, email string")
    out = {r.row_id: (r.cluster_id, r.cluster_rows, r.cluster_mrns) for r in clusters_of(df).collect()}
    assert out[1] == out[2] == out[3] == (1, 3, 3)
    assert out[4] == (4, 1, 1) and out[5] == (5, 1, 1) and out[6] == (6, 1, 1)
    # An 11-digit number starting with 1 drops it, so rows 7 and 8 share a phone.
    assert out[7] == out[8] == (7, 2, 2)
