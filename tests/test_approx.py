"""Approximate reports stay within their stated error of the exact answers."""

import math
import os

import pandas as pd

from caresift.plans import approx
from caresift.plans.operator_jobs import patient_code_sets
from caresift.plans.reports import code_holders


def test_distinct_patients(spark, medium):
    roster = pd.read_parquet(os.path.join(medium, "roster_rows.parquet"))
    keep = roster.mrn.notna() & (roster.mrn.fillna("").str.rstrip(" ") != "")
    exact = roster[keep].groupby("clinic_id").mrn.nunique()
    got = {r.clinic_id: r.approx_patients for r in approx.approx_distinct_patients_by_clinic(spark, medium).collect()}
    for clinic, n in exact.items():
        if n < 100:
            assert got[clinic] == n
        assert abs(got[clinic] - n) <= 0.05 * n


def test_top_codes_thresholds(spark, medium):
    holders = code_holders(spark, medium).toPandas()
    patients = patient_code_sets(spark, medium).groupBy("clinic_id").count().toPandas().set_index("clinic_id")["count"]
    roster = pd.read_parquet(os.path.join(medium, "roster_rows.parquet"))
    clinics = pd.read_parquet(os.path.join(medium, "clinics.parquet"))
    wide = roster[roster.clinic_id.isin(clinics[clinics.code_layout == "wide"].clinic_id)].groupby("clinic_id").size()
    total = patients.add(wide, fill_value=0)
    got = {(r.clinic_id, r.code): r.est_holders for r in approx.approx_top_codes(spark, medium).collect()}
    for r in holders.itertuples():
        share = r.holders / total[r.clinic_id]
        if share >= 0.02:
            assert (r.clinic_id, r.code) in got
            assert abs(got[(r.clinic_id, r.code)] - r.holders) <= 0.1 * r.holders
        if share < 0.01:
            assert (r.clinic_id, r.code) not in got


def test_codes_per_patient_quantiles(spark, medium):
    sets = patient_code_sets(spark, medium).toPandas()
    sets["n"] = sets.combined_diagnoses.fillna("").map(lambda s: len(s.split(", ")) if s else 0)
    roster = pd.read_parquet(os.path.join(medium, "roster_rows.parquet"))
    clinics = pd.read_parquet(os.path.join(medium, "clinics.parquet"))
    wide = roster[roster.clinic_id.isin(clinics[clinics.code_layout == "wide"].clinic_id)].copy()
    cols = ["diag_1", "diag_2", "diag_3", "diag_4", "last_visit_codes"]
    wide["n"] = wide[cols].apply(lambda r: len({p.replace(" ", "") for c in r if c is not None
                                                for p in c.split(",") if p.replace(" ", "")}), axis=1)
    ns = pd.concat([sets[["clinic_id", "n"]], wide[["clinic_id", "n"]]])
    got = {r.clinic_id: r for r in approx.approx_codes_per_patient_quantiles(spark, medium).collect()}
    for clinic, group in ns.groupby("clinic_id"):
        values = sorted(group.n)
        assert got[clinic].patients == len(values)
        for q, v in ((0.5, got[clinic].p50), (0.9, got[clinic].p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= 0.01 * len(values) + 1 for rank in ranks)

