"""Reports without reference SQL, checked against plain pandas over the same tables."""

import os

import pandas as pd
import pytest


def test_device_shipments_against_pandas(spark, small):
    import datetime as dt

    from caresift.plans.jobs import screen_all_clinics
    from caresift.plans.reports import device_shipments

    kept = screen_all_clinics(spark, small, dt.date(2026, 12, 31)).toPandas()
    roster = pd.read_parquet(os.path.join(small, "roster_rows.parquet")).set_index("row_id")
    want = kept[(kept.rpm_qualified == "RPM") & kept.rpm_device.notna()]

    def present(v):
        return v is not None and v.rstrip(" ") != ""

    expected = {}
    for r in want.itertuples():
        src = roster.loc[r.row_id]
        complete = present(src.full_address) or all(present(src[c]) for c in ("address_line1", "city", "state", "zip"))
        expected[r.row_id] = (r.rpm_device, src.address_line1, src.zip, complete)
    got = {r.row_id: (r.rpm_device, r.address_line1, r.zip, r.address_complete)
           for r in device_shipments(spark, small, dt.date(2026, 12, 31)).collect()}
    assert got == expected and len(got) > 0


def test_unused_column_with_values_can_fail_the_run(spark, small, tmp_path):
    from caresift.plans.reports import validate_roster_columns
    from caresift.sources.tables import read_table

    aliases = read_table(spark, small, "header_aliases")
    read_table(spark, small, "roster_rows").write.parquet(str(tmp_path / "roster_rows.parquet"))
    aliases.filter("canonical_name <> 'mrn'").write.parquet(str(tmp_path / "header_aliases.parquet"))
    with pytest.raises(ValueError) as error:
        validate_roster_columns(spark, str(tmp_path), on_violation="raise")
    assert str(error.value).count(".mrn") == aliases.select("clinic_id").distinct().count()
