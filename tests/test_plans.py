"""Shape of the physical plans: no Python, no nested loops or cartesian products, pruned scans."""

import datetime as dt

import pytest

from caresift.plans import jobs, operator_jobs, reports

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.screen_all_clinics, jobs.screen_each_extract, reports.rejection_reasons,
                                 operator_jobs.match_rpm_codes, reports.codes_off_list])
def test_no_slow_operators(spark, small, job):
    plan = plan_of(job(spark, small))
    for name in BANNED:
        assert name not in plan


def test_scans_are_pruned_and_filtered(spark, small):
    plan = plan_of(operator_jobs.flag_blank_key(spark, small))
    assert "ReadSchema: struct<row_id:bigint,mrn:string>" in plan
    plan = plan_of(operator_jobs.flag_place_of_service(spark, small))
    assert "PushedFilters" in plan and "IsNotNull(clinic_id)" in plan


def test_duplicates_use_an_aggregate_not_a_window(spark, small):
    plan = plan_of(jobs.screen_all_clinics(spark, small, dt.date(2026, 12, 31)))
    assert "Window" not in plan


def test_cluster_settings_scale_with_input():
    from caresift.session import cluster_conf

    small = cluster_conf(10 * 2**30, executor_cores=4, executors=10)
    large = cluster_conf(100 * 2**40, executor_cores=8, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (128 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_fused_plan_reads_diagnoses_once(spark, small):
    import re

    plan = plan_of(jobs.screen_all_clinics(spark, small, dt.date(2026, 12, 31)))
    diagnosis_scans = [line for line in plan.splitlines()
                       if "FileScan parquet" in line and "diagnosis_rows" in line]
    assert len(diagnosis_scans) == 1
    assert "Union" not in plan
    assert len(re.findall(r"SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin", plan)) > 0
