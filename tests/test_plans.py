"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products,
group limits before the shuffle, and partial aggregation for hot keys."""

from __future__ import annotations

import os

import pytest

from carelytics import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


LIBRARY_JOBS = [
    "patient_recent_vitals",
    "patient_alert_history",
    "caregiver_unread_alerts",
    "caregiver_patient_avg_steps",
    "staff_threshold_breaches",
    "high_risk_patients",
    "hourly_heart_rate",
    "latest_device_status",
    "audit_action_summary",
    "recent_vitals_all_residents",
    "threshold_breaches_all",
    "daily_vitals_summary",
    "integrity_report",
    "device_silence_gaps",
    "audit_user_sessions",
    "late_upload_report",
    "approx_heart_rate_percentiles",
]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = optimized_plan(getattr(jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name} plans {marker}"


def test_lookback_filter_reaches_the_scan(spark, small):
    plan = optimized_plan(jobs.alert_type_counts(spark, small))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2026-05-13T00:00)]" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = optimized_plan(jobs.fleet_battery_bands(spark, small))
    assert "ReadSchema: struct<batterylevel:int,isactive:boolean>" in plan


def test_recent_vitals_limit_each_group_before_the_shuffle(spark, small):
    plan = optimized_plan(jobs.recent_vitals_all_residents(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_latest_status_aggregates_partially(spark, small):
    plan = optimized_plan(jobs.latest_device_status(spark, small))
    assert "partial_max_by" in plan and "Window" not in plan


def test_sessions_sort_buckets_not_events(spark, small):
    plan = optimized_plan(jobs.audit_user_sessions(spark, small))
    assert "partial_min" in plan


def test_clinician_breaches_are_paired_after_the_sort(spark, small):
    pairing, sort, readings = plan_of(jobs.staff_threshold_breaches(spark, small)).partition("Exchange rangepartitioning")
    assert sort and "Generate inline" in pairing and "minvalue" not in readings.split("Exchange")[0]


def test_threshold_pairs_are_not_shuffled(spark, small):
    plan = optimized_plan(jobs.threshold_breaches_all(spark, small))
    assert "Aggregate" not in plan[: plan.index("Join")]


def test_missing_declared_column_is_an_error(spark, tmp_path):
    from carelytics.sources.tables import read_table

    spark.range(3).withColumnRenamed("id", "patientid").write.parquet(str(tmp_path / "patient.parquet"))
    with pytest.raises(ValueError, match="room_number"):
        read_table(spark, str(tmp_path), "patient")


def test_analyses_take_the_callers_parameters(spark, small):
    from tests.conftest import duck_over

    devices = duck_over(small).execute(
        "SELECT count(*) FROM wearabledevice WHERE assignedpatientid = 2 AND isactive"
    ).fetchone()[0]
    bands = jobs.patient_battery_bands(spark, small, patient_id=2)
    assert sum(r[1] for r in bands.collect()) == devices
    counts = {r["query_name"]: r["row_count"] for r in jobs.saved_queries_with_parameters(spark, small).collect()}
    assert len(counts) == 19
    assert counts["hourly_heart_rate"] == jobs.hourly_heart_rate(spark, small, patient_id=2).count()
    assert counts["low_battery_counts"] == jobs.low_battery_counts(spark, small, battery_threshold=40).count()


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    import tempfile

    from carelytics.__main__ import job_names, main

    names = job_names()
    assert "staff_threshold_breaches" in names and "load_copy_dump" not in names
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "bands")
    assert main(["fleet_battery_bands", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    chosen = os.path.join(tempfile.mkdtemp(prefix="cli-"), "vitals")
    arguments = ["patient_recent_vitals", os.path.join(data_root, "sf0.001"), "--patient-id", "2", "--output", chosen]
    assert main(arguments) == 0
    expected = jobs.patient_recent_vitals(spark, os.path.join(data_root, "sf0.001"), patient_id=2)
    assert sorted(map(str, spark.read.parquet(chosen).collect())) == sorted(map(str, expected.collect()))
    with pytest.raises(SystemExit):
        main(["device_inventory", os.path.join(data_root, "sf0.001"), "--patient-id", "2"])
    assert main(["--list"]) == 0
    assert "fleet_battery_bands" in capsys.readouterr().out
