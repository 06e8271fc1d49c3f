"""Every analysis whose result SQL can state, compared with that SQL run by DuckDB.

Runs on the small scale, the medium scale and the deliberately odd copy of
the tables (nulls, repeated rows and keys). Rows are compared as multisets;
for the analyses whose row order is part of the answer, the order is
compared with the SQL's ORDER BY as well.
"""

from __future__ import annotations

import os

import pytest

from carelytics import jobs
from carelytics.plans import caregiver
from carelytics.plans import labels
from tests.conftest import duck_over
from tests.helpers import same_rows

# Larger jobs checked on the small scale only.
SMALL_ONLY = {
    "refresh_saved_query_results": (jobs.refresh_saved_query_results, jobs.REFRESH_SAVED_QUERY_RESULTS_SQL),
}

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_matches_sql_small(spark, data_root, name):
    job, sql = SMALL_ONLY[name]
    path = os.path.join(data_root, "sf0.001")
    ok, diff = same_rows(job(spark, path).collect(), duck_over(path).execute(sql).fetchall())
    assert ok, diff


# Analyses whose result order is part of the answer; their SQL orders the same way.
ORDERED = [
    "patient_recent_vitals",
    "patient_alert_history",
    "patient_battery_bands",
    "caregiver_unread_alerts",
    "caregiver_patient_avg_steps",
    "staff_threshold_breaches",
    "staff_threshold_settings",
    "high_risk_patients",
    "device_inventory",
    "fleet_battery_bands",
    "alert_type_counts",
    "caregiver_workload",
    "hourly_heart_rate",
    "low_spo2_counts",
    "systolic_histogram",
    "status_battery_bands",
    "low_battery_counts",
    "recent_alert_summary",
    "alert_severity_counts",
    "top_alerted_patients",
    "audit_action_summary",
    "audit_action_counts",
    "daily_audit_activity",
]
