"""Runnable jobs: each takes a Spark session and the folder holding the care tables.

Every job reads the tables it needs from ``data_dir`` (one Parquet table per
name, see ``sources.tables``), applies the session settings of
``carelytics.session`` and returns the analysis as a lazy DataFrame, with the
saved dashboard's parameters as defaults. The reporting instant is the
``carelytics.as_of`` session setting when present, else
``functions.time.DEFAULT_AS_OF``.
"""

from __future__ import annotations

import functools
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.functions.time import DEFAULT_AS_OF
from carelytics.operators import integrity
from carelytics.operators import loading as loading_ops
from carelytics.plans import activity, administrator, bulk, caregiver, charts, clinician, document_alerts
from carelytics.plans import document_audit, document_devices, document_vitals, loading, models, resident, sketches
from carelytics.plans import episodes, labels, punctuality, timestamps, trends, wearers
from carelytics.schemas import COLLECTIONS
from carelytics.session import configure, scratch_path, store
from carelytics.sources import copy_dump, export, sinks
from carelytics.sources.documents import READ_SENSOR_READINGS_SQL, documents, nested_documents, read_collection
from carelytics.sources.tables import CareData


def _data(spark: SparkSession, data_dir: str) -> CareData:
    """Apply the session settings and open the tables below ``data_dir``."""
    configure(spark)
    return CareData(spark, data_dir)


def reporting_instant(spark: SparkSession) -> str:
    """The reporting instant: the ``carelytics.as_of`` session setting, else the default."""
    return spark.conf.get("carelytics.as_of", None) or DEFAULT_AS_OF


def _docs(d: CareData, name: str, *fields: str) -> DataFrame:
    """Parsed documents of a collection; only ``fields`` are extracted from the JSON text."""
    return documents(d.table(name), name, only=list(fields) or None)


# --- resident -------------------------------------------------------------


def patient_recent_vitals(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """A resident's newest twenty readings over all their devices."""
    d = _data(spark, data_dir)
    return resident.patient_recent_vitals(d.healthrecord, d.wearabledevice, patient_id=patient_id, n=20)


def patient_alert_history(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """All alerts on a resident's readings, newest first, with the recipient's name."""
    d = _data(spark, data_dir)
    return resident.patient_alert_history(
        d.alert,
        d.healthrecord,
        d.wearabledevice,
        d.caregiver,
        patient_id=patient_id,
    )


def patient_battery_bands(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """A resident's active devices per battery band."""
    d = _data(spark, data_dir)
    return resident.patient_battery_bands(d.wearabledevice, patient_id=patient_id)


# --- caregiver ------------------------------------------------------------


def caregiver_unread_alerts(spark: SparkSession, data_dir: str, caregiver_id: int = 1) -> DataFrame:
    """Unread alerts sent to a caregiver that trace to a resident, newest first."""
    d = _data(spark, data_dir)
    return caregiver.caregiver_unread_alerts(
        d.alert,
        d.healthrecord,
        d.wearabledevice,
        d.patient,
        caregiver_id=caregiver_id,
    )


def caregiver_patient_avg_steps(spark: SparkSession, data_dir: str, caregiver_id: int = 1, days: int = 7) -> DataFrame:
    """Mean steps over the last ``days`` days per reading of a caregiver's residents, by name."""
    d = _data(spark, data_dir)
    return caregiver.caregiver_patient_avg_steps(
        d.healthrecord,
        d.wearabledevice,
        d.patient,
        d.patientcaregiverjunction,
        caregiver_id=caregiver_id,
        as_of=reporting_instant(spark),
        days=days,
    )


def caregiver_today_alert_summary(spark: SparkSession, data_dir: str, caregiver_id: int = 1) -> DataFrame:
    """A caregiver's alerts on the reporting date: total, responded, unread."""
    d = _data(spark, data_dir)
    return caregiver.caregiver_today_alert_summary(d.alert, caregiver_id=caregiver_id, as_of=reporting_instant(spark))


# --- clinician ------------------------------------------------------------


def staff_threshold_breaches(spark: SparkSession, data_dir: str, staff_id: int = 1) -> DataFrame:
    """Readings that break a clinician's thresholds, over all history."""
    d = _data(spark, data_dir)
    return clinician.staff_threshold_breaches(
        d.healththreshold, d.patient, d.healthrecord, d.wearabledevice, staff_id=staff_id
    )


def staff_threshold_settings(spark: SparkSession, data_dir: str, staff_id: int = 1) -> DataFrame:
    """A clinician's thresholds with resident names."""
    d = _data(spark, data_dir)
    return clinician.staff_threshold_settings(d.healththreshold, d.patient, staff_id=staff_id)


def high_risk_patients(spark: SparkSession, data_dir: str, alert_threshold: int = 5, days: int = 30) -> DataFrame:
    """Resident names with more than ``alert_threshold`` alerts in the last ``days`` days."""
    d = _data(spark, data_dir)
    return clinician.high_risk_patients(
        d.alert,
        d.healthrecord,
        d.wearabledevice,
        d.patient,
        as_of=reporting_instant(spark),
        alert_threshold=alert_threshold,
        days=days,
    )


# --- administrator --------------------------------------------------------


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device with its state and resident name."""
    d = _data(spark, data_dir)
    return administrator.device_inventory(d.wearabledevice, d.patient)


def fleet_battery_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """All active devices per battery band."""
    d = _data(spark, data_dir)
    return administrator.fleet_battery_bands(d.wearabledevice)


def alert_type_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Alerts per type over the last ``days`` days."""
    d = _data(spark, data_dir)
    return administrator.alert_type_counts(d.alert, as_of=reporting_instant(spark), days=days)


def patient_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, mean age and residents aged eighty or more."""
    d = _data(spark, data_dir)
    return administrator.patient_age_summary(d.patient, elderly_age=80)


def caregiver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows per caregiver name, including caregivers with none."""
    d = _data(spark, data_dir)
    return administrator.caregiver_workload(d.caregiver, d.patientcaregiverjunction)


# --- document collections ---------------------------------------------------


def hourly_heart_rate(spark: SparkSession, data_dir: str, patient_id: int = 1) -> DataFrame:
    """A resident's hourly mean heart rate and reading count over the last day."""
    d = _data(spark, data_dir)
    return document_vitals.hourly_heart_rate(
        _docs(d, "sensor_readings", "patient_id", "timestamp", "heart_rate"),
        patient_id=patient_id,
        as_of=reporting_instant(spark),
        hours=24,
    )


def low_spo2_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Readings with SpO2 under 92 per resident over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_vitals.low_spo2_counts(
        _docs(d, "sensor_readings", "patient_id", "timestamp", "spo2"),
        as_of=reporting_instant(spark),
        days=days,
    )


def systolic_histogram(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Readings per systolic bucket over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_vitals.systolic_histogram(
        _docs(d, "sensor_readings", "timestamp", "blood_pressure"),
        as_of=reporting_instant(spark),
        days=days,
    )


def latest_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest whole status report per sensor."""
    d = _data(spark, data_dir)
    return document_devices.latest_device_status(
        _docs(d, "device_status", "sensor_id", "patient_id", "timestamp", "battery_level", "is_active")
    )


def status_battery_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status reports per battery band over all history."""
    d = _data(spark, data_dir)
    return document_devices.status_battery_bands(_docs(d, "device_status", "battery_level"))


def low_battery_counts(spark: SparkSession, data_dir: str, battery_threshold: int = 20) -> DataFrame:
    """Active low-battery status reports per sensor over all history."""
    d = _data(spark, data_dir)
    return document_devices.low_battery_counts(
        _docs(d, "device_status", "sensor_id", "battery_level", "is_active"),
        battery_threshold=battery_threshold,
    )


def recent_alert_summary(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Count and latest time per alert type over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_alerts.recent_alert_summary(
        _docs(d, "alerts", "alert_type", "timestamp"),
        as_of=reporting_instant(spark),
        days=days,
    )


def alert_severity_counts(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Alert documents per severity over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_alerts.alert_severity_counts(
        _docs(d, "alerts", "severity", "timestamp"),
        as_of=reporting_instant(spark),
        days=days,
    )


def top_alerted_patients(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The ten residents with the most alert documents in the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_alerts.top_alerted_patients(
        _docs(d, "alerts", "patient_id", "timestamp"),
        as_of=reporting_instant(spark),
        days=days,
        n=10,
    )


def audit_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per audited action over the last day."""
    d = _data(spark, data_dir)
    return document_audit.audit_action_summary(
        _docs(d, "audit_logs", "action", "timestamp", "user_id"),
        as_of=reporting_instant(spark),
        hours=24,
    )


def audit_action_counts(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Events per audited action over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_audit.audit_action_counts(
        _docs(d, "audit_logs", "action", "timestamp", "user_id"),
        as_of=reporting_instant(spark),
        days=days,
    )


def daily_audit_activity(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Events and distinct users per UTC day over the last ``days`` days."""
    d = _data(spark, data_dir)
    return document_audit.daily_audit_activity(
        _docs(d, "audit_logs", "action", "timestamp", "user_id"),
        as_of=reporting_instant(spark),
        days=days,
    )


# --- readers ----------------------------------------------------------------


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_readings documents as typed columns with key-presence flags."""
    d = _data(spark, data_dir)
    return read_collection(d.sensor_readings, "sensor_readings")[0]


def read_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device_status documents as typed columns."""
    d = _data(spark, data_dir)
    return read_collection(d.device_status, "device_status")[0]


def read_alerts_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts documents as typed columns."""
    d = _data(spark, data_dir)
    return read_collection(d.alerts, "alerts")[0]


def read_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit_logs documents as typed columns with the user_id presence flag."""
    d = _data(spark, data_dir)
    return read_collection(d.audit_logs, "audit_logs")[0]


# --- whole-population runs ---------------------------------------------------


def recent_vitals_all_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resident's newest twenty readings, ranked."""
    d = _data(spark, data_dir)
    return bulk.recent_vitals_all_residents(d.healthrecord, d.wearabledevice, n=20)


def threshold_breaches_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold breaches of every clinician's thresholds."""
    d = _data(spark, data_dir)
    return bulk.threshold_breaches_all(d.healththreshold, d.patient, d.healthrecord, d.wearabledevice)


def caregiver_daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert totals, responded and unread counts per caregiver and day."""
    d = _data(spark, data_dir)
    return bulk.caregiver_daily_alert_summary(d.alert)


def unread_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread alerts, residents concerned and oldest unread per caregiver."""
    d = _data(spark, data_dir)
    return bulk.unread_alert_backlog(d.alert, d.healthrecord, d.wearabledevice, d.patient)


def avg_steps_all_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean steps of assigned residents, by name, for every caregiver."""
    d = _data(spark, data_dir)
    return bulk.avg_steps_all_caregivers(
        d.healthrecord,
        d.wearabledevice,
        d.patient,
        d.patientcaregiverjunction,
        as_of=reporting_instant(spark),
        days=7,
    )


def daily_vitals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resident and day: readings, heart-rate range and mean, lowest SpO2, highest systolic."""
    d = _data(spark, data_dir)
    return bulk.daily_vitals_summary(d.healthrecord, d.wearabledevice)


def malformed_blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose blood pressure text has no whole-number systolic value."""
    d = _data(spark, data_dir)
    return bulk.malformed_blood_pressure(d.healthrecord)


# --- integrity ----------------------------------------------------------------


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a required value, over the eight relational tables."""
    return integrity.null_violations(_data(spark, data_dir).relational())


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their source column allows."""
    return integrity.type_violations(_data(spark, data_dir).relational())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values held by more than one row."""
    return integrity.duplicate_keys(_data(spark, data_dir).relational())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference matches no parent."""
    return integrity.orphan_rows(_data(spark, data_dir).relational())


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per table, rule and column."""
    return integrity.integrity_report(_data(spark, data_dir).relational())


# --- operations -----------------------------------------------------------------


def rolling_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resident and day: alert documents that day and in the trailing week."""
    d = _data(spark, data_dir)
    return activity.rolling_alert_counts(documents(d.alerts, "alerts", only=["patient_id", "timestamp"]))


def device_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than two hours without a reading, per device."""
    d = _data(spark, data_dir)
    return activity.device_silence_gaps(d.healthrecord, threshold_hours=2)


def stale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices not synchronised in the last day."""
    d = _data(spark, data_dir)
    return activity.stale_devices(d.wearabledevice, d.patient, as_of=reporting_instant(spark), hours=24)


def patients_missing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents without a heart-rate, systolic or SpO2 threshold."""
    d = _data(spark, data_dir)
    return activity.patients_missing_thresholds(d.patient, d.healththreshold)


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved alerts and time to resolve per caregiver and alert type."""
    d = _data(spark, data_dir)
    return activity.alert_resolution_times(
        _docs(d, "alerts", "caregiver_id", "alert_type", "status", "timestamp", "resolved_at")
    )


def audit_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's audited actions split into sessions at thirty idle minutes."""
    d = _data(spark, data_dir)
    return activity.audit_user_sessions(
        _docs(d, "audit_logs", "user_id", "timestamp", "action"),
        idle_minutes=30,
    )


def patient_access_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each user touched each resident's records."""
    d = _data(spark, data_dir)
    return activity.patient_access_by_user(
        _docs(d, "audit_logs", "user_id", "patient_id", "timestamp", "action"),
    )


def late_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents uploaded more than an hour after their timestamp, per collection and day."""
    d = _data(spark, data_dir)
    return activity.late_upload_report(
        {name: documents(d.table(name), name, only=["timestamp"]) for name in COLLECTIONS}
    )


def care_team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care clusters: residents linked through shared caregivers."""
    d = _data(spark, data_dir)
    return activity.care_team_components(d.patient, d.patientcaregiverjunction)


# --- charts and sketches -----------------------------------------------------------


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap of mean heart rate per device type and hour of day."""
    d = _data(spark, data_dir)
    return charts.heart_rate_heatmap(d.healthrecord, d.wearabledevice)


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treemap totals of alert documents by type, severity and status."""
    d = _data(spark, data_dir)
    return charts.alert_treemap(_docs(d, "alerts", "alert_type", "severity", "status"))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie data: each alert type's count and share."""
    d = _data(spark, data_dir)
    return charts.alert_type_shares(d.alert)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection count, stored rows and size of the document store."""
    d = _data(spark, data_dir)
    return charts.document_store_overview({name: d.table(name) for name in COLLECTIONS})


def infer_timestamps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the document collections flattened, with timestamp texts converted, and tell which columns those are."""
    d = _data(spark, data_dir)
    nested = {name: nested_documents(d.table(name), name) for name in COLLECTIONS}
    return timestamps.write_with_timestamps(nested, out_dir or scratch_path(spark, "typed-collections"))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day over all audit history."""
    d = _data(spark, data_dir)
    return sketches.approx_daily_unique_users(
        documents(d.audit_logs, "audit_logs", only=["timestamp", "user_id"]),
    )


def approx_heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile heart rate per resident."""
    d = _data(spark, data_dir)
    return sketches.approx_heart_rate_percentiles(
        documents(d.sensor_readings, "sensor_readings", only=["patient_id", "heart_rate"])
    )


def approx_top_alerted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The residents with the most alert documents over all history."""
    d = _data(spark, data_dir)
    return sketches.approx_top_alerted_patients(documents(d.alerts, "alerts", only=["patient_id"]), n=10)


# --- loading and storage ------------------------------------------------------------


def write_readings_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings partitioned by date and return the table read back."""
    d = _data(spark, data_dir)
    path = out_dir or scratch_path(spark, "readings-by-date")
    sinks.write_readings_by_date(d.healthrecord, path)
    return sinks.read_readings_by_date(spark, path)


def assign_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids for the readings arriving as sensor documents, continuing after the last stored id."""
    d = _data(spark, data_dir)
    last = d.healthrecord.agg(F.max("recordid")).first()[0] or 0
    arriving = documents(d.sensor_readings, "sensor_readings", only=["timestamp"]).select("_id", "timestamp")
    arriving = arriving.distinct()
    numbered = loading_ops.assign_ids(
        spark, arriving, last, [F.col("timestamp").asc_nulls_first(), F.col("_id").asc()]
    )
    return numbered.select("_id", "recordid")


def care_data_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the eight tables, write clean and quarantined rows, and summarise per table."""
    d = _data(spark, data_dir)
    return loading.care_data_load(spark, d.relational(), out_dir or scratch_path(spark, "care-load"))


SAVED_ANALYSES = (
    "patient_recent_vitals",
    "patient_alert_history",
    "patient_battery_bands",
    "caregiver_unread_alerts",
    "caregiver_patient_avg_steps",
    "caregiver_today_alert_summary",
    "staff_threshold_breaches",
    "staff_threshold_settings",
    "high_risk_patients",
    "device_inventory",
    "fleet_battery_bands",
    "alert_type_counts",
    "patient_age_summary",
    "caregiver_workload",
    "hourly_heart_rate",
    "low_spo2_counts",
    "systolic_histogram",
    "latest_device_status",
    "status_battery_bands",
    "low_battery_counts",
    "recent_alert_summary",
    "alert_severity_counts",
    "top_alerted_patients",
    "audit_action_summary",
    "audit_action_counts",
    "daily_audit_activity",
)


def refresh_saved_query_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the 26 saved dashboard analyses with their defaults and store each result, all or nothing."""
    configure(spark)
    jobs = globals()
    analyses = {name: (lambda job=jobs[name]: job(spark, data_dir)) for name in SAVED_ANALYSES}
    return loading.refresh_saved_results(spark, analyses, out_dir or scratch_path(spark, "saved-results"))


def saved_queries_with_parameters(
    spark: SparkSession,
    data_dir: str,
    patient_id: int = 2,
    caregiver_id: int = 2,
    staff_id: int = 2,
    alert_threshold: int = 2,
    battery_threshold: int = 40,
    days: int = 14,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the saved analyses that take parameters with the caller's values, and store each result.

    Every analysis gets those of the values that it takes; those without
    parameters are left out. Returns ``query_name, row_count``.
    """
    configure(spark)
    values = {
        "patient_id": patient_id,
        "caregiver_id": caregiver_id,
        "staff_id": staff_id,
        "alert_threshold": alert_threshold,
        "battery_threshold": battery_threshold,
        "days": days,
    }
    analyses = {}
    for name in SAVED_ANALYSES:
        job = globals()[name]
        chosen = {k: v for k, v in values.items() if k in inspect.signature(job).parameters}
        if chosen:
            analyses[name] = functools.partial(job, spark, data_dir, **chosen)
    return loading.refresh_saved_results(spark, analyses, out_dir or scratch_path(spark, "chosen-results"))


def load_copy_dump(spark: SparkSession, dump_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Parse every COPY block of a dump, write each typed table under ``out_dir`` and return them read back."""
    configure(spark)
    result = {}
    for table, df in copy_dump.load_copy_dump(spark, dump_path).items():
        path = f"{out_dir.rstrip('/')}/{table}"
        sinks.write_table(df, path)
        result[table] = spark.read.parquet(path)
    return result


def load_document_export(spark: SparkSession, export_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Unpack export files into one typed table per collection (plus rejected documents), read back."""
    configure(spark)
    result = {}
    for name, (docs, rejected) in export.load_document_export(spark, export_path).items():
        base = f"{out_dir.rstrip('/')}/{name}"
        sinks.write_table(docs, base)
        sinks.write_table(rejected, f"{base}_rejected")
        result[name] = spark.read.parquet(base)
    return result


ASSIGN_RECORD_IDS_SQL = f"""
SELECT _id, (SELECT coalesce(max(recordid), 0) FROM healthrecord)
            + row_number() OVER (ORDER BY "timestamp" NULLS FIRST, _id) AS recordid
FROM ({READ_SENSOR_READINGS_SQL})
"""


def _saved_sql() -> str:
    """Row counts of the 26 saved analyses as DuckDB SQL, one union."""
    statements = {
        "patient_recent_vitals": resident.PATIENT_RECENT_VITALS_SQL,
        "patient_alert_history": resident.PATIENT_ALERT_HISTORY_SQL,
        "patient_battery_bands": resident.PATIENT_BATTERY_BANDS_SQL,
        "caregiver_unread_alerts": caregiver.CAREGIVER_UNREAD_ALERTS_SQL,
        "caregiver_patient_avg_steps": caregiver.CAREGIVER_PATIENT_AVG_STEPS_SQL,
        "caregiver_today_alert_summary": caregiver.CAREGIVER_TODAY_ALERT_SUMMARY_SQL,
        "staff_threshold_breaches": clinician.STAFF_THRESHOLD_BREACHES_SQL,
        "staff_threshold_settings": clinician.STAFF_THRESHOLD_SETTINGS_SQL,
        "high_risk_patients": clinician.HIGH_RISK_PATIENTS_SQL,
        "device_inventory": administrator.DEVICE_INVENTORY_SQL,
        "fleet_battery_bands": administrator.FLEET_BATTERY_BANDS_SQL,
        "alert_type_counts": administrator.ALERT_TYPE_COUNTS_SQL,
        "patient_age_summary": administrator.PATIENT_AGE_SUMMARY_SQL,
        "caregiver_workload": administrator.CAREGIVER_WORKLOAD_SQL,
        "hourly_heart_rate": document_vitals.HOURLY_HEART_RATE_SQL,
        "low_spo2_counts": document_vitals.LOW_SPO2_COUNTS_SQL,
        "systolic_histogram": document_vitals.SYSTOLIC_HISTOGRAM_SQL,
        "latest_device_status": document_devices.LATEST_DEVICE_STATUS_SQL,
        "status_battery_bands": document_devices.STATUS_BATTERY_BANDS_SQL,
        "low_battery_counts": document_devices.LOW_BATTERY_COUNTS_SQL,
        "recent_alert_summary": document_alerts.RECENT_ALERT_SUMMARY_SQL,
        "alert_severity_counts": document_alerts.ALERT_SEVERITY_COUNTS_SQL,
        "top_alerted_patients": document_alerts.TOP_ALERTED_PATIENTS_SQL,
        "audit_action_summary": document_audit.AUDIT_ACTION_SUMMARY_SQL,
        "audit_action_counts": document_audit.AUDIT_ACTION_COUNTS_SQL,
        "daily_audit_activity": document_audit.DAILY_AUDIT_ACTIVITY_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS query_name, count(*)::BIGINT AS row_count FROM ({sql.strip()})"
        for name, sql in statements.items()
    )


# Row counts of the 26 saved analyses, as the refresh job reports them.
REFRESH_SAVED_QUERY_RESULTS_SQL = _saved_sql()


# --- learned scores -------------------------------------------------------------------


def alert_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the next-day alert model on days before May 2026, store it, and score every resident-day."""
    d = _data(spark, data_dir)
    return models.alert_risk_model(
        d.healthrecord,
        d.wearabledevice,
        documents(d.alerts, "alerts", only=["patient_id", "timestamp"]),
        model_path or scratch_path(spark, "alert-risk-model"),
    )


def vital_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor reading against its resident's own baseline."""
    d = _data(spark, data_dir)
    return models.vital_anomaly_scores(
        documents(
            d.sensor_readings,
            "sensor_readings",
            only=["patient_id", "timestamp", "heart_rate", "spo2", "blood_pressure"],
        )
    )


# --- trends and coverage ---------------------------------------------------------------


def threshold_breach_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily threshold breaches per resident and metric."""
    d = _data(spark, data_dir)
    return trends.threshold_breach_trends(d.healththreshold, d.patient, d.healthrecord, d.wearabledevice)


def battery_drain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery trend of every sensor, in percent per hour."""
    d = _data(spark, data_dir)
    return trends.battery_drain_rates(
        _docs(d, "device_status", "sensor_id", "timestamp", "battery_level", "is_active")
    )


def caregiver_shift_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caregivers and residents covered per shift and department."""
    d = _data(spark, data_dir)
    return trends.caregiver_shift_coverage(d.caregiver, d.patientcaregiverjunction)


def store_documents_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> dict[str, DataFrame]:
    """Parse each collection once and store it typed, by UTC date, under ``out_dir/<collection>``.

    The analyses accept these tables in place of the raw collections; their
    look-backs then read only the date folders they need. Unparseable
    documents go to ``out_dir/<collection>_rejected``. Returns the stored
    tables read back.
    """
    d = _data(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "documents-by-date")
    stored = {}
    for name in COLLECTIONS:
        docs, rejected = read_collection(d.table(name), name)
        base = f"{out_dir.rstrip('/')}/{name}"
        sinks.write_collection_by_date(docs, base)
        sinks.write_table(rejected, f"{base}_rejected")
        stored[name] = spark.read.parquet(base)
    return stored


def vital_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resident's daily heart rate and SpO2 against the trailing week."""
    d = _data(spark, data_dir)
    return trends.vital_trends(d.healthrecord, d.wearabledevice)


# --- care logs and late uploads --------------------------------------------------------


def device_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which resident wore each device from when until when."""
    return wearers.device_assignment_history(_data(spark, data_dir).deviceassignment)


def attribute_readings_to_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the resident who wore the device at the time."""
    d = _data(spark, data_dir)
    return wearers.attribute_readings_to_wearers(d.healthrecord, d.deviceassignment)


def alert_response_sla(spark: SparkSession, data_dir: str, target_minutes: int = 15) -> DataFrame:
    """Share of alerts answered within ``target_minutes`` per caregiver."""
    d = _data(spark, data_dir)
    return punctuality.alert_response_sla(d.alert, d.alertresponse, d.caregiver, target_minutes)


def restated_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures that late uploads changed after they were first reported."""
    d = _data(spark, data_dir)
    return punctuality.restated_daily_vitals(
        _docs(d, "sensor_readings", "patient_id", "timestamp", "heart_rate", "spo2")
    )


def raise_threshold_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One new alert for each episode of readings outside a resident's thresholds; the alerts are written to ``out_dir``."""
    d = _data(spark, data_dir)
    found = store(episodes.threshold_episodes(d.healththreshold, d.patient, d.healthrecord, d.wearabledevice), "episodes")
    episodes.raise_alerts(spark, found, d.alert, out_dir or scratch_path(spark, "new-alerts"))
    return found


def standardise_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every spelling of the status, severity, metric and signal labels; the tables are written with the standard ones."""
    d = _data(spark, data_dir)
    tables = {"alert": d.alert, "healththreshold": d.healththreshold}
    for name in ("alerts", "device_status"):
        tables[name] = store(read_collection(d.table(name), name)[0], name)
    return labels.standardise_labels(tables, out_dir or scratch_path(spark, "standard-labels"))
