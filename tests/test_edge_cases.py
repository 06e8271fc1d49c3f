"""Hand-made edge cases for the dashboard analyses. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carelytics.plans import administrator, caregiver, document_alerts
from carelytics.plans import  resident
from carelytics.sources.documents import documents
from tests.builders import collection, doc, oid, table

AS_OF = "2026-05-20 12:00:00"
AS_OF_UTC = "2026-05-20T12:00:00Z"
LEVELS = [None, -1, 19, 20, 39, 40, 59, 60, 79, 80, 101]


def counts(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_patient_battery_bands_only_active_devices_of_the_resident(spark):
    devices = table(
        spark,
        "wearabledevice",
        [
            {"deviceid": 1, "assignedpatientid": 1, "batterylevel": 90, "isactive": True},
            {"deviceid": 2, "assignedpatientid": 1, "batterylevel": 90, "isactive": None},
            {"deviceid": 3, "assignedpatientid": 1, "batterylevel": 10, "isactive": False},
            {"deviceid": 4, "assignedpatientid": 2, "batterylevel": 90, "isactive": True},
        ],
    )
    assert counts(resident.patient_battery_bands(devices, 1), "battery_range", "device_count") == {"80-100%": 1}


def _breach_inputs(spark, heart_rates, thresholds):
    patient = table(spark, "patient", [{"patientid": 1, "name": "甲"}])
    devices = table(spark, "wearabledevice", [{"deviceid": 1, "assignedpatientid": 1}])
    readings = table(
        spark,
        "healthrecord",
        [{"recordid": i + 1, "deviceid": 1, "timestamp": f"2026-05-01 0{i}:00:00", "heartrate": h} for i, h in enumerate(heart_rates)],
    )
    limits = table(
        spark,
        "healththreshold",
        [
            {"thresholdid": i + 1, "patientid": 1, "staffid": 1, "metrictype": m, "minvalue": lo, "maxvalue": hi}
            for i, (m, lo, hi) in enumerate(thresholds)
        ],
    )
    return limits, patient, readings, devices


def _sensor(spark, items):
    return documents(collection(spark, items), "sensor_readings")


def test_strict_systolic_fails_on_malformed_text(spark):
    from carelytics.functions.expressions import systolic, systolic_strict

    bad = spark.createDataFrame([("abc/80",), ("120.5/80",), ("",)], "bp string")
    assert [r[0] for r in bad.select(systolic(F.col("bp"))).collect()] == [None, None, None]
    with pytest.raises(PySparkException):
        bad.select(systolic_strict(F.col("bp"))).collect()


def test_recent_vitals_null_first_ties_and_copies(spark):
    devices = table(spark, "wearabledevice", [{"deviceid": 1, "assignedpatientid": 1, "devicetype": "手环"}])
    rows = [{"recordid": i, "deviceid": 1, "timestamp": "2026-05-01 10:00:00"} for i in range(1, 21)]
    rows += [{"recordid": 30, "deviceid": 1, "timestamp": None}, {"recordid": 30, "deviceid": 1, "timestamp": None}]
    rows += [{"recordid": 20, "deviceid": 1, "timestamp": "2026-05-01 10:00:00"}]
    readings = table(spark, "healthrecord", rows).repartition(3)
    result = resident.patient_recent_vitals(readings, devices, patient_id=1, n=20).collect()
    assert [r["recordid"] for r in result] == [30] + list(range(20, 1, -1))


def _steps_inputs(spark, steps_by_patient, names, links):
    patient = table(spark, "patient", [{"patientid": p, "name": n} for p, n in names.items()])
    devices = table(spark, "wearabledevice", [{"deviceid": p, "assignedpatientid": p} for p in names])
    readings = []
    rid = 0
    for p, steps in steps_by_patient.items():
        for s in steps:
            rid += 1
            readings.append({"recordid": rid, "deviceid": p, "timestamp": "2026-05-19 08:00:00", "stepcount": s})
    junction = table(
        spark,
        "patientcaregiverjunction",
        [{"junctionid": i + 1, "patientid": p, "caregiverid": c} for i, (p, c) in enumerate(links)],
    )
    return table(spark, "healthrecord", readings), devices, patient, junction


def test_avg_steps_namesakes_merge_and_null_average_first(spark):
    inputs = _steps_inputs(
        spark, {1: [100, 200], 2: [300], 3: [None, None]}, {1: "王", 2: "王", 3: "李"}, [(1, 1), (2, 1), (3, 1)]
    )
    result = caregiver.caregiver_patient_avg_steps(*inputs, caregiver_id=1, as_of=AS_OF).collect()
    assert [(r["patient_name"], r["avg_steps"]) for r in result] == [("李", None), ("王", Decimal("200.0"))]


def test_avg_steps_duplicated_link_weighs_twice(spark):
    inputs = _steps_inputs(spark, {1: [100], 2: [400]}, {1: "王", 2: "王"}, [(1, 1), (1, 1), (2, 1)])
    result = caregiver.caregiver_patient_avg_steps(*inputs, caregiver_id=1, as_of=AS_OF).collect()
    assert [r["avg_steps"] for r in result] == [Decimal("200.0")]


def test_mean_rounds_once(spark):
    steps = [1] * 4996 + [0] * (100_000 - 4996)
    inputs = _steps_inputs(spark, {1: steps}, {1: "王"}, [(1, 1)])
    result = caregiver.caregiver_patient_avg_steps(*inputs, caregiver_id=1, as_of=AS_OF).collect()
    assert result[0]["avg_steps"] == Decimal("0.0")


def test_caregiver_workload_counts_link_rows(spark):
    carers = table(spark, "caregiver", [{"caregiverid": i, "name": n} for i, n in [(1, "甲"), (2, "乙"), (3, "丙"), (4, "丙 ")]])
    links = table(
        spark,
        "patientcaregiverjunction",
        [
            {"junctionid": 1, "patientid": 1, "caregiverid": 2, "is_active": False},
            {"junctionid": 2, "patientid": 1, "caregiverid": 3},
            {"junctionid": 3, "patientid": 1, "caregiverid": 3},
            {"junctionid": 4, "patientid": None, "caregiverid": 4},
        ],
    )
    result = administrator.caregiver_workload(carers, links).collect()
    assert [tuple(r) for r in result] == [("丙", 2), ("乙", 1), ("丙 ", 0), ("甲", 0)]


def _alert_chain(spark, per_patient):
    patient = table(spark, "patient", [{"patientid": p, "name": n} for p, (n, _) in per_patient.items()])
    devices = table(spark, "wearabledevice", [{"deviceid": p, "assignedpatientid": p} for p in per_patient])
    readings, alerts = [], []
    for p, (_, k) in per_patient.items():
        for i in range(k):
            rid = p * 100 + i
            readings += [{"recordid": rid, "deviceid": p}, {"recordid": rid, "deviceid": p}]
            alerts.append({"alertid": rid, "recordid": rid, "timestamp": "2026-05-10 00:00:00"})
    return table(spark, "alert", alerts), table(spark, "healthrecord", readings), devices, patient


def test_lookback_includes_cutoff_and_future(spark):
    cutoff = dt.datetime(2026, 5, 13, 12)
    items = [
        doc(oid(1), alert_type="跌倒", timestamp=cutoff),
        doc(oid(2), alert_type="跌倒", timestamp=cutoff - dt.timedelta(microseconds=1000)),
        doc(oid(3), alert_type="跌倒", timestamp=dt.datetime(2026, 5, 22)),
        doc(oid(4), alert_type="跌倒"),
    ]
    result = document_alerts.recent_alert_summary(documents(collection(spark, items), "alerts"), as_of=AS_OF_UTC)
    assert [r["count"] for r in result.collect()] == [2]
    alerts = table(
        spark,
        "alert",
        [
            {"alertid": 1, "alerttype": "x", "timestamp": "2026-05-13 00:00:00"},
            {"alertid": 2, "alerttype": "x", "timestamp": "2026-05-12 23:59:59.999999"},
            {"alertid": 3, "alerttype": "x", "timestamp": "2026-05-25 00:00:00"},
        ],
    )
    assert [tuple(r) for r in administrator.alert_type_counts(alerts, as_of=AS_OF).collect()] == [("x", 2)]


def test_top_alerted_tie_at_the_cut_goes_to_smaller_patient(spark):
    when = dt.datetime(2026, 5, 1)
    items, n = [], 0
    for patient, k in [(9, 3), (8, 3), (7, 2), (None, 3)]:
        for _ in range(k):
            n += 1
            items.append(doc(oid(n), patient_id=patient, timestamp=when))
    result = document_alerts.top_alerted_patients(documents(collection(spark, items), "alerts"), as_of=AS_OF_UTC, n=2)
    assert [tuple(r) for r in result.collect()] == [(None, 3), (8, 3)]


def test_empty_inputs_keep_one_row_summaries(spark):
    alerts = table(spark, "alert", [])
    patients = table(spark, "patient", [])
    assert [tuple(r) for r in caregiver.caregiver_today_alert_summary(alerts, 1, AS_OF).collect()] == [(0, 0, 0)]
    assert [tuple(r) for r in administrator.patient_age_summary(patients).collect()] == [(0, None, 0)]
    assert administrator.alert_type_counts(alerts, AS_OF).collect() == []
    assert administrator.alert_type_counts(alerts, AS_OF).columns == ["alerttype", "alert_count"]


def test_today_summary_counts_exact_statuses_only(spark):
    alerts = table(
        spark,
        "alert",
        [
            {"alertid": 1, "recipientcaregiverid": 1, "alertstatus": "Unread", "timestamp": "2026-05-20 00:00:00"},
            {"alertid": 2, "recipientcaregiverid": 1, "alertstatus": "unread", "timestamp": "2026-05-20 23:59:59"},
            {"alertid": 3, "recipientcaregiverid": 1, "alertstatus": "Responded", "timestamp": "2026-05-20 10:00:00"},
            {"alertid": 4, "recipientcaregiverid": 1, "alertstatus": None, "timestamp": "2026-05-20 10:00:00"},
            {"alertid": 5, "recipientcaregiverid": 1, "alertstatus": "Unread", "timestamp": "2026-05-21 00:00:00"},
            {"alertid": 6, "recipientcaregiverid": 2, "alertstatus": "Unread", "timestamp": "2026-05-20 10:00:00"},
        ],
    )
    assert [tuple(r) for r in caregiver.caregiver_today_alert_summary(alerts, 1, AS_OF).collect()] == [(4, 1, 1)]


def test_document_reader_types_and_presence(spark):
    from carelytics.sources.documents import read_collection

    items = [
        doc(oid(1), patient_id=2**40, heart_rate="80", blood_pressure=None, temperature=37, sensor_id="S1"),
        doc(oid(2), heart_rate=70, location="房间 A"),
        (oid(3), "{not json"),
        (oid(3), "{not json"),
    ]
    good, bad = read_collection(collection(spark, items), "sensor_readings")
    rows = {r["_id"]: r for r in good.collect()}
    first = rows[oid(1)]
    assert first["patient_id"] == 2**40 and first["heart_rate"] is None and first["has_heart_rate"]
    assert first["blood_pressure"] is None and first["has_blood_pressure"] and first["temperature"] == 37.0
    second = rows[oid(2)]
    assert second["heart_rate"] == 70 and not second["has_blood_pressure"] and second["location"] == "房间 A"
    assert [r["oid"] for r in bad.collect()] == [oid(3)]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_bands_add_up_and_shares_sum_to_one(spark, data_root, folder):
    import os

    from carelytics import jobs

    path = os.path.join(data_root, folder)
    active = spark.read.parquet(os.path.join(path, "wearabledevice.parquet")).where("isactive").count()
    assert sum(r["device_count"] for r in jobs.fleet_battery_bands(spark, path).collect()) == active
    shares = [r["share"] for r in jobs.category_shares(spark, path).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9


def test_collation_only_changes_order(spark):
    devices = table(
        spark, "wearabledevice", [{"deviceid": i, "batterylevel": b, "isactive": True} for i, b in enumerate(LEVELS)]
    )
    binary = [tuple(r) for r in administrator.fleet_battery_bands(devices).collect()]
    collated = [tuple(r) for r in administrator.fleet_battery_bands(devices, collation="UNICODE").collect()]
    assert sorted(binary) == sorted(collated)
    assert binary[-1][0] == "<20%" and collated[0][0] == "<20%"


def test_non_object_documents_are_rejected(spark):
    from carelytics.sources.documents import read_collection

    # Made-up broken documents.
    items = [(oid(1), ""), (oid(2), "null"), (oid(3), "[1, 2]"), (oid(4), '"text"'), doc(oid(5), sensor_id="A")]
    for name in ("device_status", "sensor_readings"):
        good, bad = read_collection(collection(spark, items), name)
        assert [r["_id"] for r in good.collect()] == [oid(5)]
        assert sorted(r["oid"] for r in bad.collect()) == [oid(1), oid(2), oid(3), oid(4)]


def test_size_shuffles_scales_with_input(spark):
    from carelytics.session import size_shuffles

    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    try:
        assert size_shuffles(spark, 10) == spark.sparkContext.defaultParallelism
        assert size_shuffles(spark, 100 * 1024**4) == 819_200
    finally:
        if before is None:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        else:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", before)
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
