"""Live jobs over hand-made document batches, with copies across batches and a restart.

All documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from carelytics.sources.documents import documents, read_collection
from carelytics.streaming import jobs as live
from tests.builders import collection, doc, oid, table
from tests.helpers import same_rows

T0 = dt.datetime(2026, 5, 1, 8)


def _land(spark, folder, batches):
    for items in batches:
        collection(spark, items).coalesce(1).write.mode("append").parquet(folder)


def _sensor_batches():
    first = [doc(oid(i), patient_id=i % 2, timestamp=T0 + dt.timedelta(minutes=7 * i), heart_rate=60 + i) for i in range(6)]
    second = [doc(oid(i), patient_id=i % 2, timestamp=T0 + dt.timedelta(minutes=7 * i), heart_rate=60 + i) for i in range(3)]
    second += [doc(oid(20), patient_id=1, timestamp=T0, heart_rate=None), (oid(21), "{broken")]
    third = [doc(oid(30), patient_id=0, timestamp=T0 - dt.timedelta(days=3), heart_rate=90), doc(oid(20), patient_id=1, timestamp=T0, heart_rate=None)]
    return [first, second, third]


def test_ingest_dedups_across_batches_and_restart(spark):
    live.configure_streaming(spark)
    landing, table, quarantine, ckpt = (tempfile.mkdtemp(prefix=f"live-{n}-") for n in ("in", "table", "bad", "ckpt"))
    batches = _sensor_batches()
    _land(spark, landing, batches[:2])
    live.run_to_end(live.ingest_sensor_readings(live.raw_document_stream(spark, landing, 1), table, quarantine, ckpt))
    _land(spark, landing, batches[2:] + batches[:1])
    live.run_to_end(live.ingest_sensor_readings(live.raw_document_stream(spark, landing, 1), table, quarantine, ckpt))
    everything = collection(spark, [d for b in batches for d in b])
    expected, rejected = read_collection(everything, "sensor_readings")
    stored = spark.read.parquet(table)
    assert same_rows(stored.drop("reading_date").collect(), expected.collect())[0]
    assert stored.where(F.col("reading_date") != F.to_date("timestamp")).count() == 0
    assert [r["oid"] for r in spark.read.parquet(quarantine).collect()] == [oid(21)]


def test_ingest_writes_few_files_for_a_day(spark):
    live.configure_streaming(spark)
    landing, stored, bad, ckpt = (tempfile.mkdtemp(prefix=f"live-{n}-") for n in ("in", "table", "bad", "ckpt"))
    _land(spark, landing, [[doc(oid(i), patient_id=1, timestamp=T0, heart_rate=70) for i in range(300)]])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        live.run_to_end(live.ingest_sensor_readings(live.raw_document_stream(spark, landing), stored, bad, ckpt))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = spark.read.parquet(stored)
    assert rows.count() == 300 and rows.select(F.input_file_name()).distinct().count() <= 8


def test_live_hourly_heart_rate_equals_batch(spark):
    live.configure_streaming(spark)
    landing, out, ckpt = (tempfile.mkdtemp(prefix=f"live-{n}-") for n in ("in", "out", "ckpt"))
    batches = _sensor_batches()
    _land(spark, landing, batches[:1])
    live.run_to_end([live.hourly_heart_rate(live.raw_document_stream(spark, landing, 1), out, ckpt)])
    _land(spark, landing, batches[1:])
    live.run_to_end([live.hourly_heart_rate(live.raw_document_stream(spark, landing, 1), out, ckpt)])
    docs = documents(collection(spark, [d for b in batches for d in b]), "sensor_readings").distinct()
    expected = (
        docs.where("patient_id is not null and timestamp is not null and has_heart_rate")
        .groupBy("patient_id", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.avg("heart_rate"), F.count(F.lit(1)))
    )
    assert same_rows(spark.read.parquet(out).collect(), expected.collect())[0]



def test_copies_far_apart_in_upload_time_count_once(spark):
    live.configure_streaming(spark)
    landing, out, ckpt = (tempfile.mkdtemp(prefix=f"live-{n}-") for n in ("in", "out", "ckpt"))
    day = 86_400
    start = 1_772_323_200
    first = doc(oid(1, start), alert_type="跌倒", timestamp=T0)
    later = doc(oid(2, start + 50 * day), alert_type="跌倒", timestamp=T0)
    batches = [[later], [first], [later, doc(oid(3, start + 51 * day), alert_type="心率", timestamp=T0)], [first]]
    _land(spark, landing, batches[:2])
    live.run_to_end([live.alert_type_counts(live.raw_document_stream(spark, landing, 1), out, ckpt)])
    _land(spark, landing, batches[2:])
    live.run_to_end([live.alert_type_counts(live.raw_document_stream(spark, landing, 1), out, ckpt)])
    counts = {r["alert_type"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert counts == {"跌倒": 2, "心率": 1}


def test_live_breaches_keep_one_state_row_for_each_reading(spark):
    live.configure_streaming(spark)
    landing, out, ckpt = (tempfile.mkdtemp(prefix=f"live-{n}-") for n in ("in", "out", "ckpt"))
    limits = [
        {"thresholdid": i, "patientid": 1, "staffid": i, "metrictype": "HeartRate", "minvalue": 60, "maxvalue": 100 + i}
        for i in range(5)
    ]
    fixed = (
        table(spark, "wearabledevice", [{"deviceid": 1, "assignedpatientid": 1}]),
        table(spark, "healththreshold", limits),
        table(spark, "patient", [{"patientid": 1}]),
    )
    for batch in ([(1, 50), (2, 70)], [(1, 50), (3, 103)]):
        readings = [{"recordid": i, "deviceid": 1, "heartrate": rate} for i, rate in batch]
        table(spark, "healthrecord", readings).coalesce(1).write.mode("append").parquet(landing)
        query = live.threshold_breaches(live.reading_stream(spark, landing, 1), *fixed, out, ckpt)
        live.run_to_end([query])
    found = sorted(tuple(r) for r in spark.read.parquet(out).select("recordid", "thresholdid").collect())
    assert found == [(1, i) for i in range(5)] + [(3, i) for i in range(3)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
