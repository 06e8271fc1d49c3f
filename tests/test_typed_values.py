"""Values of unexpected form in documents, pressure texts and dumps. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelytics.functions.expressions import has_systolic, systolic
from carelytics.plans.sketches import approx_daily_unique_users
from carelytics.sources.copy_dump import copy_blocks
from carelytics.sources.documents import read_collection
from tests.builders import collection, ts


def test_values_of_another_type_are_null(spark):
    texts = [
        '{"sensor_id": 5, "blood_pressure": true, "location": {"room": 1}, "temperature": "NaN"}',
        '{"sensor_id": "5", "blood_pressure": "true", "location": "{x}", "temperature": 36.5}',
        '{"timestamp": {"$date": 2024}}',
        '{"timestamp": {"$date": "2026-03-01T00:00:00Z"}}',
    ]
    rows, _ = read_collection(collection(spark, [(str(i), t) for i, t in enumerate(texts)]), "sensor_readings")
    found = {r["_id"]: r for r in rows.collect()}
    assert [found["0"][c] for c in ("sensor_id", "blood_pressure", "location", "temperature")] == [None] * 4
    assert [found["1"][c] for c in ("sensor_id", "blood_pressure", "location", "temperature")] == ["5", "true", "{x}", 36.5]
    assert found["2"]["timestamp"] is None and found["3"]["timestamp"] is not None


def test_systolic_ignores_any_white_space(spark):
    texts = ["\t135/88", "\u3000135 \n/88", "99999999999/80", "１３５/80", "13 5/80", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(systolic(F.col("t")), has_systolic(F.col("t"))).orderBy("i").collect()
    assert [r[0] for r in rows] == [135, 135, None, None, None, None]
    assert [r[1] for r in rows] == [True, True, True, False, False, None]


def test_users_without_a_name_count(spark):
    day = ts("2026-03-01T10:00:00")
    logs = spark.createDataFrame([("a", day, ""), ("b", day, "u"), ("c", day, None)], "_id string, timestamp timestamp, user_id string")
    assert approx_daily_unique_users(logs).first()["approx_users"] == 2


def test_dump_blocks_do_not_depend_on_splits(spark, tmp_path):
    blocks = ("patient", "caregiver", "medical_staff")
    text = "".join(
        f"COPY public.{t} (a, b) FROM stdin;\n" + "".join(f"{i}\t{'x' * 20}\n" for i in range(3000)) + "\\.\n" for t in blocks
    )
    path = tmp_path / "dump.sql"
    path.write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
        found = copy_blocks(spark, str(path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "15000")
        assert {t: lines.count() for t, (_, lines) in found.items()} == dict.fromkeys(blocks, 3000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
