"""Threshold episodes of a made-up resident with most of all readings, against a pass over all in order."""

from __future__ import annotations

import datetime as dt
import random
from carelytics.plans.episodes import raise_alerts, threshold_episodes
from carelytics.schemas import RELATIONAL_SCHEMAS


def test_episodes_match_one_pass_in_order(spark, tmp_path):
    r, start = random.Random(5), dt.datetime(2026, 3, 1)
    readings = []
    for i in range(3000):
        device = r.choice([1, 1, 2, 3, 9])
        # Long runs on both sides of the limit, over several days and with pauses.
        high = (i // r.choice([40, 300])) % 2
        when = None if r.random() < 0.01 else start + dt.timedelta(minutes=r.choice([5, 5, 6]) * i + (i > 1500) * 20_000)
        readings.append((i, device, when, None if r.random() < 0.1 else 60 + 80 * high, f"{100 + 90 * (r.random() < 0.5)}/80", 95))
    readings += readings[::50]
    thresholds = [(1, 1, "HeartRate", 50, None), (2, 1, "HeartRate", None, 100), (3, 1, "SpO2", 99, 90), (4, 7, "HeartRate", 1, 2)]
    spark_frames = [
        spark.createDataFrame(thresholds, "thresholdid long, patientid long, metrictype string, minvalue int, maxvalue int"),
        spark.createDataFrame([(1,), (2,)], "patientid long"),
        spark.createDataFrame(readings, "recordid long, deviceid long, timestamp timestamp_ntz, heartrate int, bloodpressure string, spo2 int"),
        spark.createDataFrame([(1, 1), (2, 1), (3, 7), (4, None)], "deviceid long, assignedpatientid long"),
    ]
    expected, current = set(), {"HeartRate": [], "SpO2": []}
    for recordid, when, rate in sorted({(x[0], x[2], x[3]) for x in readings if x[1] in (1, 2) and x[2]}, key=lambda x: (x[1], x[0])):
        for metric, beyond in (("HeartRate", None if rate is None else rate > 100), ("SpO2", True)):
            if beyond:
                current[metric].append((recordid, when))
            elif beyond is False and current[metric]:
                expected.add((metric, *current[metric][0], current[metric][-1][1], len(current[metric])))
                current[metric] = []
    expected |= {(m, *run[0], run[-1][1], len(run)) for m, run in current.items() if run}
    found = threshold_episodes(*spark_frames)
    assert {(r["metrictype"], r["recordid"], r["started_at"], r["last_at"], r["readings"]) for r in found.collect()} == expected
    assert max(e[-1] for e in expected) > 500

    stored = spark.createDataFrame([(70, "Fall")], "alertid long, alerttype string")
    raise_alerts(spark, found, stored, str(tmp_path / "alert"))
    alerts = spark.read.parquet(str(tmp_path / "alert"))
    assert alerts.schema.fieldNames() == RELATIONAL_SCHEMAS["alert"].fieldNames()
    assert sorted(r["alertid"] for r in alerts.collect()) == list(range(71, 71 + len(expected)))
    assert {(r["alertstatus"], r["severity"]) for r in alerts.collect()} == {("Unread", "Medium")}
