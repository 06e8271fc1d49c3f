"""Operators checked against brute-force versions, exact round trips and held-out accuracy.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelytics.operators import reshape
from carelytics.operators.graph import bipartite_components
from carelytics.operators.sequences import gaps, sessions
from carelytics.operators.topk import top_n_distinct
from tests.builders import collection, doc, oid, table


def _events(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2026, 5, 1)
    rows = []
    for _ in range(n):
        entity = rng.choice(["a", "b", "c", None])
        when = None if rng.random() < 0.03 else base + dt.timedelta(minutes=rng.choice([0, 5, 30, 31, 95, 130, 200, 600]) * rng.randint(0, 40))
        rows.append((entity, when, rng.choice(["x", "y", "z", None])))
    rows += rows[:20]
    return rows


def test_gaps_match_sorted_pairs(spark):
    rows = _events(1)
    df = spark.createDataFrame(rows, "e string, t timestamp_ntz, v string").repartition(4)
    got = sorted((r["e"], r["gap_start"], r["gap_end"], r["gap_minutes"]) for r in gaps(df, "e", "t", 7200).collect())
    expected = []
    for e in {"a", "b", "c"}:
        times = sorted({t for x, t, _ in rows if x == e and t is not None})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 7200:
                expected.append((e, a, b, int((b - a).total_seconds() // 60)))
    assert got == sorted(expected)


def test_sessions_match_sequential_split(spark):
    rows = _events(2)
    distinct_rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(distinct_rows, "e string, t timestamp_ntz, v string").repartition(3)
    got = sorted(
        (r["e"], r["session_start"], r["session_end"], r["events"], r["distinct_values"])
        for r in sessions(df, "e", "t", 1800, distinct_of="v").collect()
    )
    expected = []
    for e in {"a", "b", "c"}:
        items = sorted(((t, v) for x, t, v in distinct_rows if x == e and t is not None), key=lambda p: p[0])
        current = []
        for t, v in items:
            if current and (t - current[-1][0]).total_seconds() > 1800:
                expected.append((e, current[0][0], current[-1][0], len(current), len({w for _, w in current if w is not None})))
                current = []
            current.append((t, v))
        if current:
            expected.append((e, current[0][0], current[-1][0], len(current), len({w for _, w in current if w is not None})))
    assert got == sorted(expected)


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randint(1, 40), rng.randint(1, 12)) for _ in range(35)] + [(None, 3), (5, None)]
    nodes = spark.createDataFrame([(p,) for p in range(1, 46)], "patientid long")
    edges = spark.createDataFrame(links, "patientid long, caregiverid long")
    got = {r["patientid"]: r["component"] for r in bipartite_components(nodes, edges, "patientid", "caregiverid").collect()}
    parent = {p: p for p in range(1, 46)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_carer = {}
    for p, c in links:
        if p is not None and c is not None:
            by_carer.setdefault(c, []).append(p)
    for members in by_carer.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    expected = {p: min(g) for g in groups.values() for p in g}
    assert got == expected


def test_top_n_distinct_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 4), rng.randint(1, 60), rng.choice([None, 1, 2, 3])) for _ in range(200)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, "g int, k int, t int").repartition(4)
    got = top_n_distinct(df, ["g"], [F.col("t").desc_nulls_first(), F.col("k").desc()], "k", 5)
    got = sorted((r["g"], r["rank"], r["k"]) for r in got.collect())
    expected = []
    for g in {r[0] for r in rows}:
        keys = sorted({(t, k) for x, k, t in rows if x == g}, key=lambda p: (p[0] is not None, -(p[0] or 0), -p[1]))
        expected += [(g, i + 1, k) for i, (_, k) in enumerate(keys[:5])]
    assert got == sorted(expected)


def test_copy_dump_round_trip_across_splits(spark):
    from carelytics.sources.copy_dump import copy_lines, load_copy_dump

    notes = ["普通", "", None, "tab\there", "line\nbreak", "back\\slash\\N", "\\.", "COPY public.x (a) FROM stdin;"]
    readings = table(
        spark,
        "healthrecord",
        [
            {"recordid": i, "deviceid": i % 3, "timestamp": "2026-05-01 10:00:00.123456", "temperature": 36.6, "notes": n, "bloodpressure": "120/80"}
            for i, n in enumerate(notes * 40)
        ],
    )
    patients = table(spark, "patient", [{"patientid": 1, "name": "王\t五", "admission_date": "2020-01-01"}, {"patientid": 2}])
    links = table(spark, "patientcaregiverjunction", [{"junctionid": 1, "is_active": False}, {"junctionid": 2, "is_active": True}])
    path = tempfile.mkdtemp(prefix="dump-test-")
    parts = []
    for i, (name, df) in enumerate([("patient", patients), ("healthrecord", readings), ("patientcaregiverjunction", links)]):
        header, lines, end = copy_lines(df, name)
        fixed = spark.createDataFrame([(i, 0, 0, header), (i, 2, 0, end), (i, 3, 0, "SET x = 1;")], "t int, s int, p long, line string")
        parts += [fixed, lines.select(F.lit(i).alias("t"), F.lit(1).alias("s"), F.monotonically_increasing_id().alias("p"), "line")]
    text = parts[0]
    for p in parts[1:]:
        text = text.unionByName(p)
    text.repartitionByRange(7, "t", "s", "p").sortWithinPartitions("t", "s", "p").select("line").write.mode("overwrite").text(os.path.join(path, "dump"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        tables = load_copy_dump(spark, os.path.join(path, "dump"))
        for name, df in [("patient", patients), ("healthrecord", readings), ("patientcaregiverjunction", links)]:
            assert sorted(map(tuple, tables[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_document_export_round_trip_keeps_presence(spark):
    import json

    from carelytics.sources.documents import read_collection
    from carelytics.sources.export import load_document_export

    when = dt.datetime(2026, 5, 1, 8)
    sensor = [doc(oid(1), patient_id=1, heart_rate=None, timestamp=when), doc(oid(2), patient_id=2, blood_pressure="120/80", location="房间")]
    audit = [doc(oid(3), user_id=None, action="登录"), doc(oid(4), action="登录")]
    path = tempfile.mkdtemp(prefix="export-test-")
    for i, (s, a) in enumerate([(sensor[:1], audit[:1]), (sensor[1:], audit[1:])]):
        body = {
            "database": "care",
            "collections": [
                {"name": "sensor_readings", "data": [json.loads(d) for _, d in s]},
                {"name": "audit_logs", "data": [json.loads(d) for _, d in a]},
            ],
            "metadata": {"exported": "2026-05-30"},
        }
        with open(os.path.join(path, f"export-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(body, fh, ensure_ascii=False, indent=2)
    loaded = load_document_export(spark, path)
    for name, items in [("sensor_readings", sensor), ("audit_logs", audit)]:
        expected = read_collection(collection(spark, items), name)[0]
        assert sorted(map(tuple, loaded[name][0].collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_flatten_and_infer_timestamps(spark):
    df = spark.createDataFrame(
        [(1, ("a", (2, "2026-05-01T08:00:00Z")), "2026-05-01 08:00:00", "2024", None)],
        "id int, s struct<x: string, inner: struct<y: int, when: string>>, t string, label string, empty string",
    )
    flat = reshape.flatten_documents(df)
    assert flat.columns == ["id", "s.x", "s.inner.y", "s.inner.when", "t", "label", "empty"]
    typed = reshape.infer_timestamps(flat)
    kinds = dict(typed.dtypes)
    assert kinds["t"] == "timestamp" and kinds["s.inner.when"] == "timestamp"
    assert kinds["label"] == "string" and kinds["empty"] == "string" and kinds["s.x"] == "string"


def test_one_other_value_keeps_a_column_as_text(spark):
    values = {
        "2026-05-01": True, "2026-05-01T08:00:00.25+02:00": True, "2026-05-01 08:00:00Z": True, "": False, " 2026-05-01": False,
        "2026-02-30": False, "2026-05-01T25:00:00": False, "2026-05-01T08:00": False, "2026-05-01\n": False, "20260501": False,
    }
    df = spark.createDataFrame([tuple(values)], ", ".join(f"c{i} string" for i in range(len(values))))
    found = {r["column_name"]: r["converted"] for r in reshape.timestamp_columns(df).collect()}
    assert found == {f"c{i}": good for i, good in enumerate(values.values())}


def test_documents_are_written_with_converted_timestamps(spark, tmp_path):
    from carelytics.plans.timestamps import write_with_timestamps
    from carelytics.sources.documents import nested_documents

    docs = [
        ("1", '{"alert_id": "a", "timestamp": {"$date": "2026-05-01T08:00:00Z"}, "resolved_at": {"$date": 2026}}'),
        ("1", '{"alert_id": "a", "timestamp": {"$date": "2026-05-01T08:00:00Z"}, "resolved_at": {"$date": 2026}}'),
        ("2", '{"alert_id": 7, "timestamp": null}'),
        ("3", "no document"),
    ]
    nested = nested_documents(spark.createDataFrame(docs, "oid string, doc string"), "alerts")
    report = {r["column_name"]: tuple(r)[2:] for r in write_with_timestamps({"alerts": nested}, str(tmp_path)).collect()}
    assert report["timestamp.$date"] == (1, 1, True)
    assert report["resolved_at.$date"] == (0, 0, False)
    assert report["alert_id"] == (1, 0, False) and report["_id.$oid"] == (2, 0, False)
    written = spark.read.parquet(f"{tmp_path}/alerts")
    assert dict(written.dtypes)["timestamp.$date"] == "timestamp" and written.count() == 2


def test_pivot_hierarchy_and_shares(spark):
    rows = [("w", 1, 70.0), ("w", 1, 80.0), ("b", 2, 60.0), ("b", 3, None), (None, 1, 50.0), ("e", 3, None)]
    df = spark.createDataFrame(rows, "t string, h int, v double")
    matrix = {r["t"]: r.asDict() for r in reshape.pivot_mean(df, "t", "h", "v", [1, 2, 3]).collect()}
    assert set(matrix) == {"w", "b"} and matrix["w"]["1"] == 75.0 and "3" not in matrix["w"]
    tree = reshape.hierarchy_totals(spark.createDataFrame([("a", None), ("a", "x"), ("b", "x")], "p string, q string"), ["p", "q"])
    levels = {}
    for r in tree.collect():
        levels[r["level"]] = levels.get(r["level"], 0) + r["total"]
    assert levels == {1: 3, 2: 3}
    shares = reshape.category_shares(df, "t").collect()
    assert math.isclose(sum(r["share"] for r in shares), 1.0)
    assert reshape.category_shares(df.limit(0), "t").collect() == []


def test_percentiles_within_rank_bound(spark, data_root):
    from carelytics.plans.sketches import approx_heart_rate_percentiles
    from carelytics.sources.documents import read_collection
    from carelytics.sources.tables import CareData

    docs = read_collection(CareData(spark, os.path.join(data_root, "sf0.01")).sensor_readings, "sensor_readings")[0]
    got = {r["patient_id"]: r for r in approx_heart_rate_percentiles(docs).collect()}
    frame = docs.where("patient_id is not null and heart_rate is not null").select("patient_id", "heart_rate").toPandas()
    for patient, values in frame.groupby("patient_id")["heart_rate"]:
        ordered = sorted(values)
        n = len(ordered)
        assert got[patient]["readings"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            allowed = set(ordered[max(0, target - 1 - slack): min(n, target + slack)])
            assert got[patient][col] in allowed


def test_distinct_users_estimate_within_bound(spark, data_root):
    from carelytics.plans.sketches import approx_daily_unique_users
    from carelytics.sources.documents import read_collection
    from carelytics.sources.tables import CareData

    docs = read_collection(CareData(spark, os.path.join(data_root, "sf0.01")).audit_logs, "audit_logs")[0]
    got = {r["day"]: r["approx_users"] for r in approx_daily_unique_users(docs).collect()}
    exact = {
        r["day"]: r["n"]
        for r in docs.where("timestamp is not null").groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 10 else abs(got[day] - n) <= 0.05 * n


def test_anomaly_scores_match_pandas(spark):
    from carelytics.plans.models import vital_anomaly_scores

    rng = random.Random(6)
    items = [
        doc(oid(i), patient_id=i % 3, heart_rate=rng.randint(50, 120), spo2=rng.randint(88, 100), blood_pressure=f"{rng.randint(90, 180)}/80")
        for i in range(90)
    ]
    items += [doc(oid(100), patient_id=1, heart_rate=None), doc(oid(101), patient_id=None, heart_rate=60), doc(oid(102), patient_id=9, heart_rate=60)]
    from carelytics.sources.documents import documents

    got = {r["_id"]: r["anomaly_score"] for r in vital_anomaly_scores(documents(collection(spark, items), "sensor_readings")).collect()}
    frame = documents(collection(spark, items), "sensor_readings").toPandas()
    frame = frame[frame.patient_id.notna()]
    frame["systolic"] = frame.blood_pressure.str.split("/").str[0].astype(float)
    signs = ["heart_rate", "spo2", "systolic"]
    for _, row in frame.iterrows():
        mine = frame[frame.patient_id == row.patient_id]
        zs = []
        for sign in signs:
            if pd.notna(row[sign]):
                own, every = mine[sign].dropna().astype(float), frame[sign].dropna().astype(float)
                mean = (own.sum() + 5 * every.mean()) / (len(own) + 5)
                squares = ((own**2).sum() + 5 * (every**2).mean()) / (len(own) + 5)
                zs.append((row[sign] - mean) / math.sqrt(squares - mean**2))
        if zs:
            assert math.isclose(got[row._id], math.sqrt(sum(z * z for z in zs) / len(zs)), rel_tol=1e-7)
        else:
            assert got[row._id] is None
    assert got[oid(102)] is not None


def test_alert_risk_beats_constant_on_held_out_days(spark, data_root):
    from carelytics import jobs
    from carelytics.plans.models import area_under_roc

    scored = jobs.alert_risk_model(spark, os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="risk-model-"))
    held_out = scored.where(F.col("day") >= F.lit("2026-05-01").cast("date"))
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert area_under_roc(held_out) >= 0.5


def test_care_data_load_partitions_distinct_rows(spark, data_root):
    from carelytics import jobs

    out = tempfile.mkdtemp(prefix="care-load-")
    path = os.path.join(data_root, "odd")
    summary = {r["table_name"]: r for r in jobs.care_data_load(spark, path, out).collect()}
    for name, row in summary.items():
        stored = spark.read.parquet(os.path.join(path, f"{name}.parquet"))
        assert row["rows_in"] == stored.count()
        assert row["rows_clean"] + row["rows_quarantined"] == stored.distinct().count()
        quarantined = spark.read.parquet(os.path.join(out, "quarantine", name))
        assert quarantined.where(F.size("rules") == 0).count() == 0
    assert summary["healthrecord"]["rows_in"] > summary["healthrecord"]["rows_clean"] + summary["healthrecord"]["rows_quarantined"]


def test_write_readings_by_date_prunes_and_replaces(spark, data_root):
    from carelytics.sources.sinks import read_readings_by_date, write_readings_by_date
    from carelytics.sources.tables import CareData

    readings = CareData(spark, os.path.join(data_root, "sf0.001")).healthrecord
    path = tempfile.mkdtemp(prefix="by-date-")
    write_readings_by_date(readings, path)
    write_readings_by_date(readings, path)
    back = read_readings_by_date(spark, path)
    assert back.count() == readings.select("recordid").distinct().count()
    day = back.where(F.col("reading_date") == F.lit("2026-04-01").cast("date"))
    assert "PartitionFilters: [isnotnull(reading_date" in day._jdf.queryExecution().executedPlan().toString()
    assert day.count() == readings.where(F.to_date("timestamp") == F.lit("2026-04-01").cast("date")).select("recordid").distinct().count()


def test_dataset_overview_counts_rows_and_file_sizes(spark, data_root):
    from carelytics import jobs
    from carelytics.schemas import COLLECTIONS

    path = os.path.join(data_root, "sf0.001")
    row = jobs.dataset_overview(spark, path).first()
    files = [os.path.join(path, f"{name}.parquet") for name in COLLECTIONS]
    assert row["dataset_name"] == "care_documents" and row["collection_count"] == 4
    assert row["total_rows"] == sum(spark.read.parquet(f).count() for f in files)
    assert row["size_mib"] == round(sum(os.path.getsize(f) for f in files) / 1048576, 1)


def test_care_teams_match_union_find_on_the_tables(spark, data_root):
    from carelytics import jobs

    path = os.path.join(data_root, "odd")
    got = {r["patientid"]: (r["team_id"], r["team_size"]) for r in jobs.care_team_components(spark, path).collect()}
    links = pd.read_parquet(os.path.join(path, "patientcaregiverjunction.parquet"))
    patients = pd.read_parquet(os.path.join(path, "patient.parquet"))
    nodes = set(patients.patientid.dropna().astype(int)) | set(links.patientid.dropna().astype(int))
    parent = {p: p for p in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = links.dropna(subset=["patientid", "caregiverid"])
    for _, group in linked.groupby("caregiverid"):
        members = [int(p) for p in group.patientid]
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    teams = {}
    for p in nodes:
        teams.setdefault(find(p), []).append(p)
    expected = {p: (min(t), len(t)) for t in teams.values() for p in t}
    assert got == expected


def test_refresh_is_all_or_nothing(spark):
    from carelytics.plans.loading import latest_saved_result, refresh_saved_results

    out = tempfile.mkdtemp(prefix="refresh-test-")
    good = {"a": lambda: spark.range(3), "b": lambda: spark.range(5)}
    first = {r["query_name"]: r["row_count"] for r in refresh_saved_results(spark, good, out).collect()}
    assert first == {"a": 3, "b": 5}

    def broken():
        return spark.range(2).select(F.raise_error(F.lit("made up failure")).alias("x"))

    with pytest.raises(Exception):
        refresh_saved_results(spark, {"a": lambda: spark.range(9), "b": broken}, out)
    assert latest_saved_result(spark, out, "a").count() == 3
    runs = [p for p in os.listdir(out) if p.startswith("run=")]
    assert len(runs) == 1


def test_json_lines_reader_keeps_presence(spark):
    from carelytics.sources.documents import load_json_lines, read_collection

    items = [doc(oid(1), user_id=None, action="登录"), doc(oid(2), action=" 登录系统"), doc(oid(1), user_id=None, action="登录")]
    folder = tempfile.mkdtemp(prefix="jsonl-test-")
    with open(os.path.join(folder, "audit.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(d for _, d in items) + "\n\n")
    loaded = read_collection(load_json_lines(spark, folder), "audit_logs")[0]
    expected = read_collection(collection(spark, items), "audit_logs")[0]
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert {r["_id"]: r["has_user_id"] for r in loaded.collect()} == {oid(1): True, oid(2): False}
