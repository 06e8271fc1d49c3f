"""Stored tables that follow a database's exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelytics.operators.snapshots import StoredTables

SCHEMA = "id long, a string, b string, n decimal(4,1), at timestamp_ntz, on date, ok boolean"
NOW = dt.datetime(2026, 3, 1, 12)


def frame(spark, rows):
    return spark.createDataFrame([(i, a, b, Decimal("1.5"), NOW, NOW.date(), True) for i, a, b in rows], SCHEMA)


def contents(table):
    return sorted((r["id"] is not None, r["id"] or 0, r["a"] or "", r["b"] or "") for r in table.collect())


def test_export_is_applied_once_and_completely(spark, tmp_path):
    before = [(1, "x", None), (2, "x", "y"), (3, "x ", "y"), (4, "k", "k"), (5, "r", "s"), (5, "r", "t"), (None, "n", "n")]
    after = [(1, None, "x"), (2, "x", "y"), (2, "x", "y"), (3, "x", "y"), (5, "r", "s"), (5, "r", "u"), (6, "new", ""), (None, "n", "n")]
    tables = StoredTables(spark, str(tmp_path / "tables"), {"t": "id", "same": "id"}, parts=4)
    other = frame(spark, [(9, "z", "z")])
    assert tables.apply({"t": frame(spark, before), "same": other}).count() == 7
    export = {"t": frame(spark, after), "same": other}
    changes = {(r["table_name"], r["key_value"]): r["change"] for r in tables.apply(export).collect()}
    assert changes == {("t", 1): "updated", ("t", 3): "updated", ("t", 4): "deleted", ("t", 5): "updated", ("t", 6): "inserted"}
    assert contents(tables.read("t", export["t"])) == contents(export["t"].distinct())
    assert contents(tables.read("same", other)) == contents(other)
    assert tables.apply(export).count() == 0
    assert tables.apply({"t": export["t"].limit(0), "same": other}).count() == 6
    assert tables.read("t", other).count() == 0


def test_failed_run_leaves_all_tables_as_they_were(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "tables"), {"t": "id", "u": "id"}, parts=2)
    first = frame(spark, [(1, "old", "")])
    tables.replace({"t": first, "u": first})
    broken = first.selectExpr("id", "raise_error('made to fail') as a", "b", "n", "at", "on", "ok")
    with pytest.raises(Exception, match="made to fail"):
        tables.replace({"t": frame(spark, [(1, "new", "")]), "u": broken})
    assert [r["a"] for name in "tu" for r in tables.read(name, first).collect()] == ["old", "old"]
