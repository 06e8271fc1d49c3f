"""Labels with made-up spellings."""

from __future__ import annotations

import pytest

from carelytics.plans.labels import STANDARD_LABELS, standardise_labels

SPELLINGS = {
    "unread": "Unread", "　UNREAD ": "Unread", " Resolved\n": "Resolved", "Responded": "Responded",
    "": None, " ": None, "Un read": None, "Unread.": None, "Ｕnread": None, "​Unread": None, "Reſolved": None,
}


def test_known_labels_get_their_standard_spelling_and_others_stay(spark, tmp_path):
    rows = [(i, s, s) for i, s in enumerate([*SPELLINGS, None])]
    tables = {
        name: spark.createDataFrame([(i, *[s] * len(columns)) for i, s, _ in rows], f"id int, {', '.join(f'{c} string' for c in columns)}")
        for name, columns in STANDARD_LABELS.items()
    }
    found = standardise_labels(tables, str(tmp_path / "once")).where("table_name = 'alert' and column_name = 'alertstatus'").collect()
    assert {r["stored_value"]: r["standard_value"] for r in found} == SPELLINGS
    written = {name: spark.read.parquet(str(tmp_path / "once" / name)) for name in tables}
    expected = {i: SPELLINGS.get(s) or s for i, s, _ in rows}
    assert {r["id"]: r["alertstatus"] for r in written["alert"].collect()} == expected
    again = standardise_labels(written, str(tmp_path / "twice"))
    assert again.where("standard_value <> stored_value").count() == 0


@pytest.mark.parametrize("name", ["alerts", "device_status"])
def test_labels_of_empty_tables(spark, tmp_path, name):
    tables = {n: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)) for n, columns in STANDARD_LABELS.items()}
    assert standardise_labels(tables, str(tmp_path)).count() == 0
