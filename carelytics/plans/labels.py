"""Labels in their standard spelling, so that analyses that compare them exactly miss no rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelytics.session import store
from carelytics.sources.documents import READ_ALERTS_COLLECTION_SQL, READ_DEVICE_STATUS_SQL

STATUS = ("Unread", "Responded", "Resolved")
LEVELS = ("High", "Medium", "Low")
# Standard labels by table and column.
STANDARD_LABELS = {
    "alert": {"alertstatus": STATUS, "severity": LEVELS},
    "healththreshold": {"metrictype": ("HeartRate", "BloodPressure_Systolic", "SpO2", "Temperature")},
    "alerts": {"status": STATUS, "severity": LEVELS},
    "device_status": {"signal_strength": ("Strong", "Medium", "Weak")},
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def standard_label(value: Column, labels: tuple[str, ...]) -> Column:
    """The label that ``value`` stands for, or null.

    Unicode white space around it and the case of A to Z don't matter; other
    letters, such as a full-width A or a dotless i, do.
    """
    bare = F.translate(F.regexp_replace(value, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""), UPPER, LOWER)
    found = reduce(lambda so_far, label: so_far.when(bare == label.lower(), label), labels[1:], F.when(bare == labels[0].lower(), labels[0]))
    # Most values are standard already and need no closer look.
    return F.when(value.isin(*labels), value).otherwise(found)


def standardise_labels(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the tables to ``out_dir/<name>`` with standard labels, and report every spelling found.

    Returns ``table_name, column_name, stored_value, standard_value,
    row_count`` for each distinct value that is not null. Values that stand
    for no standard label stay as they are and have a null ``standard_value``.
    """
    reports = []
    for name, columns in STANDARD_LABELS.items():
        df = tables[name]
        standard = {c: F.coalesce(standard_label(F.col(c), labels), F.col(c)) for c, labels in columns.items()}
        df.withColumns(standard).write.parquet(f"{out_dir}/{name}")
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns]))
        counts = df.select(values.alias("of")).where("of.stored_value is not null").groupBy("of").agg(F.count(F.lit(1)).alias("row_count"))
        known = [F.when(F.col("of.column_name") == c, standard_label(F.col("of.stored_value"), labels)) for c, labels in columns.items()]
        reports.append(counts.select(F.lit(name).alias("table_name"), "of.*", F.coalesce(*known).alias("standard_value"), "row_count"))
    return store(reduce(DataFrame.unionByName, reports), "label-spellings")


def _column_sql(table: str, column: str, labels: tuple[str, ...], source: str) -> str:
    # Everything that Unicode calls white space.
    spaces = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    bare = f"translate(regexp_replace({column}, '^{spaces}|{spaces}$', '', 'g'), '{UPPER}', '{LOWER}')"
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS stored_value,
       CASE {bare} {cases} END AS standard_value, count(*)::BIGINT AS row_count
FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"""


_SOURCES = {"alerts": f"({READ_ALERTS_COLLECTION_SQL})", "device_status": f"({READ_DEVICE_STATUS_SQL})"}
STANDARDISE_LABELS_SQL = " UNION ALL ".join(
    _column_sql(table, column, labels, _SOURCES.get(table, table))
    for table, columns in STANDARD_LABELS.items()
    for column, labels in columns.items()
)
