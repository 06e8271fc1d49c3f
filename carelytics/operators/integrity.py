"""Load-time integrity checks of the relational tables.

The source database enforced these rules row by row on insert. Here each
rule is a batch operator that returns the violating rows, so a load job can
reject or quarantine them. Every check is one scan per table; only the
violations, normally few, reach a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _exploded(df: DataFrame, table: str, flags: list) -> DataFrame:
    """One row per (row, flagged column); ``flags`` are structs or nulls."""
    pk = PRIMARY_KEYS[table]
    hits = F.filter(F.array(*flags), lambda x: x.isNotNull())
    staged = df.select(F.col(pk).alias("key_value"), F.explode(hits).alias("hit"))
    return staged.select(F.lit(table).alias("table_name"), "key_value", "hit.*")


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows lacking a required value: table_name, key_value, column_name.

    Required are every primary key and the columns the source declares NOT
    NULL. Empty or blank text is not null. Exact repeats report once.
    """
    frames = []
    for table, df in tables.items():
        required = [PRIMARY_KEYS[table], *REQUIRED_COLUMNS.get(table, ())]
        flags = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in required]
        frames.append(_exploded(df, table, flags))
    return _union(frames).distinct()


def null_violations_sql() -> str:
    """DuckDB statement of ``null_violations`` over the tables as views."""
    parts = []
    for table in REQUIRED_COLUMNS:
        pk = PRIMARY_KEYS[table]
        for c in (pk, *REQUIRED_COLUMNS[table]):
            parts.append(
                f"SELECT DISTINCT '{table}' AS table_name, {pk} AS key_value, '{c}' AS column_name "
                f"FROM {table} WHERE {c} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = null_violations_sql()


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its source column allows: table_name, key_value, column_name, length.

    Length is in characters (code points), trailing spaces included. Exact
    repeats report once.
    """
    frames = []
    for table, df in tables.items():
        limits = LENGTH_LIMITS.get(table, {})
        if not limits:
            continue
        flags = [
            F.when(
                F.length(F.col(c)) > F.lit(n),
                F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length")),
            )
            for c, n in limits.items()
        ]
        frames.append(_exploded(df, table, flags))
    return _union(frames).distinct()


def type_violations_sql() -> str:
    """DuckDB statement of ``type_violations`` over the tables as views."""
    parts = []
    for table, limits in LENGTH_LIMITS.items():
        pk = PRIMARY_KEYS[table]
        for c, n in limits.items():
            parts.append(
                f"SELECT DISTINCT '{table}' AS table_name, {pk} AS key_value, '{c}' AS column_name, "
                f"length({c})::INTEGER AS length FROM {table} WHERE length({c}) > {n}"
            )
    return "\nUNION ALL\n".join(parts)


TYPE_VIOLATIONS_SQL = type_violations_sql()


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by more than one row: table_name, key_value, row_count, distinct_rows.

    ``distinct_rows`` compares whole rows with null equal to null: 1 means
    exact repeats, more means conflicting rows. The first pass counts keys
    only; whole rows are compared only for the repeated keys.
    """
    frames = []
    for table, df in tables.items():
        pk = PRIMARY_KEYS[table]
        repeated = df.groupBy(pk).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        rows = df.join(repeated.select(pk), pk, "left_semi")
        whole = F.struct(*[F.col(c) for c in df.columns])
        counted = rows.groupBy(pk).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("distinct_rows")
        )
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"), F.col(pk).alias("key_value"), "row_count", "distinct_rows"
            )
        )
    return _union(frames)


def duplicate_keys_sql() -> str:
    """DuckDB statement of ``duplicate_keys`` over the tables as views."""
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, {pk} AS key_value, sum(n)::BIGINT AS row_count, "
            f"count(*)::BIGINT AS distinct_rows "
            f"FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {pk} HAVING sum(n) > 1"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = duplicate_keys_sql()


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose reference matches no parent key: child_table, fk_column, key_value, missing_id.

    A null reference passes; repeated parents do not matter; exact repeats
    of a child row report once.
    """
    frames = []
    for fk in FOREIGN_KEYS:
        child, parent = tables.get(fk.child), tables.get(fk.parent)
        if child is None or parent is None:
            continue
        keys = parent.select(F.col(fk.parent_key).alias(fk.column))
        missing = child.where(F.col(fk.column).isNotNull()).join(keys, fk.column, "left_anti")
        frames.append(
            missing.select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("fk_column"),
                F.col(PRIMARY_KEYS[fk.child]).alias("key_value"),
                F.col(fk.column).alias("missing_id"),
            )
        )
    return _union(frames).distinct()


def orphan_rows_sql() -> str:
    """DuckDB statement of ``orphan_rows`` over the tables as views."""
    parts = []
    for fk in FOREIGN_KEYS:
        pk = PRIMARY_KEYS[fk.child]
        parts.append(
            f"SELECT DISTINCT '{fk.child}' AS child_table, '{fk.column}' AS fk_column, {pk} AS key_value, "
            f"{fk.column} AS missing_id FROM {fk.child} "
            f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_key} FROM {fk.parent} "
            f"WHERE {fk.parent_key} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_ROWS_SQL = orphan_rows_sql()


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, rule and column; rules with none are absent.

    Rules: not_null, too_long, duplicate_key (counting key values) and
    orphan (counting child rows, reported on the reference column).
    """
    nulls = null_violations(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("violations"))
    longs = type_violations(tables).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("violations"))
    dups = duplicate_keys(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    pk_names = F.create_map(*[x for t, c in PRIMARY_KEYS.items() for x in (F.lit(t), F.lit(c))])
    dups = dups.select("table_name", pk_names[F.col("table_name")].alias("column_name"), "violations")
    orphans = (
        orphan_rows(tables)
        .groupBy(F.col("child_table").alias("table_name"), F.col("fk_column").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    parts = [
        nulls.withColumn("rule", F.lit("not_null")),
        longs.withColumn("rule", F.lit("too_long")),
        dups.withColumn("rule", F.lit("duplicate_key")),
        orphans.withColumn("rule", F.lit("orphan")),
    ]
    return _union(parts).select("table_name", "rule", "column_name", "violations")


INTEGRITY_REPORT_SQL = f"""
SELECT table_name, 'not_null' AS rule, column_name, count(*)::BIGINT AS violations
FROM ({NULL_VIOLATIONS_SQL}) GROUP BY 1, 3
UNION ALL
SELECT table_name, 'too_long', column_name, count(*)::BIGINT FROM ({TYPE_VIOLATIONS_SQL}) GROUP BY 1, 3
UNION ALL
SELECT d.table_name, 'duplicate_key', k.column_name, count(*)::BIGINT
FROM ({DUPLICATE_KEYS_SQL}) d
JOIN (VALUES {", ".join(f"('{t}', '{c}')" for t, c in PRIMARY_KEYS.items())}) k(table_name, column_name)
  ON d.table_name = k.table_name
GROUP BY 1, 3
UNION ALL
SELECT child_table, 'orphan', fk_column, count(*)::BIGINT FROM ({ORPHAN_ROWS_SQL}) GROUP BY 1, 3
"""
