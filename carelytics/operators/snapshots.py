"""Keeping stored tables equal to the newest export of a database.

The tables are stored in parts by a hash of their key. A new export is compared
with them by key and row digest, only the parts in which a row differs are
written anew, and one small log entry switches readers of all tables to the
new parts at once. A run that fails before that leaves what readers see
unchanged.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.session import store

_LOG = "_versions"
_ENTRY = "version bigint, table_name string, part int, folder string"


def _part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _digests(df: DataFrame) -> list[Column]:
    """Two 64-bit digests of a whole row; a null differs from every value and from a null elsewhere."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(nulls, *columns).alias("digest"), F.xxhash64(*columns[::-1], nulls).alias("also")]


def changed_keys(stored: DataFrame, export: DataFrame, key: str) -> DataFrame:
    """``key_value, change`` of every key whose rows differ: inserted, deleted or updated.

    Repeated rows count once. Where several different rows share a key, all of
    them are compared. Both tables have the same columns.
    """
    sides = []
    for table, is_new in ((stored, False), (export.select(*stored.columns), True)):
        sides.append(table.select(F.col(key).alias("key_value"), *_digests(table), F.lit(is_new).alias("is_new")))
    rows = sides[0].unionByName(sides[1]).groupBy("key_value", "digest", "also")
    rows = rows.agg(F.min("is_new").alias("only_new"), F.max("is_new").alias("any_new"))
    keys = rows.groupBy("key_value").agg(
        F.min("only_new").alias("only_new"), F.max("any_new").alias("any_new"), F.max(F.col("only_new") == F.col("any_new")).alias("differs")
    )
    change = F.when(F.col("only_new"), "inserted").when(~F.col("any_new"), "deleted").otherwise("updated")
    return keys.where("differs").select("key_value", change.alias("change"))


class StoredTables:
    """Tables below one folder that are replaced together.

    ``keys`` names the key column of each table, ``parts`` in how many parts a
    table is stored; choose it so that a part is a few gigabytes. Readers hold
    on to the parts of the version they began with. Parts that no version
    needs any more are left for a retention rule of the folder.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str], parts: int = 16):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), keys, parts

    def _entries(self) -> DataFrame:
        try:
            log = self.spark.read.schema(_ENTRY).parquet(f"{self.path}/{_LOG}")
        except AnalysisException:
            return self.spark.createDataFrame([], _ENTRY)
        newest = log.groupBy("table_name", "part").agg(F.max_by(F.struct("version", "folder"), "version").alias("newest"))
        return newest.select("newest.version", "table_name", "part", "newest.folder")

    def _rows(self, entries: list, name: str, like: DataFrame) -> DataFrame:
        folders = sorted(e["folder"] for e in entries if e["table_name"] == name and e["folder"])
        rows = self.spark.read.schema(like.schema)
        return rows.parquet(*[f"{self.path}/{f}" for f in folders]) if folders else like.limit(0)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """The stored rows of a table, with the columns of ``like``; none before the first replacement."""
        return self._rows(self._entries().collect(), name, like)

    def replace(self, tables: dict[str, DataFrame], only: dict[str, set[int]] | None = None) -> int:
        """Store these tables, or only the given parts of them, and show them to readers together; returns the version."""
        version = (self._entries().agg(F.max("version")).first()[0] or 0) + 1
        run, every = f"{version}-{uuid.uuid4().hex}", set(range(self.parts))
        wanted = {name: every if only is None else only.get(name, set()) for name in tables}

        def write(name: str) -> list[tuple]:
            target, parts = f"{self.path}/{run}/{name}", wanted[name]
            dealt = tables[name].distinct().withColumn("_part", _part_of(self.keys[name], self.parts))
            rows = dealt if parts == every else dealt.where(F.col("_part").isin(*parts))
            rows.hint("rebalance", "_part").write.partitionBy("_part").parquet(target)
            # A part of which no row remains has no folder.
            written = self.spark.read.schema(dealt.schema).parquet(target)
            filled = {r["_part"] for r in written.select("_part").distinct().collect()}
            return [(version, name, p, f"{run}/{name}/_part={p}" if p in filled else None) for p in sorted(parts)]

        # The tables don't depend on each other, so their jobs run side by side.
        with ThreadPoolExecutor(max_workers=4) as pool:
            entries = [entry for found in pool.map(write, [n for n in tables if wanted[n]]) for entry in found]
        if entries:
            self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.path}/{_LOG}")
        return version

    def apply(self, export: dict[str, DataFrame]) -> DataFrame:
        """Make the stored tables equal to ``export``, repeated rows once.

        Returns ``table_name, key_value, change`` for every key that differed.
        """
        changes, entries = [], self._entries().collect()
        for name, df in export.items():
            found = changed_keys(self._rows(entries, name, df), df, self.keys[name])
            changes.append(found.select(F.lit(name).alias("table_name"), "key_value", "change"))
        changes = store(reduce(DataFrame.unionByName, changes), "changes")
        touched = changes.select("table_name", _part_of("key_value", self.parts).alias("part")).distinct()
        only: dict[str, set[int]] = {}
        for row in touched.collect():
            only.setdefault(row["table_name"], set()).add(row["part"])
        self.replace(export, only)
        return changes
