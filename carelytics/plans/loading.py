"""Load jobs: validate and quarantine the relational tables, and refresh the saved results."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelytics.operators.joins import join_spread
from carelytics.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, REQUIRED_COLUMNS
from carelytics.session import remove_folder
from carelytics.sources.sinks import write_table

SUMMARY_SCHEMA = "table_name string, rows_in bigint, rows_clean bigint, rows_quarantined bigint"


def flag_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """Distinct rows of one table with ``copies`` (how often each occurred) and ``rules`` broken.

    Rules: not_null, too_long, orphan (reference to a parent missing from the
    input parent table) and conflicting_key (another, different row has the
    same primary key). The table is shuffled once, by primary key: removing
    exact repeats and spotting conflicting keys both reuse that partitioning.
    """
    df = tables[table]
    pk = PRIMARY_KEYS[table]
    columns = df.columns
    distinct = (
        df.repartition(pk)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(pk)))
    )
    checks = []
    for c in (pk, *REQUIRED_COLUMNS.get(table, ())):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, n in LENGTH_LIMITS.get(table, {}).items():
        checks.append(F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"too_long:{c}")))
    checks.append(F.when(F.col("_key_rows") > F.lit(1), F.lit(f"conflicting_key:{pk}")))
    for fk in FOREIGN_KEYS:
        if fk.child != table or fk.parent not in tables:
            continue
        flag = f"_has_{fk.column}"
        parents = (
            tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).distinct().withColumn(flag, F.lit(True))
        )
        distinct = join_spread(distinct, parents, fk.column, "left")
        checks.append(F.when(F.col(fk.column).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan:{fk.column}")))
    flagged = distinct.withColumn("rules", F.array_compact(F.array(*checks)))
    return flagged.select(*columns, "copies", "rules")


def care_data_load(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Validate every table, write clean rows and quarantined rows (with the rules they broke).

    Writes ``<out_dir>/clean/<table>`` and ``<out_dir>/quarantine/<table>``,
    replacing earlier output. Exact repeats are collapsed to one row and are
    not faults. Returns one row per table: rows_in (repeats included),
    rows_clean and rows_quarantined (distinct rows).
    """

    def load(table: str) -> tuple[str, int, int, int]:
        flagged = flag_rows(tables, table).persist()
        good = flagged.where(F.size("rules") == 0).drop("copies", "rules")
        bad = flagged.where(F.size("rules") > 0).drop("copies")
        write_table(good, os.path.join(out_dir, "clean", table), sort_by=[PRIMARY_KEYS[table]])
        write_table(bad, os.path.join(out_dir, "quarantine", table))
        counts = flagged.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_in"),
            F.count_if(F.size("rules") == 0).alias("rows_clean"),
            F.count_if(F.size("rules") > 0).alias("rows_quarantined"),
        ).first()
        flagged.unpersist()
        return table, counts["rows_in"], counts["rows_clean"], counts["rows_quarantined"]

    # Tables are validated independently, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        summary = list(pool.map(load, tables))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


RUN_LOG = "_runs"


def refresh_saved_results(
    spark: SparkSession,
    analyses: dict[str, Callable[[], DataFrame]],
    out_dir: str,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Run every saved analysis and store each result as its own table, all or nothing.

    Results go to a new run folder ``<out_dir>/run=<id>/<name>``. Only when all
    of them are written is the run appended to ``<out_dir>/_runs``; readers
    take the newest logged run, so a failing analysis leaves the previous
    results in place. The failed run's own folder is removed, so no partial
    result table is left behind. Returns ``query_name, row_count`` of the new
    run.
    """
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_dir = os.path.join(out_dir, f"run={run_id}")

    def store(name: str) -> tuple[str, int]:
        path = os.path.join(run_dir, name)
        analyses[name]().write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    # The analyses are independent Spark jobs; submitting several at once
    # keeps the executors busy while small jobs wait on their last tasks.
    try:
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            counts = list(pool.map(store, analyses))
    except Exception:
        remove_folder(spark, run_dir)
        raise
    result = spark.createDataFrame(counts, "query_name string, row_count bigint")
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame([(run_id, finished)], "run_id string, finished_at timestamp_ntz")
    log.write.mode("append").parquet(os.path.join(out_dir, RUN_LOG))
    return result


def latest_saved_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The stored result of an analysis from the newest completed run."""
    runs = spark.read.parquet(os.path.join(out_dir, RUN_LOG))
    run = runs.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).first()
    return spark.read.parquet(os.path.join(out_dir, f"run={run['run_id']}", name))
