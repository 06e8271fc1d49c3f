"""Live versions of the analyses with Structured Streaming.

Documents (or readings) arrive as Parquet files in a landing folder and are
read as a stream. Every document counts however late it arrives, so no
watermark can retire state: copies are removed with streaming
``dropDuplicates`` on the document id, whose state keeps every id seen, and
aggregates keep one state row per group. State lives in the RocksDB state
store and, with the source offsets, in the query's checkpoint folder, so a
stopped or failed query resumes where it left off and Spark's exactly-once
bookkeeping neither loses nor double-counts a document.

Outputs:

- appending queries (ingest, threshold breaches) use the file sink, whose
  commit log makes the appended files exactly-once;
- aggregating queries run in complete mode and replace their result table
  in each micro-batch, which is idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelytics.operators.loading import latest_per_key
from carelytics.plans.clinician import (
    breaking_readings,
    broken_thresholds,
    checked_devices,
    known_thresholds,
    pair_with_thresholds,
    resident_cuts,
)
from carelytics.plans.document_devices import LATEST_STATUS_COLUMNS
from carelytics.schemas import RAW_DOCUMENT_SCHEMA, RELATIONAL_SCHEMAS, document_schema
from carelytics.session import configure, store
from carelytics.sources.documents import parse_documents

STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A batch then saves what it changed in the state, and the whole state only now and then.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tasks that the readings of one day are dealt over when a batch is written.
WRITERS_PER_DAY = 8


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Apply the session settings plus the RocksDB state store for streaming state."""
    configure(spark)
    for key, value in STREAMING_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def raw_document_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of stored ``(oid, doc)`` rows from Parquet files landing in a folder, oldest first."""
    reader = spark.readStream.schema(RAW_DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def reading_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of healthrecord rows from Parquet files landing in a folder."""
    reader = spark.readStream.schema(RELATIONAL_SCHEMAS["healthrecord"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _replace_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _complete(result: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(_replace_result(path))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def _valid_unique(raw: DataFrame, collection: str, condition=None) -> DataFrame:
    """Valid documents passing ``condition``, each id once.

    Copies are identical, so filtering before de-duplicating gives the same
    rows while the de-duplication state only keeps ids that pass.
    """
    parsed = parse_documents(raw, collection).where(F.col("_valid")).drop("_valid")
    if condition is not None:
        parsed = parsed.where(condition)
    return parsed.dropDuplicates(["_id"])


# --- ingest -------------------------------------------------------------------------


def ingest_sensor_readings(
    raw: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str
) -> list[StreamingQuery]:
    """Parse, de-duplicate and append sensor documents to a date-partitioned table.

    Copies are dropped even when they fall in different batches or on either
    side of a restart. Each day's rows are gathered in a few tasks before they
    are written, else every task would write a file for every day. Unparseable
    documents go, once each, to a quarantine table. Two queries share the source; each has its own checkpoint.
    """
    parsed = parse_documents(raw, "sensor_readings", keep_doc=True)
    good = (
        parsed.where(F.col("_valid"))
        .select(*document_schema("sensor_readings").fieldNames())
        .dropDuplicates(["_id"])
        .withColumn("reading_date", F.to_date("timestamp"))
        .repartition("reading_date", F.pmod(F.xxhash64("_id"), F.lit(WRITERS_PER_DAY)))
    )
    bad = parsed.where(~F.col("_valid")).select(F.col("_id").alias("oid"), "doc").dropDuplicates(["oid"])
    table = (
        good.writeStream.format("parquet")
        .partitionBy("reading_date")
        .option("checkpointLocation", f"{checkpoint_dir}/table")
        .trigger(availableNow=True)
        .start(table_path)
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    return [table, quarantine]


# --- aggregates ----------------------------------------------------------------------


def hourly_heart_rate(raw: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per resident and UTC hour: mean heart rate and documents carrying the heart_rate key."""
    docs = _valid_unique(
        raw,
        "sensor_readings",
        F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("has_heart_rate"),
    )
    result = docs.groupBy("patient_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.avg("heart_rate").alias("avg_heart_rate"), F.count(F.lit(1)).alias("count")
    )
    return _complete(result, out_path, checkpoint, "hourly_heart_rate")


def latest_device_status(raw: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Newest status report per sensor; reports arriving out of order are placed by their timestamp."""
    docs = parse_documents(raw, "device_status").where(F.col("_valid"))
    result = latest_per_key(docs, "sensor_id", ["timestamp", "_id"], list(LATEST_STATUS_COLUMNS))
    return _complete(result, out_path, checkpoint, "latest_device_status")


def alert_type_counts(raw: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Alert documents and latest timestamp per alert type over all history."""
    docs = _valid_unique(raw, "alerts")
    result = docs.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("latest_timestamp")
    )
    return _complete(result, out_path, checkpoint, "alert_type_counts")


def daily_audit_activity(raw: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Actions and exact distinct users per UTC day; an explicit null user counts once, an absent key never.

    Streaming aggregation has no distinct count, so each day keeps the set of
    its users (bounded by the users active that day) and reports its size.
    """
    docs = _valid_unique(raw, "audit_logs", F.col("timestamp").isNotNull())
    users = F.collect_set(F.when(F.col("has_user_id"), F.struct(F.col("user_id").alias("v"))))
    result = docs.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("total_actions"), F.size(users).cast("bigint").alias("unique_users_count")
    )
    return _complete(result, out_path, checkpoint, "daily_audit_activity")


def low_battery_counts(raw: DataFrame, out_path: str, checkpoint: str, battery_threshold: int = 20) -> StreamingQuery:
    """Active reports with battery under the threshold per sensor."""
    low = F.col("is_active") & (F.col("battery_level") < F.lit(battery_threshold))
    docs = _valid_unique(raw, "device_status", low)
    result = docs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("low_battery_count"))
    return _complete(result, out_path, checkpoint, "low_battery_counts")


# --- stream-static join ----------------------------------------------------------------


def threshold_breaches(
    readings: DataFrame,
    wearabledevice: DataFrame,
    healththreshold: DataFrame,
    patient: DataFrame,
    out_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Flag arriving readings against the residents' stored thresholds and append the breaches.

    Devices, thresholds and residents are fixed tables, prepared and stored
    once and joined to each micro-batch; a reading delivered twice is flagged once. Copies are removed
    among the readings that break a threshold, before these are paired with
    the thresholds, so the state holds each such reading once, however many
    thresholds it breaks.
    """
    thresholds = known_thresholds(healththreshold, patient)
    cuts = resident_cuts(thresholds)
    devices = store(checked_devices(wearabledevice, cuts), "checked-devices")
    broken = store(broken_thresholds(thresholds, cuts), "broken-thresholds")
    breaking = breaking_readings(readings, devices, ["timestamp", "heartrate", "bloodpressure", "spo2"])
    fired = pair_with_thresholds(breaking.dropDuplicates(["recordid", "patient_id"]), broken).select(
        "recordid",
        "thresholdid",
        "staffid",
        F.col("patient_id").alias("patientid"),
        "metrictype",
        F.col("value").cast("int").alias("value"),
        "minvalue",
        "maxvalue",
        "timestamp",
    )
    return (
        fired.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_path)
    )


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait until each query has processed everything available, then return."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
