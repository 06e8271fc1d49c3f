"""Care-home health monitoring analytics on Apache Spark.

The package turns resident records, wearable readings, device status reports,
alerts and audit logs into the dashboard's analyses: vital-sign trends,
threshold breaches, high-risk resident rankings, caregiver workloads, battery
health and user-activity summaries, plus the loading, integrity and reshaping
jobs around them.

Layout:

- ``schemas``      declared types, keys, defaults and length limits
- ``functions``    shared column expressions (battery band, systolic value,
                   look-back cutoffs, decimal rounding)
- ``sources``      readers and writers (Parquet, JSON documents, COPY dumps,
                   JSON exports, JDBC)
- ``operators``    reusable DataFrame operators (integrity checks, reshaping,
                   sessions and gaps, connected components, sketches, upserts)
- ``plans``        the analyses, as functions from DataFrames to a DataFrame
- ``streaming``    Structured Streaming versions of the live analyses
- ``jobs``         runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
