"""Reshaping and profiling for charts: flattening, timestamp inference, pivots,
hierarchy totals, category shares and dataset size.

These are the data steps a dashboard performs before drawing; here they run
on Spark so only the small chart-ready result leaves the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def flatten_documents(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path; arrays stay whole."""

    def walk(schema: StructType, prefix: list[str]):
        for field in schema.fields:
            path = [*prefix, field.name]
            if isinstance(field.dataType, StructType):
                yield from walk(field.dataType, path)
            else:
                column = F.col(path[0])
                for part in path[1:]:
                    column = column.getField(part)
                yield column.alias(sep.join(path))

    return df.select(*walk(df.schema, []))


# A date, alone or with a time of day, which may have a fraction and an offset.
TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}([.]\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"


def timestamp_columns(df: DataFrame) -> DataFrame:
    """Which text columns hold nothing but timestamps, counted in one pass.

    One row per text column: ``column_name, value_count`` (values that are not
    null), ``timestamp_count`` and ``converted``, true if there are values and
    all are timestamps that exist. ``df`` needs at least one text column.
    """
    counts = []
    for name in (f.name for f in df.schema.fields if isinstance(f.dataType, StringType)):
        value = F.col(f"`{name}`")
        good = F.count_if(value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp").isNotNull())
        counts.append(
            F.struct(F.lit(name).alias("column_name"), F.count(value).alias("value_count"), good.alias("timestamp_count"))
        )
    converted = (F.col("value_count") > 0) & (F.col("value_count") == F.col("timestamp_count"))
    return df.agg(F.array(*counts).alias("_columns")).select(F.inline("_columns")).withColumn("converted", converted)


def convert_timestamps(df: DataFrame, names: set[str]) -> DataFrame:
    """``df`` with the named text columns as timestamps; texts without an offset are in the session's time zone."""
    return df.select(
        *[F.col(f"`{c}`").try_cast("timestamp").alias(c) if c in names else F.col(f"`{c}`") for c in df.columns]
    )


def infer_timestamps(df: DataFrame) -> DataFrame:
    """``df`` with each text column as timestamps if timestamp_columns finds nothing else in it."""
    if not any(isinstance(f.dataType, StringType) for f in df.schema.fields):
        return df
    return convert_timestamps(df, {r["column_name"] for r in timestamp_columns(df).where("converted").collect()})


def pivot_mean(
    df: DataFrame,
    rows: str,
    cols: str,
    values: str,
    col_values: list | None = None,
    drop_empty: bool = True,
) -> DataFrame:
    """Matrix of means: one row per ``rows`` key, one column per ``cols`` key.

    Rows with a null key are left out. With ``drop_empty`` a row key whose
    cells are all null is dropped, and so is a column that is null in every
    row (which needs one small aggregate over the matrix). Passing
    ``col_values`` fixes the columns and spares Spark a pass to find them.
    """
    keyed = df.where(F.col(rows).isNotNull() & F.col(cols).isNotNull())
    matrix = keyed.groupBy(rows).pivot(cols, col_values).agg(F.avg(values))
    cells = [c for c in matrix.columns if c != rows]
    if not drop_empty or not cells:
        return matrix
    matrix = matrix.where(reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in cells]))
    present = matrix.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cells]).first()
    keep = [c for c in cells if present[c] > 0]
    return matrix.select(rows, *[F.col(f"`{c}`") for c in keep])


def hierarchy_totals(df: DataFrame, path: list[str], value=None) -> DataFrame:
    """Totals at each level of a hierarchy, as a treemap needs them.

    Returns ``level`` (1 for the first path column, and so on), the path
    columns (null below the node's level) and ``total``: the sum of
    ``value`` under the node, or the row count when ``value`` is None. A null
    in the data is its own node; the level tells it apart from a rolled-up
    column. There is no grand-total row.
    """
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    rolled = df.rollup(*path).agg(measure.alias("total"), F.grouping_id().alias("_gid"))
    depth = len(path)
    level = F.lit(depth) - F.bit_count(F.col("_gid"))
    return rolled.where(F.col("_gid") != F.lit((1 << depth) - 1)).select(
        level.cast("int").alias("level"), *path, "total"
    )


def category_shares(df: DataFrame, names: str, value=None) -> DataFrame:
    """Each label's total and its share of the grand total, as a pie chart needs them.

    The grand total is summed over the already aggregated labels into a
    single row, which is broadcast (its size is fixed) and joined on a
    constant key, so labels stay spread over the cluster however many there
    are. An empty input gives no rows.
    """
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    totals = df.groupBy(names).agg(measure.alias("total")).withColumn("_all", F.lit(1))
    grand = totals.groupBy("_all").agg(F.sum("total").alias("_grand"))
    return totals.join(F.broadcast(grand), "_all").select(
        names, "total", F.try_divide(F.col("total").cast("double"), F.col("_grand")).alias("share")
    )


def dataset_overview(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row: dataset name, table count, exact total rows and stored size in MiB (one decimal).

    Sizes come from the files behind each table (``_metadata``), each file
    counted once. Tables must be file-based reads.
    """
    files = [
        t.select(
            F.lit(k).alias("_table"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size"),
        )
        for k, t in tables.items()
    ]
    counts = reduce(lambda a, b: a.unionByName(b), files)
    per_file = counts.groupBy("_table", "path").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.agg(
        F.lit(name).alias("dataset_name"),
        F.lit(len(tables)).cast("int").alias("collection_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.bround(F.coalesce(F.sum("size"), F.lit(0)) / F.lit(1048576.0), 1).cast("double").alias("size_mib"),
    )
