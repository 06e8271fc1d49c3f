"""Loading a text database dump made of tab-separated ``COPY`` blocks.

A dump holds, for each table, a header line
``COPY schema.table (col, ...) FROM stdin;``, one line per row with
tab-separated values, and a closing line ``\\.``; other statements sit
between blocks. ``\\N`` is null; tab, newline, carriage return and backslash
inside text are written ``\\t``, ``\\n``, ``\\r`` and ``\\\\``.

A row belongs to the nearest header above it, so line order matters while
the text is split over many tasks. Every line is given a position, the
triple (file path, start of its split, order within the split): the text
reader keeps a split's lines in file order, so sorting by this triple is
sorting by place in the dump, however the splits were spread over tasks. Only
header and end lines (two per table) are brought to the driver; each data
line is then matched to its block by comparing positions, a filter that
needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from carelytics.schemas import RELATIONAL_SCHEMAS
from carelytics.session import store

HEADER_PATTERN = r"^COPY\s+(?:([A-Za-z_][\w]*)\.)?([A-Za-z_][\w]*)\s*\((.*)\)\s+FROM\s+stdin;\s*$"
END_OF_DATA = "\\."
NULL_TOKEN = "\\N"
# Stand-in for an escaped backslash while the other escapes are undone; text
# values can never hold the NUL character.
_PLACEHOLDER = "\u0000"


def _positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path)
    return raw.select(
        F.col("value").alias("line"),
        F.struct(
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.file_block_start").alias("b"),
            F.monotonically_increasing_id().alias("i"),
        ).alias("pos"),
    )


def _literal_position(pos) -> Column:
    return F.struct(F.lit(pos["f"]).alias("f"), F.lit(pos["b"]).alias("b"), F.lit(pos["i"]).alias("i"))


def unescape(field: Column) -> Column:
    """Undo COPY text escaping; the null token becomes null."""
    text = F.replace(field, F.lit("\\\\"), F.lit(_PLACEHOLDER))
    for escaped, plain in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    text = F.replace(text, F.lit(_PLACEHOLDER), F.lit("\\"))
    return F.when(field == F.lit(NULL_TOKEN), F.lit(None)).otherwise(text)


def _typed(value: Column, dtype) -> Column:
    if isinstance(dtype, BooleanType):
        return F.when(value.isin("t", "true", "1"), F.lit(True)).when(value.isin("f", "false", "0"), F.lit(False))
    return value.cast(dtype)


def copy_blocks(spark: SparkSession, path: str) -> dict[str, tuple[list[str], DataFrame]]:
    """Raw lines of each COPY block: ``{table: (columns, lines)}``.

    Fails when a block has no end line or a table appears twice. The lines are
    stored with their positions first: how Spark splits the dump can change
    from one pass to the next, and a line's position with it.
    """
    lines = store(_positioned_lines(spark, path), "dump-lines")
    markers = (
        lines.where(
            (F.col("line").rlike(HEADER_PATTERN) & ~F.col("line").contains("\t"))
            | (F.col("line") == F.lit(END_OF_DATA))
        )
        .orderBy("pos")
        .collect()
    )
    blocks: dict[str, tuple[list[str], DataFrame]] = {}
    open_header = None
    for row in markers:
        if row["line"] == END_OF_DATA:
            if open_header is None:
                continue
            table, columns, start = open_header
            inside = (F.col("pos") > _literal_position(start)) & (F.col("pos") < _literal_position(row["pos"]))
            if table in blocks:
                raise ValueError(f"table {table} appears twice in the dump")
            blocks[table] = (columns, lines.where(inside).select("line"))
            open_header = None
        else:
            match = re.match(HEADER_PATTERN, row["line"])
            columns = [c.strip().strip('"') for c in match.group(3).split(",")]
            open_header = (match.group(2), columns, row["pos"])
    if open_header is not None:
        raise ValueError(f"COPY block of {open_header[0]} has no end line")
    return blocks


def parse_block(lines: DataFrame, columns: list[str], schema: StructType) -> DataFrame:
    """Split the tab-separated lines of one block and cast them to the table's schema."""
    fields = F.split(F.col("line"), "\t", -1)
    typed = {name: _typed(unescape(fields.getItem(i)), schema[name].dataType) for i, name in enumerate(columns)}
    return lines.select(
        *[(typed[f.name] if f.name in typed else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def load_copy_dump(
    spark: SparkSession, path: str, schemas: dict[str, StructType] | None = None
) -> dict[str, DataFrame]:
    """Typed tables of every known table found in the dump at ``path`` (a file or a folder of parts)."""
    schemas = schemas or RELATIONAL_SCHEMAS
    return {
        table: parse_block(lines, columns, schemas[table])
        for table, (columns, lines) in copy_blocks(spark, path).items()
        if table in schemas
    }


def escape(value: Column) -> Column:
    """COPY text form of a value: null becomes ``\\N``; backslash, tab, newline and CR are escaped."""
    text = value.cast("string")
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, escaped in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def copy_lines(df: DataFrame, table: str, namespace: str = "public") -> tuple[str, DataFrame, str]:
    """Header line, data lines and end line of a table's COPY block."""
    header = f"COPY {namespace}.{table} ({', '.join(df.columns)}) FROM stdin;"
    cells = []
    for field in df.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, BooleanType):
            column = F.when(column, F.lit("t")).when(~column, F.lit("f"))
        cells.append(escape(column))
    return header, df.select(F.concat_ws("\t", *cells).alias("line")), END_OF_DATA
