"""Carrier manifest exports.

A manifest folder holds ``;``-separated CSV files, each with its own header
line.  Files come in several layouts (different column orders and extra
columns), so columns are found by header name per file: a plain multi-file
CSV read would apply one header by position to every file.

The folder is read as text with the file metadata columns, which gives the
relation ``(file_name, line_no, line)``; the same relation can come from a
table of stored lines.  :func:`manifest_columns` then aligns fields by the
header of each file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklink.functions.csv_fields import NULL_TOKENS, SEPARATOR, null_if_token, split_fields
from tracklink.session import few_listing_tasks, scratch_path

REQUIRED_COLUMNS = ("parcel_number", "parcel_reference1", "recipient_zip")
LINES_SCHEMA = "file_name STRING, line_no INT, line STRING"
ROWS_SCHEMA = (
    "file_name STRING, line_no INT, parcel_number STRING, parcel_ref STRING, recipient_zip STRING"
)


def _literal(path: str) -> str:
    """A path whose glob characters stand for themselves."""
    return re.sub(r"([\\[\]{}*?])", r"\\\1", path)


def text_lines(text: DataFrame) -> DataFrame:
    """Lines read with Spark's text source, with the file and the file block that each comes from."""
    # The metadata column holds the name as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return text.select(
        F.col("value").alias("line"),
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def numbered_lines(stored: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of stored :func:`text_lines` with a ``row_id`` that increases within each task.

    Rows of a block are in file order with consecutive ids, so a count per
    block gives every block its first line number.  No file is ever loaded into
    a single task as a whole.
    """
    splits = stored.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("rows")
    )
    before = Window.partitionBy("file_name").orderBy("block_start")
    splits = splits.withColumn("first_line", F.sum("rows").over(before) - F.col("rows") + 1)
    return stored.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("first_line") + F.col("row_id") - F.col("first_row")).cast("int").alias("line_no"),
        "line",
    )


def read_manifest_folder(spark: SparkSession, folder: str | Sequence[str]) -> DataFrame:
    """Read every ``*.csv`` file directly in a folder (or the given files) as numbered lines.

    Returns ``(file_name, line_no, line)`` with ``line_no`` 1 for the header.
    The text is scanned once, into a table below the checkpoint folder that
    keeps each line's file block and row id.  A folder without CSV files gives
    no rows; a missing folder or file fails.
    """
    paths = [folder] if isinstance(folder, str) else [_literal(path) for path in folder]
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    with few_listing_tasks(spark):
        text = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false").text(paths)
    scanned = text_lines(text).drop("modified_at").withColumn("row_id", F.monotonically_increasing_id())
    stored = scratch_path(spark, "manifest_lines")
    scanned.write.parquet(stored)
    return numbered_lines(spark.read.schema(scanned.schema).parquet(stored))


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("line")).alias("names")
    )


def header_summary(lines: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS):
    """One small job over the header lines: widest header, and files lacking a required column."""
    lacking = F.lit(False)
    for name in required:
        lacking = lacking | ~F.array_contains(F.col("names"), name)
    return _headers(lines).agg(
        F.max(F.size("names")).alias("width"),
        F.sum(lacking.cast("int")).alias("lacking"),
        F.min(F.when(lacking, F.col("file_name"))).alias("first_lacking"),
    ).collect()[0]


def check_required_columns(lines: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> int:
    """Fail naming a file whose header lacks a required column; returns the widest header."""
    required = list(required)
    summary = header_summary(lines, required)
    if summary["lacking"]:
        raise ValueError(
            f"manifest file {summary['first_lacking']} lacks one of the columns {', '.join(required)}"
            f" ({summary['lacking']} file(s) in all)"
        )
    return int(summary["width"] or 0)


def parse_fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line with Spark's CSV parser (quotes and ``""`` escapes).

    Empty and absent fields both come back as null, which is what every
    missing-value token turns into anyway.
    """
    width = max(width, 1)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, F.lit(schema), {"sep": SEPARATOR, "quote": '"', "escape": '"'})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def manifest_fields(lines: DataFrame, width: int) -> DataFrame:
    """Data lines with their file's header names and their parsed fields.

    Returns ``(file_name, line_no, line, names, fields)``; a blank line is a row
    without values.  The header table has one row per file and is joined on
    ``file_name``; adaptive execution broadcasts it when it is small.
    """
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", parse_fields(F.col("line"), width).alias("fields")
    )
    return data.join(_headers(lines), "file_name")


def field_by_name(name: str) -> Column:
    """The text of the named column for a row of :func:`manifest_fields`."""
    return F.get(F.col("fields"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)


def manifest_columns(
    lines: DataFrame, columns: Sequence[str], aliases: Sequence[str] | None = None, width: int | None = None
) -> DataFrame:
    """``(file_name, line_no, *columns)`` with missing-value tokens read as null."""
    aliases = list(aliases or columns)
    if width is None:
        width = int(header_summary(lines, [])["width"] or 0)
    return manifest_fields(lines, width).select(
        "file_name",
        "line_no",
        *[null_if_token(field_by_name(c)).alias(a) for c, a in zip(columns, aliases)],
    )


def manifest_rows(lines: DataFrame, check: bool = True) -> DataFrame:
    """One row per data line: ``file_name, line_no, parcel_number, parcel_ref, recipient_zip``.

    Values stay as written (white space and leading zeros included) except the
    missing-value tokens, which read as null.  A file lacking a required column
    fails the job with its name (unless ``check`` is off, when its missing
    columns read as null).
    """
    width = check_required_columns(lines) if check else None
    return manifest_columns(
        lines, REQUIRED_COLUMNS, ["parcel_number", "parcel_ref", "recipient_zip"], width
    )


def raw_required_fields(lines: DataFrame) -> DataFrame:
    """The three required columns before nulling, one row per (line, column).

    Fields are split exactly here, so an empty field (``''``) and an absent
    one (null) stay apart.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("fields")
    )
    fields = data.join(_headers(lines), "file_name")
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), field_by_name(c).alias("token"))
            for c in REQUIRED_COLUMNS
        ])
    )
    return fields.select("file_name", "line_no", stacked.alias("f")).select(
        "file_name", "line_no", "f.column_name", "f.token"
    )


def is_null_token(value: Column) -> Column:
    return value.isin(*NULL_TOKENS)
