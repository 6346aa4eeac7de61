"""Read CSV exports by column position with an explicit schema. Malformed records never fail a load."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmart.functions import ColumnOrName, parsing
from cellmart.sources.feeds import STRING, Feed, build_schema
from cellmart.sources.folders import create_file_stream_reader

SOURCE_FILE_COLUMN = "_source_file"

# RFC 4180 with a header row whose column names are ignored. Whitespace in values is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_CORRUPT_RECORD_COLUMN = "_uneven_line"


def _build_string_schema(columns: Iterable[str]) -> StructType:
    return build_schema(**dict.fromkeys(columns, STRING))


def _with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))


def file_name(source_file: ColumnOrName = SOURCE_FILE_COLUMN) -> Column:
    """Extract the URL-decoded base name from a file URI."""
    encoded = F.substring_index(source_file, "/", -1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_export(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Read a CSV export into the feed's columns plus ``_source_file``. Empty and unparseable values become null.

    Set ``multiline`` only if quoted values contain line breaks: such files cannot be split, so each
    is read by a single task.
    """
    raw_df = (
        spark.read.schema(_build_string_schema(feed.columns))
        .options(**CSV_OPTIONS, multiLine=multiline)
        .csv(path)
    )
    # Casting parses 'inf', 'Infinity' and 'nan' case-insensitively; the CSV reader accepts only one spelling of each.
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in feed.schema
        if field.dataType != STRING
    }
    return _with_source_file(raw_df).withColumns(typed_columns)


def read_with_malformed_flag(
    spark: SparkSession, folder: str, feed: Feed, stream: bool = False
) -> DataFrame:
    """Read possibly corrupt CSV files like :func:`read_export`, adding a ``malformed`` flag.

    A record is malformed if it has too few or too many fields, or a numeric field that holds anything
    but a decimal number or NaN. That field becomes null and the rest of the record is kept. With
    ``stream``, the directory is monitored recursively for new files.
    """
    reader = (create_file_stream_reader(spark) if stream else spark.read).schema(
        _build_string_schema([*feed.columns, _CORRUPT_RECORD_COLUMN])
    )
    # String columns always parse, so Spark flags exactly the records with the wrong field count.
    # Disable column pruning because Spark must parse every field to count them.
    raw_df = reader.options(
        **CSV_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        columnPruning="false",
        recursiveFileLookup="true",
    ).csv(folder)
    numeric_columns = {
        field.name: parsing.decimal_number(field.name).try_cast(field.dataType)
        for field in feed.schema
        if field.dataType != STRING
    }
    parse_failures = (
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in numeric_columns.items()
    )
    is_malformed = functools.reduce(
        operator.or_, parse_failures, F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    return (
        _with_source_file(raw_df)
        .withColumns({**numeric_columns, "malformed": is_malformed})
        .drop(_CORRUPT_RECORD_COLUMN)
    )
