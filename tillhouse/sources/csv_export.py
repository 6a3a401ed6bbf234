"""Parse CSV exports into typed rows, retaining each malformed record with its position and rejection reason.

Files are read as text lines and then parsed against the declared columns with Spark's CSV parser.
``spark.read.csv`` would do both in one step, but it loses the raw text of a record that has an invalid value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    decode,
    explode,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.frames import null_safe_join
from tillhouse.schemas import EXPORT_SCHEMA, EXPORT_COLUMNS
from tillhouse.sources.files import FileSystemPath
from tillhouse.sources.scratch import materialize

# Split records on line feeds only. By default, Spark would also split on a carriage return inside a field.
LINE_SEPARATOR = "\n"

_CSV_SCHEMA_DDL = ", ".join(f"{name} string" for name in (*EXPORT_COLUMNS, "malformed"))
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
# A field must either be fully quoted or not start with a quote.
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},){{7}}{_FIELD_PATTERN}\z"

# Allow a trailing ".0", which is written by tools that store IDs as floats.
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
_DECIMAL_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


@dataclass(frozen=True)
class ExportFormat:
    """Format options for the source CSV files. The encoding must use ASCII-compatible line endings."""

    encoding: str = "ISO-8859-1"
    time_format: str = "M/d/yyyy H:mm"
    header_start: str = "InvoiceNo,"
    null_tokens: Sequence[str] = ("", "NA", "N/A", "NULL", "null", "NaN")


DEFAULT_FORMAT = ExportFormat()


def read_records(
    spark: SparkSession, path: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse a CSV file or directory once. Split the result with ``filter_valid_records`` and ``unreadable``.

    Each record gets its ``file_name``, its ``line_number`` in that file, and a ``source_order`` that numbers
    lines across all files in file name order. None of these depends on how Spark splits the files.
    """
    text_df = (
        spark.read.text(path, lineSep=LINE_SEPARATOR)
        if FileSystemPath(spark, path).exists()
        else None
    )
    if text_df is None or not text_df.inputFiles():
        raise FileNotFoundError(f"There is no export at {path}")
    lines = extract_raw_lines(text_df).select(
        "*",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    records = materialize(parse_records(lines, export_format), "csv-records")

    # One row per input split, so this is no larger than the split list Spark used to plan the scan.
    splits = records.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    split_window = Window.orderBy("file_name", "split")
    offsets = splits.select(
        "file_name",
        "split",
        (F.sum("lines").over(split_window) - col("last_place")).alias("source_order"),
        (
            F.sum("lines").over(split_window.partitionBy("file_name"))
            - col("last_place")
        ).alias("line_number"),
    )
    records_with_offsets = records.join(
        materialize(offsets, "csv-splits"), ["file_name", "split"]
    )
    position_cols = {
        name: col(name) + col("place") for name in ("source_order", "line_number")
    }
    return records_with_offsets.withColumns(position_cols).drop("split", "place")


def extract_raw_lines(text_df: DataFrame) -> DataFrame:
    """Extract ``file_name`` and the undecoded ``raw_line`` bytes from a batch or streaming text source.

    A single trailing carriage return is stripped as part of a CRLF line ending.
    """
    line = col("value").cast("binary")
    length = octet_length(line) - (substring(line, -1, 1) == lit(b"\r")).cast("int")
    return text_df.select("_metadata.file_path", substring(line, 1, length)).toDF(
        "file_name", "raw_line"
    )


def parse_records(
    lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse the ``raw_line`` bytes, replacing that column with the eight typed columns.

    ``skipped`` flags headers and empty lines. Any other record that fails to parse gets a ``reason`` and
    retains its ``line_text``.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    line_text = col("line_text")
    raw_fields = {name: col(f"record.{name}") for name in EXPORT_COLUMNS}
    typed_fields = {
        "quantity": _parse_integer("quantity"),
        "invoice_date": _parse_timestamp_ntz("invoice_date", export_format.time_format),
        "unit_price": _parse_decimal("unit_price"),
        "customer_id": _parse_integer("customer_id"),
    }

    def is_invalid(name: str) -> Column:
        return col(name).isNotNull() & col(f"typed_{name}").isNull()

    error_conditions = {
        "field_count": isnull("record") | isnotnull("record.malformed"),
        "bad_quantity": is_invalid("quantity"),
        "bad_date": is_invalid("invoice_date"),
        "bad_price": is_invalid("unit_price"),
        "bad_customer": is_invalid("customer_id"),
    }
    is_skipped = (line_text == "") | line_text.startswith(export_format.header_start)
    return (
        lines.select(
            *passthrough_cols,
            decode("raw_line", export_format.encoding).alias("line_text"),
        )
        .withColumn("record", _fields(line_text))
        .withColumns(
            {
                name: when(~field.isin(*export_format.null_tokens), field)
                for name, field in raw_fields.items()
            }
        )
        .withColumns({f"typed_{name}": value for name, value in typed_fields.items()})
        # explode blocks predicate pushdown. Catalyst would otherwise inline all the parsing into downstream filters.
        .withColumn(
            "reason",
            explode(array(when(~is_skipped, first_matching_label(error_conditions)))),
        )
        .select(
            *passthrough_cols,
            *[
                col(f"typed_{name}").alias(name) if name in typed_fields else name
                for name in EXPORT_COLUMNS
            ],
            is_skipped.alias("skipped"),
            when(col("reason").isNotNull(), line_text).alias("line_text"),
            "reason",
        )
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the successfully parsed records, keeping any source position columns."""
    return records.filter(~col("skipped") & col("reason").isNull()).drop(
        "skipped", "line_text", "reason"
    )


def unreadable(records: DataFrame) -> DataFrame:
    """Return the malformed records to quarantine, with their source position, raw text and rejection reason."""
    return records.filter(col("reason").isNotNull()).drop("skipped", *EXPORT_COLUMNS)


def restore_files(archive: DataFrame, path: str, lines_per_file: int = 0) -> str:
    """Write archived CSV lines back to files, byte for byte and in order, and return the output directory.

    Output is split by size rather than by original file name, so a single task never has to write a large file.
    """
    lines = archive.orderBy("source_order").select(col("raw_line").cast("string"))
    lines.write.option("maxRecordsPerFile", lines_per_file).text(
        path, lineSep="\r" + LINE_SEPARATOR
    )
    return path


def restore_archive_positions(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Map records read from restored files back to their original file names and line numbers in the archive.

    The archive's ``source_order`` must start at 1 and run consecutively through each file in turn.
    """
    file_offsets = archive.groupBy("file_name").agg(
        (F.min("source_order") - 1).alias("lines_before")
    )
    records_with_file_names = records.drop("file_name").join(
        archive.select("source_order", "file_name"), "source_order"
    )
    records_with_offsets = null_safe_join(
        records_with_file_names, file_offsets, ["file_name"]
    )
    return records_with_offsets.withColumn(
        "line_number", col("source_order") - col("lines_before")
    ).drop("lines_before")


def _fields(line_text: Column) -> Column:
    # Only parse well-formed records: from_csv guesses at malformed quotes and fails the job on too many fields.
    return from_csv(
        when(line_text.rlike(_RECORD_PATTERN), line_text), _CSV_SCHEMA_DDL, _CSV_OPTIONS
    )


def _parse_integer(col_name: str) -> Column:
    integer_part = substring_index(col_name, ".", 1)
    return when(
        col(col_name).rlike(_INTEGER_PATTERN),
        integer_part.try_cast(EXPORT_SCHEMA[col_name].dataType),
    )


def _parse_decimal(col_name: str) -> Column:
    return when(
        col(col_name).rlike(_DECIMAL_PATTERN),
        col(col_name).try_cast(EXPORT_SCHEMA[col_name].dataType),
    )


def _parse_timestamp_ntz(col_name: str, time_format: str) -> Column:
    # try_to_timestamp is Spark's only parser that tolerates invalid input, but it returns time-zone-aware values.
    # Parse as UTC so that the session time zone and its daylight saving gaps do not affect the result.
    utc_timestamp = try_to_timestamp(
        concat(col_name, lit(" Z")), lit(f"{time_format} X")
    )
    ntz_timestamp = timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
    return when(
        col(col_name).rlike(_build_timestamp_pattern(time_format)), ntz_timestamp
    )


def _build_timestamp_pattern(time_format: str) -> str:
    """Build a strict format regex, since Spark accepts signed years and any number of digits in one-letter fields."""
    if not re.fullmatch(r"(yyyy|MM?(?!M)|dd?|HH?|mm?|ss?|[-/.: ])+", time_format):
        return ""
    pattern = re.sub(
        r"(\w)\1*",
        lambda match: f"[0-9]{{{len(match[0])},{max(len(match[0]), 2)}}}",
        time_format,
    )
    return rf"\A{pattern}\z"
