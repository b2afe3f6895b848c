"""File sources and sinks: text lines, delimited records, CSV, routed outputs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from kiln.functions.parse import NUMBER_PATTERN, SIGNED_INTEGER_PATTERN


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of a file or folder: ``value``."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with a header; every column stays text."""
    return spark.read.option("header", header).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header, each column typed by all its values (costs one extra scan).

    Quoted fields may hold separators, doubled quotes and line breaks, as
    :func:`write_csv` writes them.  Empty fields have no say in the type.
    """
    return spark.read.options(**_CSV_COMMON, inferSchema=True, sep=sep).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", allow_empty: bool = True
) -> DataFrame:
    """Headerless positional records with a declared schema; quotes are not special.

    A line with another number of fields, or with a field that is not of its
    column's type, fails the job.  Numbers are ASCII digits with an optional
    sign, and a point and exponent where the type has fractions; ``NaN``,
    ``Infinity`` and ``5d`` are not numbers.  Empty fields of typed columns are
    NULL if ``allow_empty``, else they fail the job too.
    """
    lines = spark.read.text(path, lineSep="\n")
    columns = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    parts = F.split("value", re.escape(sep), -1)
    typed = [_typed(F.get(parts, k), column.dataType) for k, column in enumerate(columns)]
    sound = F.size(parts) == len(columns)
    for k, value in enumerate(typed):
        sound = sound & (value.isNotNull() | ((F.get(parts, k) == "") & F.lit(allow_empty)))
    failed = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value"))).cast("boolean")
    return lines.where(F.when(sound, F.lit(True)).otherwise(failed)).select(
        *[value.alias(column.name) for value, column in zip(typed, columns, strict=True)]
    )


def _typed(text: Column, kind: DataType) -> Column:
    """``text`` as a value of type ``kind``, NULL if it is none."""
    if isinstance(kind, IntegralType):
        return F.when(F.trim(text).rlike(SIGNED_INTEGER_PATTERN), text.try_cast(kind))
    if isinstance(kind, FractionalType):
        return F.when(F.trim(text).rlike(NUMBER_PATTERN), text.try_cast(kind))
    return text.try_cast(kind)


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists", escape: bool = False) -> None:
    """Write each row as one text line of its columns joined by ``sep``.

    With ``escape``, line breaks, tabs and backslashes inside values become
    two-letter codes (see :data:`LINE_CODES`), so that every value survives a
    round trip through :func:`read_escaped_lines`.
    """
    values = [F.col(c).cast("string") for c in df.columns]
    if escape:
        for char, code in LINE_CODES.items():
            values = [F.replace(value, F.lit(char), F.lit(code)) for value in values]
    df.select(F.concat_ws(sep, *values).alias("value")).write.mode(mode).text(path, lineSep="\n")


#: Codes for the characters that would end a line or a field.  A backslash is coded too, first when writing and
#: last when reading, so that codes found in the data itself are kept apart.
LINE_CODES = {"\\": r"\s", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def read_escaped_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows written by :func:`write_lines` with tabs and ``escape``; columns must not be NULL."""
    columns = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    parts = F.split("value", "\t", -1)
    values = []
    for k, column in enumerate(columns):
        value = parts[k]
        for char, code in reversed(LINE_CODES.items()):
            value = F.replace(value, F.lit(code), F.lit(char))
        values.append(value.cast(column.dataType).alias(column.name))
    return spark.read.text(path, lineSep="\n").select(*values)


def write_routed(df: DataFrame, route_col: str, path: str, sep: str = "\t") -> None:
    """Write rows as text lines into one sub-folder per value of ``route_col``.

    ``<path>/<route_col>=<value>/part-*`` holds the rows of that route, so a
    reader can prune to one output.
    """
    rest = [c for c in df.columns if c != route_col]
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in rest])
    df.select(F.col(route_col), line.alias("value")).write.partitionBy(route_col).text(path)


# Options for a CSV round trip that keeps every value exactly: blanks are not
# trimmed, and quotes, commas and newlines survive inside quoted fields.  The
# writer puts NULL as an unquoted empty field and empty text as a quoted
# "" field; the reader tells them apart by reading unquoted empty fields as a
# NUL-character marker that it then turns into NULL.  (Text consisting of
# exactly one NUL character is the one value that does not round-trip.)
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
EXACT_CSV_WRITE_OPTIONS = {**_CSV_COMMON, "nullValue": ""}
EXACT_CSV_READ_OPTIONS = {**_CSV_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a table as CSV files with a header row, losslessly (see the options above)."""
    df.write.mode(mode).options(**EXACT_CSV_WRITE_OPTIONS).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its schema."""
    return spark.read.schema(schema).options(**EXACT_CSV_READ_OPTIONS).csv(path)


def append_files(spark: SparkSession, source_path: str, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Append the records stored at ``source_path`` into ``target_path``.

    Existing target files are kept; new part files are added beside them.
    Returns the target folder read back.
    """
    spark.read.format(fmt).load(source_path).write.mode("append").format(fmt).save(target_path)
    return spark.read.format(fmt).load(target_path)
