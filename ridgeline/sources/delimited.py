"""Delimited and nested-delimited text readers.

Delimited text here follows warehouse conventions: fields are cut at a
separator with no quote handling, and a cell that does not fit its declared
type becomes NULL (the job never fails on a bad cell).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)


def read_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             multi_line: bool = False) -> DataFrame:
    """CSV with a header; every column is read as a string.

    An unquoted empty field is NULL and a quoted one the empty string.  Quotes
    inside a quoted value are doubled.  ``multi_line`` lets values hold line
    breaks; each file is then read by one task.
    """
    return spark.read.options(header=header, sep=sep, escape='"', nullValue="\u0000", multiLine=multi_line).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = "?", sep: str = ",") -> DataFrame:
    """CSV with a header and inferred types (costs an extra pass over the data)."""
    return (spark.read.option("header", True).option("inferSchema", True).option("nullValue", null_value)
            .option("sep", sep).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Typed read of separator-delimited text with no quote handling.

    Lines are split with ``split`` (every field kept) and each field converted
    with ``try_cast``; missing trailing fields and unreadable cells are NULL.
    """
    st = _schema(schema)
    raw = spark.read.text(path)
    if header:
        first = raw.first()
        if first is not None:
            raw = raw.where(F.col("value") != first[0])
    return lines_to_columns(raw, "value", st, sep)


def lines_to_columns(df: DataFrame, text: str, schema: T.StructType | str, sep: str = ",",
                     empty_as_null: bool = True) -> DataFrame:
    st = _schema(schema)
    parts = F.split(F.col(text), re.escape(sep), -1)
    cols = []
    for i, f in enumerate(st.fields):
        cell = F.get(parts, i)
        if empty_as_null:
            cell = F.when(cell != "", cell)
        cols.append((cell if isinstance(f.dataType, T.StringType) else cell.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def lines_to_table(df: DataFrame, schema: T.StructType | str, sep: str = ",", header_line: str | None = None,
                   text: str = "value") -> DataFrame:
    """Drop every line equal to the header, split the rest and apply a schema.

    The header text is given (or derived from the schema's field names joined
    by ``sep``); no line is collected to find it.
    """
    st = _schema(schema)
    header_line = header_line if header_line is not None else sep.join(f.name for f in st.fields)
    return lines_to_columns(df.where(F.col(text) != header_line), text, st, sep)


def quote_aware_field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields in a CSV line, separators inside double quotes not counted."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, re.escape(sep), -1))


def parse_csv_lines(df: DataFrame, header_line: str | None, positions: list[int], names: list[str],
                    min_fields: int, text: str = "value", sep: str = ",") -> DataFrame:
    """Quote-aware parse of a column of CSV lines, keeping chosen field positions.

    The header line and lines with fewer than ``min_fields`` fields are
    dropped.  Fields are returned as strings, spaces kept; an empty unquoted
    field is NULL.
    """
    width = max(positions) + 1
    ddl = ", ".join(f"f{i} string" for i in range(width))
    kept = df if header_line is None else df.where(F.col(text) != header_line)
    kept = kept.where(quote_aware_field_count(F.col(text), sep) >= min_fields)
    # An unquoted empty field is NULL and a quoted one ("") the empty string;
    # the NUL null marker keeps the reader from folding the two together.
    options = {"sep": sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "\u0000"}
    parsed = kept.select(F.from_csv(F.col(text), ddl, options).alias("r"))
    return parsed.select(*[F.col(f"r.f{p}").alias(n) for p, n in zip(positions, names)])


# Escaped characters are swapped for private-use code points while a line is
# split, so a separator written as "\\," or "\\$" (or an escaped escape) never cuts.
_PLACEHOLDER_BASE = 0xE000


def _placeholders(escape: str, specials: str) -> list[tuple[str, str]]:
    chars = escape + "".join(c for c in specials if c != escape)
    return [(c, chr(_PLACEHOLDER_BASE + i)) for i, c in enumerate(chars)]


def protect_escapes(text: Column, escape: str = "\\", specials: str = ",$") -> Column:
    """Replace each escaped character (escape + char) by its placeholder."""
    out = text
    for ch, mark in _placeholders(escape, specials):
        out = F.replace(out, F.lit(escape + ch), F.lit(mark))
    return out


def restore_escapes(text: Column, escape: str = "\\", specials: str = ",$") -> Column:
    """Turn placeholders back into the characters they stand for."""
    out = text
    for ch, mark in _placeholders(escape, specials):
        out = F.replace(out, F.lit(mark), F.lit(ch))
    return out


NULL_MARKER = "\\N"


def read_nested_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                          item_sep: str = "$", escape: str = "\\", null_marker: str = NULL_MARKER) -> DataFrame:
    """Read delimited text whose struct fields and array items are split by ``item_sep``.

    Top-level fields are cut at unescaped ``sep``; a struct column's members and
    an array column's items are cut at unescaped ``item_sep``.  A cell equal to
    ``null_marker`` (``\\N``, as warehouses write NULL) is NULL; an empty array
    cell is an empty array and an empty text cell the empty string.  Each cell
    is converted to its declared type with ``try_cast``.  The expression tree is
    generated from the schema, so any mix of scalars, structs and arrays of
    scalars works.
    """
    st = _schema(schema)
    raw = spark.read.text(path)
    specials = sep + item_sep
    fields = F.split(protect_escapes(F.col("value"), escape, specials), re.escape(sep), -1)

    def convert(cell: Column, dtype: T.DataType) -> Column:
        value = F.when(cell != null_marker, restore_escapes(cell, escape, specials))
        if isinstance(dtype, T.StringType):
            return value
        if isinstance(dtype, T.BooleanType):
            low = F.lower(F.trim(value))
            return F.when(low.isin("true", "yes", "1"), True).when(low.isin("false", "no", "0"), False)
        return F.trim(value).try_cast(dtype)

    cols = []
    for i, f in enumerate(st.fields):
        cell = F.get(fields, i)
        present = cell.isNotNull() & (cell != null_marker)
        if isinstance(f.dataType, T.StructType):
            items = F.split(cell, re.escape(item_sep), -1)
            members = [convert(F.get(items, j), sf.dataType).alias(sf.name) for j, sf in enumerate(f.dataType.fields)]
            col = F.when(present, F.struct(*members))
        elif isinstance(f.dataType, T.ArrayType):
            items = F.when(cell == "", F.array().cast(T.ArrayType(T.StringType()))).otherwise(
                F.split(cell, re.escape(item_sep), -1))
            col = F.when(present, F.transform(items, _converter(convert, f.dataType.elementType)))
        else:
            col = convert(cell, f.dataType)
        cols.append(col.alias(f.name))
    return raw.select(*cols)


def write_nested_cell(value: Column, dtype: T.DataType, item_sep: str = "$", specials: str = ",$",
                      null_marker: str = NULL_MARKER) -> Column:
    """Format one column for :func:`read_nested_delimited` (the inverse mapping)."""
    def scalar(v: Column) -> Column:
        return F.coalesce(escape_text(v.cast("string"), specials), F.lit(null_marker))

    if isinstance(dtype, T.StructType):
        inner = F.concat_ws(item_sep, *[scalar(value[f.name]) for f in dtype.fields])
    elif isinstance(dtype, T.ArrayType):
        inner = F.array_join(F.transform(value, lambda x: scalar(x)), item_sep)
    else:
        return scalar(value)
    return F.when(value.isNull(), F.lit(null_marker)).otherwise(inner)


def _converter(convert, dtype: T.DataType):
    return lambda x: convert(x, dtype)


def escape_text(text: Column, specials: str, escape: str = "\\") -> Column:
    """Escape ``escape`` itself and each special character, for writing."""
    out = F.replace(text, F.lit(escape), F.lit(escape + escape))
    for ch in specials:
        if ch != escape:
            out = F.replace(out, F.lit(ch), F.lit(escape + ch))
    return out
