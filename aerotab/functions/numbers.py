"""Reading numbers from raw text columns.

Raw deliveries carry numbers as text: padded (`` 15``), with a fraction
(``12.5``), as the missing marker ``NA`` or as junk (``?``, ``N/A``).  The rule
used everywhere: trim ASCII white space; a decimal number (optional sign,
digits, optional fraction) is read, anything else (``NA``, empty text,
``NaN``, ``Infinity``, junk) is null.  Whole-number columns cut a fraction
toward zero.

All helpers build native Spark expressions, so reading stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# The same with ASCII white space around it.
PADDED_NUMBER = r"\A[ \t\n\r\x0b\x0c]*[+-]?[0-9]+(?:\.[0-9]+)?[ \t\n\r\x0b\x0c]*\z"

MISSING_MARKER = "NA"


def ascii_trim(c: Column) -> Column:
    """Trim ASCII white space from both ends of a string column."""
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def number_text(c: Column) -> Column:
    """The trimmed text when it is a decimal number, else null."""
    t = ascii_trim(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t)


def lacks_number(c: Column) -> Column:
    """Whether :func:`text_to_double` finds no number in a string column; never null.

    One pattern match a value.
    """
    return F.when(c.rlike(PADDED_NUMBER), F.lit(False)).otherwise(F.lit(True))


def text_to_double(c: Column) -> Column:
    """A decimal number read from text, else null.

    One pattern match and one cast, which itself skips the white space around the
    number.  This is short on purpose: a table has many such columns, and the JVM does
    not compile a generated method above 8,000 bytes but interprets it for every row.
    """
    # Adding zero turns a negative zero into zero.
    return F.when(c.rlike(PADDED_NUMBER), c.try_cast(T.DoubleType()) + F.lit(0.0))


def text_to_int(c: Column) -> Column:
    """Whole number from text; a fraction is cut toward zero."""
    return text_to_double(c).try_cast(T.IntegerType())


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def read_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` read as a double, whatever its stored type."""
    dtype = df.schema[name].dataType
    if _is_numeric(dtype):
        return F.col(name).cast(T.DoubleType())
    return text_to_double(F.col(name))


def read_int(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` read as an int, a fraction cut toward zero."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return F.col(name).cast(T.IntegerType())
    if _is_numeric(dtype):
        return F.col(name).try_cast(T.IntegerType())
    return text_to_int(F.col(name))


def read_as(df: DataFrame, name: str, kind: str) -> Column:
    """Read column ``name`` as ``'int'`` or ``'double'``."""
    if kind == "int":
        return read_int(df, name)
    if kind == "double":
        return read_double(df, name)
    raise ValueError(f"unknown number kind {kind!r}")


def marker_to_null(c: Column) -> Column:
    """Text column with the exact marker ``NA`` turned into null."""
    return F.when(c != F.lit(MISSING_MARKER), c)
