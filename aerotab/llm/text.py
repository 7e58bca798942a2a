"""Text helpers shared by the corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return everywhere in this package; a word is a run of
anything else.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotab.session import scratch_path

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Rows handed to a Python function at once; keeps a worker's memory near
# this many average documents, whatever the Arrow batch size.
SLICE_ROWS = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(col: str) -> Column:
    """The text column as a string, null counting as empty."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back.

    Cuts the lineage in a way that survives lost executors, and gives Spark the
    table's real size, so it broadcasts the table in a join only when it is
    below the session's limit.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once, as row (a unique number) and doc (all columns).

    Operators that keep or drop single rows join on the number, so rows need no
    unique ids and columns may have any name; ``select("doc.*")`` gives the rows back.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")
    return written(df.select(F.monotonically_increasing_id().alias("row"), whole), "rows")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null counting as empty.

    ``bytes.split()`` and ``bytes.lower()`` know only ASCII white space and
    ASCII letters, which is what the operators' word rules ask for.
    """
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def return_free_memory() -> None:
    """Gives memory that this process has freed back to the system, where its C library can.

    The GNU C library keeps freed arrays of some megabytes for later use, which in a
    worker that Spark keeps for other tasks may never come.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
