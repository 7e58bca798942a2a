"""Fragments for the DuckDB reference SQL kept beside each job.

Each job that can state its result in SQL keeps that SQL as a module
constant; the test suite runs it in DuckDB over the same Parquet tables
(registered as views under their table names) and compares the results with
the Spark job.  These builders spell the shared number-reading rule once.
"""

from __future__ import annotations

from aerotab import schema as S

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"


def trimmed(c: str) -> str:
    return f"trim({c}, {_WS})"


def as_double(c: str) -> str:
    """Text column read as a double: trimmed decimal number, else null."""
    t = trimmed(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END)"


def as_int(c: str) -> str:
    """Text column read as an int, a fraction cut toward zero."""
    return f"CAST(trunc({as_double(c)}) AS INTEGER)"


def analysis_select(columns=S.HISTORY_COLUMNS) -> str:
    """Select list reading numbers for analysis, as the Spark jobs do."""
    parts = []
    for c in columns:
        if c in S.NUMBER_TEXT_COLUMNS:
            expr = as_int(c) if c in S.ANALYSIS_INT_TEXT_COLUMNS else as_double(c)
            parts.append(f"{expr} AS {c}")
        else:
            parts.append(c)
    return ", ".join(parts)


def typed_select() -> str:
    """Select list of the typed flight table."""
    parts = []
    for c in S.SOURCE_COLUMNS:
        if c in S.TEXT_COLUMNS:
            parts.append(f"CASE WHEN {c} <> 'NA' THEN {c} END AS {c}")
        elif c in S.TYPED_DOUBLE_COLUMNS:
            parts.append(f"{as_double(c)} AS {c}")
        elif c in S.STORED_INT_COLUMNS:
            parts.append(c)
        else:
            parts.append(f"{as_int(c)} AS {c}")
    parts += ["src_file", "loaded_at"]
    return ", ".join(parts)


# Non-cancelled flights with numbers read, as a common table expression.
FLOWN_CTE = f"flown AS (SELECT {analysis_select()} FROM ontime WHERE Cancelled = 0)"

# All flights with numbers read.
READ_CTE = f"flights AS (SELECT {analysis_select()} FROM ontime)"


def long_form(source: str, columns, value_type: str = "DOUBLE") -> str:
    """UNION ALL of ``(column, value)`` rows for each of ``columns``."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS {value_type}) AS value FROM {source}" for c in columns
    )
