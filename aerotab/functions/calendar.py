"""Calendar features of a flight, as native column expressions.

These replace a per-row Python function with ``when`` chains, so they run
inside generated code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hhmm_hour(c: Column) -> Column:
    """Hour of a local ``hhmm`` integer time (integer division by 100)."""
    return F.floor(c / F.lit(100)).cast(T.IntegerType())


def part_of_day(dep_time: Column) -> Column:
    """5-11 Morning, 12-17 Afternoon, 18-22 Evening, other hours Night; null stays null."""
    hour = hhmm_hour(dep_time)
    return (
        F.when(dep_time.isNull(), F.lit(None).cast(T.StringType()))
        .when(hour.between(5, 11), F.lit("Morning"))
        .when(hour.between(12, 17), F.lit("Afternoon"))
        .when(hour.between(18, 22), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def is_weekend(day_of_week: Column) -> Column:
    """1 for Saturday and Sunday (ISO days 6 and 7), otherwise 0, null included."""
    return F.when(day_of_week.isin(6, 7), F.lit(1)).otherwise(F.lit(0))


def season(month: Column) -> Column:
    """Meteorological season of a month; anything else, null included, is Autumn."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def flight_date_key(month: Column, day: Column) -> Column:
    """Unpadded ``month-day`` key without a year, such as ``10-5``; null parts are skipped."""
    return F.concat_ws("-", month.cast(T.StringType()), day.cast(T.StringType()))


def flight_date(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of a flight; null when the parts do not form a date."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast(T.DateType())


def scheduled_departure(year: Column, month: Column, day: Column, hhmm: Column) -> Column:
    """Local scheduled departure as a timestamp; null for an invalid hhmm time."""
    hour = hhmm_hour(hhmm)
    minute = F.pmod(hhmm, F.lit(100))
    valid = hour.between(0, 23) & minute.between(0, 59)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def calendar_columns(dep_time: Column, day_of_week: Column, month: Column, day: Column) -> dict[str, Column]:
    """The four calendar features, keyed by their column names."""
    return {
        "PartOfDay": part_of_day(dep_time),
        "IsWeekend": is_weekend(day_of_week),
        "Season": season(month),
        "FlightDate": flight_date_key(month, day),
    }
