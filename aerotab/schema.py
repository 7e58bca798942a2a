"""Column model of the airline on-time table.

The flight history keeps the 29 columns of the public on-time files in their
raw form: numbers that can be missing arrive as text, and the text ``NA``
marks a missing value.  Two load columns, ``src_file`` and ``loaded_at``,
record which delivery file a row came in and when it was loaded.

Everything column-specific lives here so that operators stay generic and take
column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 source columns, in file order.
SOURCE_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

LOAD_COLUMNS = ("src_file", "loaded_at")

HISTORY_COLUMNS = SOURCE_COLUMNS + LOAD_COLUMNS

# Columns known only after landing; they leak the outcome and must never be
# model inputs.
FORBIDDEN_COLUMNS = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

TARGET_COLUMN = "ArrDelay"

CATEGORICAL_COLUMNS = ("UniqueCarrier", "Origin", "Dest")

FILTER_COLUMN = "Cancelled"

# The ten numeric model features, in feature-vector order.
NUMERIC_FEATURES = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "FlightNum", "CRSElapsedTime", "DepDelay", "Distance",
)

UNUSED_COLUMNS = (
    "Year", "TailNum", "TaxiOut", "CancellationCode", "src_file", "loaded_at",
)

# Columns the profiling jobs describe: the numeric features and the target.
PROFILE_COLUMNS = NUMERIC_FEATURES + (TARGET_COLUMN,)

# Columns stored as integers in the history.
STORED_INT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "FlightNum", "Cancelled", "Diverted",
)

# Columns stored as text although they hold numbers.
NUMBER_TEXT_COLUMNS = (
    "DepTime", "ArrTime", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Free-text columns: codes and identifiers.
TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")

# Number-text columns that analysis reads as whole numbers (fraction cut
# toward zero); the other number-text columns are read as doubles.
ANALYSIS_INT_TEXT_COLUMNS = ("DepTime", "CRSElapsedTime")

# Columns that are doubles in the typed flight table; every other number is
# an int there.
TYPED_DOUBLE_COLUMNS = (
    "ArrDelay", "DepDelay", "Distance", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
)

# Fields a landed line must carry as whole numbers to be accepted.
REQUIRED_LINE_FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime",
    "FlightNum", "Cancelled", "Diverted",
)

# Columns later jobs read, so constant-column removal never drops them.
PROTECTED_COLUMNS = (
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "UniqueCarrier", "Origin",
    "Dest", "ArrDelay", "DepDelay", "Distance", "Cancelled",
)


def _stored_type(name: str) -> T.DataType:
    if name in STORED_INT_COLUMNS:
        return T.IntegerType()
    if name == "loaded_at":
        return T.TimestampNTZType()
    return T.StringType()


# Schema of the history as stored: fixed, never inferred.
HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, _stored_type(c), True) for c in HISTORY_COLUMNS]
)


def typed_type(name: str) -> T.DataType:
    """Type of a source column in the typed flight table."""
    if name in TEXT_COLUMNS:
        return T.StringType()
    if name in TYPED_DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.IntegerType()


TYPED_SCHEMA = T.StructType(
    [T.StructField(c, typed_type(c), True) for c in SOURCE_COLUMNS]
    + [T.StructField("src_file", T.StringType(), True),
       T.StructField("loaded_at", T.TimestampNTZType(), True)]
)


def read_type(name: str) -> str:
    """Type a history column has once analysis reads numbers from text."""
    if name in STORED_INT_COLUMNS or name in ANALYSIS_INT_TEXT_COLUMNS:
        return "int"
    if name in NUMBER_TEXT_COLUMNS:
        return "double"
    if name == "loaded_at":
        return "timestamp"
    return "string"


def column_role(name: str) -> str:
    """Role the delay model gives a history column."""
    if name in FORBIDDEN_COLUMNS:
        return "forbidden"
    if name == TARGET_COLUMN:
        return "target"
    if name in CATEGORICAL_COLUMNS:
        return "categorical"
    if name == FILTER_COLUMN:
        return "filter"
    if name in NUMERIC_FEATURES:
        return "feature"
    return "unused"


# Header line of a delivery file: the 29 source names joined by commas.
CSV_HEADER = ",".join(SOURCE_COLUMNS)
