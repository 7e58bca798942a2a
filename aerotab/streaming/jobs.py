"""Structured Streaming versions of the monitoring, ingest and scoring jobs.

Sources are folders of Parquet files that the stream picks up as they land
(oldest first).  A micro-batch takes the files that wait, up to
``BATCH_BYTES`` of them, so a backlog is read by all task slots at once;
``max_files_per_trigger`` bounds a batch by its files instead.  State lives
in the checkpoint folder given to each job, so a stopped job restarts where
it left off.  Sinks are written by ``foreachBatch`` functions that are
idempotent per batch id: a batch replayed after a failure overwrites what
its first attempt wrote, so nothing is lost or written twice.

Running aggregates use Spark's streaming aggregation (partial aggregation
per micro-batch, then a merge into the state store), emitting the updated
groups of each batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerotab import schema as S
from aerotab.functions import calendar as cal
from aerotab.functions.numbers import read_double
from aerotab.plans.profiling import NULL_COUNTS_SQL, missing_conditions
from aerotab.plans.scoring import departure_features, score_departures
from aerotab.sources import landing
from aerotab.sources.history import read_numbers

DATE_KEYS = ["Year", "Month", "DayofMonth"]

# Files read by one micro-batch, in bytes.  Each batch has fixed costs (its plan, the
# commit of its state and its output), which a batch per file would pay for every file.
BATCH_BYTES = 4 * 1024**3


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight history rows landing in ``folder``."""
    return file_stream(spark, folder, S.HISTORY_SCHEMA, max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- sinks ------------------------------------------------------------------------

def batch_folder_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Append each batch as its own folder ``batch=<id>``; a replayed batch overwrites its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def read_batch_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything a :func:`batch_folder_sink` wrote, without the batch column."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def update_log_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Append each batch's updated rows (running values of the keys it changed).

    A batch writes only what it changed, into its own ``batch=<id>`` folder
    (a replayed batch overwrites it), so the cost of a batch does not grow
    with the size of the result.  :func:`read_update_log` gives the latest
    value of every key.
    """
    return batch_folder_sink(path)


def read_update_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key written through :func:`update_log_sink`.

    ``max_by`` over the batch number is an algebraic aggregate, so the
    compaction combines on the map side.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert_sink(path: str, keys: Sequence[str] | None) -> Callable[[DataFrame, int], None]:
    """Keep one row per key: each batch's rows replace the stored rows with the same keys.

    The stored table is small (one row per key of a running aggregate).
    Batch ``b`` writes version folder ``v=b`` from the newest complete
    version below ``b`` plus its own rows, so a crash mid-write leaves the
    previous version readable and a replayed batch rebuilds the same
    version.  With ``keys=None`` each batch holds the whole table (complete
    output mode) and replaces it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = _latest_version(spark, path, below=batch_id)
        if keys is not None and base is not None:
            old = spark.read.parquet(base)
            merged = old.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(os.path.join(path, f"v={batch_id}"))

    return write


def _latest_version(spark: SparkSession, path: str, below: int | None = None) -> str | None:
    """Newest complete ``v=<batch>`` folder under ``path`` (below ``below`` when given)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        version = int(name[2:])
        if below is not None and version >= below:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        if best is None or version > best[0]:
            best = (version, status.getPath().toString())
    return best[1] if best else None


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table kept by :func:`upsert_sink`."""
    current = _latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no data written under {path}")
    return spark.read.parquet(current)


# --- running aggregates over the history stream ------------------------------------

def daily_volume(stream: DataFrame) -> DataFrame:
    """Running non-cancelled flights per date; late rows update their date's count."""
    return stream.where(F.col("Cancelled") == 0).groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("flights"))


def run_daily_volume(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the history, keep per-date counts in state, upsert changed dates into ``sink``."""
    counts = daily_volume(history_stream(spark, source_folder, max_files_per_trigger))
    run_to_end(_start(counts, checkpoint, update_log_sink(sink), "update", "daily_volume"))
    return read_update_log(spark, sink, DATE_KEYS).select(*DATE_KEYS, F.col("flights").cast(T.LongType()))


def _run_global(spark: SparkSession, agg: DataFrame, structs: list[Column], key: str,
                checkpoint: str, sink: str, name: str) -> DataFrame:
    """Run a keyless running aggregate; each batch writes its rows (one per ``key``) to ``sink``."""
    upsert = upsert_sink(sink, None)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.select(F.inline(F.array(*structs))), batch_id)

    run_to_end(_start(agg, checkpoint, write, "complete", name))
    return read_upserted(spark, sink)


def missing_audit(stream: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Running rows, nulls and missing values per history column."""
    missing = missing_conditions()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(S.HISTORY_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nul{i}"))
        cond = missing.get(c)
        aggs.append(F.count_if(F.col(c).isNull() | cond).alias(f"mis{i}") if cond is not None else F.count_if(F.col(c).isNull()).alias(f"mis{i}"))
    structs = [
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("n_rows"), F.col(f"nul{i}").alias("n_null"),
                 F.col(f"mis{i}").alias("n_missing"))
        for i, c in enumerate(S.HISTORY_COLUMNS)
    ]
    return stream.agg(*aggs), structs


def run_missing_audit(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    agg, structs = missing_audit(history_stream(spark, source_folder, max_files_per_trigger))
    return _run_global(spark, agg, structs, "column", checkpoint, sink, "missing_audit").select(
        "column", "n_rows", "n_null", "n_missing")


def row_audit(stream: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Running counts around the cancellation filter and the missing-value drop."""
    arr, dist = read_double(stream, "ArrDelay"), read_double(stream, "Distance")
    flown = F.col("Cancelled") == 0
    agg = stream.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flown).alias("flown"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.count_if(flown & arr.isNotNull() & dist.isNotNull()).alias("usable"),
    )
    zero = F.lit(0).cast(T.LongType())
    structs = [
        F.struct(F.lit("cancel_filter").alias("step"), F.col("rows").alias("rows_before"),
                 F.col("flown").alias("rows_after"), (F.col("rows") - F.col("flown")).alias("removed"),
                 F.col("cancelled").alias("cancelled_before"), zero.alias("cancelled_after")),
        F.struct(F.lit("missing_drop").alias("step"), F.col("flown").alias("rows_before"),
                 F.col("usable").alias("rows_after"), (F.col("flown") - F.col("usable")).alias("removed"),
                 zero.alias("cancelled_before"), zero.alias("cancelled_after")),
    ]
    return agg, structs


def run_row_audit(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    agg, structs = row_audit(history_stream(spark, source_folder, max_files_per_trigger))
    return _run_global(spark, agg, structs, "step", checkpoint, sink, "row_audit").select(
        "step", "rows_before", "rows_after", "removed", "cancelled_before", "cancelled_after")


def summary_stats(stream: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Running count, mean, sample standard deviation, min and max of the profiled columns."""
    flown = read_numbers(stream.where(F.col("Cancelled") == 0), S.PROFILE_COLUMNS)
    aggs = []
    for i, c in enumerate(S.PROFILE_COLUMNS):
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    structs = [
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"n{i}") > 1, F.col(f"s{i}")).alias("stddev"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(S.PROFILE_COLUMNS)
    ]
    return flown.agg(*aggs), structs


def run_summary_stats(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    agg, structs = summary_stats(history_stream(spark, source_folder, max_files_per_trigger))
    return _run_global(spark, agg, structs, "column", checkpoint, sink, "summary_stats").select(
        "column", "n", "mean", "stddev", "min", "max")


def hourly_departures(stream: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Scheduled departures per origin in one-hour event-time windows.

    Event time is the flight date at the scheduled ``hhmm`` departure; rows
    with an invalid time are left out.  Without ``allowed_lateness`` every
    window's state is kept until the stream ends, so late rows always count;
    with it, a watermark bounds the state and rows later than that are
    dropped.
    """
    event = cal.scheduled_departure(F.col("Year"), F.col("Month"), F.col("DayofMonth"), F.col("CRSDepTime"))
    rows = stream.where(F.col("Cancelled") == 0).select("Origin", event.alias("event_time")).where(
        F.col("event_time").isNotNull())
    if allowed_lateness:
        rows = rows.withWatermark("event_time", allowed_lateness)
    return rows.groupBy("Origin", F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("flights")).select(
        "Origin", F.col("window.start").alias("window_start"), "flights")


def run_hourly_departures(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    counts = hourly_departures(history_stream(spark, source_folder, max_files_per_trigger))
    run_to_end(_start(counts, checkpoint, update_log_sink(sink), "update", "hourly_departures"))
    return read_update_log(spark, sink, ["Origin", "window_start"]).select(
        "Origin", F.col("window_start").cast(T.TimestampNTZType()), F.col("flights").cast(T.LongType()))


# --- landing lines and scoring --------------------------------------------------------

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, S.typed_type(c)) for c in S.SOURCE_COLUMNS]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def run_line_ingest(spark: SparkSession, source_folder: str, checkpoint: str, sink: str,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse landing lines as they arrive; append typed flights and quarantined lines exactly once."""
    lines = file_stream(spark, source_folder, LINE_SCHEMA, max_files_per_trigger)
    accepted_sink = batch_folder_sink(os.path.join(sink, "accepted"))
    quarantine_sink = batch_folder_sink(os.path.join(sink, "quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(batch).persist()
        accepted_sink(landing.accepted_rows(classified), batch_id)
        quarantine_sink(landing.quarantined_lines(classified), batch_id)
        classified.unpersist()

    run_to_end(_start(lines, checkpoint, write, "append", "line_ingest"))
    return (read_batch_folders(spark, os.path.join(sink, "accepted"), ACCEPTED_SCHEMA),
            read_batch_folders(spark, os.path.join(sink, "quarantine"), QUARANTINE_SCHEMA))


def run_delay_scoring(spark: SparkSession, source_folder: str, model_path: str, checkpoint: str, sink: str,
                      departure_schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score take-off requests as they arrive with a saved scoring pipeline, loaded once.

    A request's daily volume counts the requests of its date seen so far:
    each batch adds its per-date counts to the running ones and writes them as
    its own version, one row per date.  Scores are written per batch id, so a
    replayed batch rewrites the same rows.
    """
    model = PipelineModel.load(model_path)
    requests = file_stream(spark, source_folder, departure_schema, max_files_per_trigger)
    counts_path = os.path.join(sink, "date_counts")
    scores_sink = batch_folder_sink(os.path.join(sink, "scores"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        mine = batch.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("n"))
        before = _latest_version(spark, counts_path, below=batch_id)
        if before is not None:
            mine = spark.read.parquet(before).unionByName(mine).groupBy(*DATE_KEYS).agg(F.sum("n").alias("n"))
        version = os.path.join(counts_path, f"v={batch_id}")
        mine.write.mode("overwrite").parquet(version)
        seen = spark.read.parquet(version).withColumnRenamed("n", "DailyFlightVolume")
        feats = departure_features(batch, counts=seen)
        scores_sink(score_departures(model, feats), batch_id)
        batch.unpersist()

    run_to_end(_start(requests, checkpoint, write, "append", "delay_scoring"))
    return read_batch_folders(spark, os.path.join(sink, "scores"),
                              T.StructType([T.StructField("request_id", T.LongType()),
                                            T.StructField("prediction", T.DoubleType())]))


# --- reference SQL: each running result ends equal to its batch counterpart ---------

DAILY_VOLUME_SQL = "SELECT Year, Month, DayofMonth, count(*) AS flights FROM ontime WHERE Cancelled = 0 GROUP BY ALL"

MISSING_AUDIT_SQL = (
    "SELECT n.\"column\", r.n_rows, n.n_null, n.n_missing FROM ("
    + NULL_COUNTS_SQL
    + ") n, (SELECT count(*) AS n_rows FROM ontime) r"
)

HOURLY_DEPARTURES_SQL = """
SELECT Origin, CAST(date_trunc('hour', make_timestamp(Year, Month, DayofMonth, CRSDepTime // 100, CRSDepTime % 100, 0))
                    AS TIMESTAMP) AS window_start, count(*) AS flights
FROM ontime
WHERE Cancelled = 0 AND CRSDepTime // 100 BETWEEN 0 AND 23 AND CRSDepTime % 100 BETWEEN 0 AND 59
GROUP BY ALL
"""
