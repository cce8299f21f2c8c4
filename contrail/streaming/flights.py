"""Structured Streaming versions of the ingest and its running reports.

Raw landing rows are read as a stream of Parquet (or CSV) files. Every query
keeps its progress in a checkpoint folder, so a stopped query resumes where
it left off, and every sink is idempotent per micro-batch (a batch that is
replayed after a failure rewrites the same output), so no row is lost or
written twice.

- ``start_silver_ingest``: clean each batch like the batch ingest and append
  flights that are not stored yet, valid ones to the silver table and failing
  ones to a quarantine table. What is known is looked up in those tables, so
  no state grows with the number of flights. Running counts of the accepted
  flights, per origin and per route, are stored with every batch.
- ``start_airport_upsert``: merge the newest location of every airport into
  the stored dimension.
- ``start_daily_late_share``: daily departures and late departures, each day
  emitted once when its lateness allowance has passed.
- ``start_load_audit``: per delivered file, landed, cancelled and late rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.scalars import first_token, parse_date, reads_as, to_int
from contrail.operators.cleaning import drop_duplicates, drop_null_rows, flag_valid, stack_roles
from contrail.plans.schemas import (
    AIRPORTS_TABLE,
    DEST_ROLE,
    NON_NEGATIVE,
    ORIGIN_ROLE,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SILVER_COLUMNS,
)
from contrail.plans import silver as _silver
from contrail.plans.tables import FLIGHT_ROWS, table_file
from contrail.plans.silver import completed_flights, not_stored_yet, type_flights
from contrail import __version__
from contrail.session import run_token, source_tag, warehouse_dir
from contrail.sources.files import current_versions, full_refresh, stored_table

# Days after the midnight starting a flight date during which its rows still count.
DAILY_ALLOWANCE_DAYS = 4
# Days after the midnight starting a flight date after which a landed row is late.
LATE_LANDING_DAYS = 2
# Rows that the daily late share has seen.
_COUNTED = "fl_date date, digest binary, is_late boolean, landed timestamp_ntz"


# --------------------------------------------------------------------------
# Sources and locations
# --------------------------------------------------------------------------

def raw_stream(spark: SparkSession, folder: str, pattern: str | None = None, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landing rows arriving as files in ``folder`` (optionally matching ``pattern``).

    Files are picked up in modification order; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    # A file that was copied with an old modification time is read as well, instead of being skipped.
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", "36500d")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        # The same reading rules as the batch CSV reader: text kept untrimmed,
        # doubled quotes inside quoted fields. A stream needs a fixed schema,
        # which binds CSV columns by position; checking each file's header
        # against it makes a file with another column order fail instead of
        # shifting values between columns.
        reader = (reader.option("header", "true").option("enforceSchema", "false")
                  .option("escape", '"').option("mode", "FAILFAST")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    return reader.format(fmt).load(folder)


def stream_root(spark: SparkSession) -> str:
    """Stable root for streaming checkpoints: the cluster's checkpoint folder.

    Streaming checkpoints must outlive one application, so the configured
    ``spark.checkpoint.dir`` itself is used (not the per-application folder
    Spark creates inside it); without it, a folder under the warehouse.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/") + "/streams"


def locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """``(checkpoint, target)`` folders for one streaming job over the files of ``source``.

    A rerun gets the folders of the run before, so it reads only files added since. When a
    file that an earlier run had found is gone or changed, or the job's whole folder was
    removed, the job begins anew in new folders. The library version is part of the path, so a changed
    query never resumes from a checkpoint written by an earlier version of itself.
    """
    root = f"{warehouse_dir(spark)}/contrail_streams/{name}/{source_tag(source)}-v{__version__}"
    found = f"{root}/_files"
    # Only names, lengths and times are read, in tasks.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source) \
        .select("path", "length", "modificationTime")
    try:
        earlier = spark.read.parquet(found)
        token = earlier.agg(F.max_by("token", "noted_at")).first()[0]
        known = earlier.filter(F.col("token") == token).select(*files.columns)
        added = files.join(known, files.columns, "left_anti")
        anew = not known.join(files, files.columns, "left_anti").isEmpty()
    except AnalysisException:
        anew = True
    if anew:
        token, added = run_token(), files
    if not added.isEmpty():
        added.select(F.lit(token).alias("token"), F.current_timestamp().alias("noted_at"), *files.columns) \
            .write.mode("append").parquet(found)
    return f"{stream_root(spark)}/{name}/{token}", f"{root}/{token}"


def _start(df: DataFrame, checkpoint: str, mode: str, sink: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    """Sink that replaces ``path`` with each batch's complete result."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


# --------------------------------------------------------------------------
# Tables written one folder per micro-batch
# --------------------------------------------------------------------------

def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's own folder; a replayed batch replaces its earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table written one folder per micro-batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """A table of running totals as the last micro-batch left it, which may be empty."""
    folders = {file.rsplit("/", 1)[0] for file in spark.read.parquet(path).inputFiles()}
    return spark.read.parquet(max(folders, key=lambda folder: int(folder.rsplit("=", 1)[1])))


def _add_to_totals(new: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Add a batch's counts to the totals that the batch before it stored."""
    if batch_id > 0:
        new = new.unionByName(new.sparkSession.read.schema(new.schema).parquet(f"{path}/batch_id={batch_id - 1}"))
    return new.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in new.columns if c not in keys))


# --------------------------------------------------------------------------
# Cleaned flights
# --------------------------------------------------------------------------

def cleaned_flights(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Non-null typed flights with their validity flag, repeats kept."""
    typed = type_flights(completed_flights(raw, strict), strict)
    return flag_valid(drop_null_rows(typed, SILVER_COLUMNS), NON_NEGATIVE)


def _append_new(flights: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the flights that no earlier batch stored, each once, and return them."""
    new = drop_duplicates(flights, SILVER_COLUMNS)
    if batch_id > 0:
        stored = new.sparkSession.read.parquet(path).filter(F.col("batch_id") < batch_id)
        new = not_stored_yet(new, stored)
    _write_batch(new, path, batch_id)
    return new.sparkSession.read.schema(new.schema).parquet(f"{path}/batch_id={batch_id}")


def start_silver_ingest(raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                        strict: bool = True) -> StreamingQuery:
    """Append distinct valid flights to ``target/silver_flights`` and failing ones to
    ``target/rejected_flights``, and count the valid ones.

    After every batch, ``target/departure_counts`` holds the accepted flights per origin and
    ``target/route_counts`` those per directed route; ``read_latest_batch`` reads them.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted = _append_new(batch.filter("is_valid").drop("is_valid"), f"{target}/silver_flights", batch_id)
        _append_new(batch.filter("not is_valid"), f"{target}/rejected_flights", batch_id)
        batch.unpersist()
        routes = accepted.groupBy("origin_airport_id", "dest_airport_id").agg(F.count("*").alias("flights"))
        _write_batch(_add_to_totals(routes, f"{target}/route_counts", batch_id, ["origin_airport_id", "dest_airport_id"]),
                     f"{target}/route_counts", batch_id)
        totals = batch.sparkSession.read.parquet(f"{target}/route_counts/batch_id={batch_id}")
        _write_batch(totals.groupBy("origin_airport_id").agg(F.sum("flights").alias("departures")),
                     f"{target}/departure_counts", batch_id)
    return _start(cleaned_flights(raw, strict), checkpoint, "append", sink, trigger)


# --------------------------------------------------------------------------
# Airport dimension upsert
# --------------------------------------------------------------------------

def start_airport_upsert(raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Merge airports into the dimension published under ``target``, one row per code.

    The row with the greatest ``loaded_at`` wins, then the greatest
    ``(city, state)`` (a null being least). ``loaded_at`` is stored beside
    them, so the result does not depend on how rows fall into batches, and a
    replayed batch changes nothing. Airports stored before the stream began
    stay; without a ``loaded_at`` of their own, any streamed row replaces them.
    """
    stacked = stack_roles(completed_flights(raw), [ORIGIN_ROLE, DEST_ROLE], keep=["loaded_at"]) \
        .withColumn("city", first_token("city"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if AIRPORTS_TABLE in current_versions(spark, target):
            batch = batch.unionByName(stored_table(spark, target, AIRPORTS_TABLE), allowMissingColumns=True)
        merged = batch.groupBy("id").agg(F.max(F.struct("loaded_at", "city", "state")).alias("newest")) \
            .select("id", "newest.city", "newest.state", "newest.loaded_at")
        full_refresh(spark, target, [lambda _: {AIRPORTS_TABLE: merged}])
    return _start(stacked, checkpoint, "append", sink, trigger)


# --------------------------------------------------------------------------
# Daily late share with a lateness allowance
# --------------------------------------------------------------------------

def start_daily_late_share(raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                           allowed_disorder: str = "1 hour") -> StreamingQuery:
    """Per flight date: counted departures and late departures, each day emitted once.

    A row counts when its flight completed, its delay is known and it landed
    before midnight at the start of the flight date plus the allowance;
    later rows never count. Rows equal in every column count once. A day is
    emitted to ``target/daily_late_share`` once a row landed
    ``allowed_disorder`` after the day's deadline; until then its counts are
    kept in ``target/open_days``. Rows may arrive out of landing order by
    ``allowed_disorder``, also between runs. ``read_daily_late_share`` reads the result.

    Counted rows are known again by their SHA-256 digests, stored in ``target/counted_rows``, so no
    executor holds earlier rows in memory.
    """
    deadline = F.to_timestamp_ntz(F.col("fl_date").cast("string")) + F.expr(f"INTERVAL {DAILY_ALLOWANCE_DAYS} DAYS")
    counts = (reads_as("cancelled", 0) & reads_as("diverted", 0) & F.col("dep_delay").isNotNull()
              & (F.col("loaded_at") < deadline))
    # JSON tells a null from an empty text; as text, the time keeps all its digits.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS, "source_file", F.col("loaded_at").cast("string").alias("loaded_at"))), 256))
    rows = raw.withColumn("digest", digest).withColumn("fl_date", parse_date("fl_date")).select(
        "fl_date", F.when(counts, F.col("digest")).alias("digest"), (counts & (to_int("dep_delay") > 0)).alias("is_late"), "loaded_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, counted, clocks = batch.sparkSession, f"{target}/counted_rows", f"{target}/last_landed"
        open_at = lambda last: F.lit(True) if last is None else \
            deadline > F.lit(str(last)).cast("timestamp_ntz") - F.expr(f"INTERVAL {allowed_disorder}")
        # Rows that do not count have no digest, so few of them are left.
        _write_batch(batch.groupBy("fl_date", "digest", "is_late").agg(F.max("loaded_at").alias("landed")), counted, batch_id)
        stored = spark.read.schema(_COUNTED).parquet(f"{counted}/batch_id={batch_id}")
        new, last = stored.filter("digest is not null"), stored.agg(F.max("landed").alias("last"))
        if batch_id > 0:
            before = spark.read.schema(last.schema).parquet(f"{clocks}/batch_id={batch_id - 1}")
            earlier = spark.read.schema(f"{_COUNTED}, batch_id int").parquet(counted).filter(F.col("batch_id") < batch_id)
            new = new.filter(open_at(before.first()[0])).join(earlier, ["fl_date", "digest"], "left_anti")
            last = last.union(before).agg(F.max("last").alias("last"))
        _write_batch(last, clocks, batch_id)
        last = spark.read.schema(last.schema).parquet(f"{clocks}/batch_id={batch_id}").first()[0]

        # At most one row per flight date from here on.
        days = new.groupBy("fl_date").agg(F.count("*").alias("flights"), F.count_if("is_late").alias("late_flights"))
        totals = _add_to_totals(days, f"{target}/open_days", batch_id, ["fl_date"]).persist()
        _write_batch(totals.filter(~open_at(last)), f"{target}/daily_late_share", batch_id)
        _write_batch(totals.filter(open_at(last)), f"{target}/open_days", batch_id)
        totals.unpersist()
    return _start(rows, checkpoint, "append", sink, trigger)


def read_daily_late_share(spark: SparkSession, target: str, at_end: bool = False) -> DataFrame:
    """Days emitted so far; ``at_end`` closes the days still open, when no more rows will land."""
    closed = read_batches(spark, f"{target}/daily_late_share")
    return closed.unionByName(read_latest_batch(spark, f"{target}/open_days")) if at_end else closed


# --------------------------------------------------------------------------
# Load audit
# --------------------------------------------------------------------------

def start_load_audit(raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per delivered file: rows, cancelled rows, late-landing rows, date range, first landing."""
    day = parse_date("fl_date")
    late_after = F.to_timestamp_ntz(day.cast("string")) + F.expr(f"INTERVAL {LATE_LANDING_DAYS} DAYS")
    audit = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(reads_as("cancelled", 1, strict=False)).cast("bigint").alias("cancelled"),
        F.count_if(F.col("loaded_at") >= late_after).cast("bigint").alias("late_rows"),
        F.min(day).alias("min_fl_date"),
        F.max(day).alias("max_fl_date"),
        F.min("loaded_at").alias("first_loaded_at"))
    return _start(audit, checkpoint, "complete", _overwrite(f"{target}/load_audit"), trigger)


# --------------------------------------------------------------------------
# Entry points over a directory of tables: run to the end of the input
# --------------------------------------------------------------------------

def _run(spark: SparkSession, root: str, name: str, starter) -> str:
    path = table_file(root, FLIGHT_ROWS)
    checkpoint, target = locations(spark, name, path)
    # A pattern makes Spark stream a single file as well as a folder of part files.
    query = starter(raw_stream(spark, f"{path[:-1]}[{path[-1]}]"), target, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return target


def _ingested(spark: SparkSession, root: str) -> str:
    """Bring the stored flights and their counts up to date; three reports share them."""
    return _run(spark, root, "stream_ingest_silver", start_silver_ingest)


def run_stream_ingest_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{_ingested(spark, root)}/silver_flights").select(*SILVER_COLUMNS)


def run_stream_departure_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_batch(spark, f"{_ingested(spark, root)}/departure_counts")


def run_stream_route_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_latest_batch(spark, f"{_ingested(spark, root)}/route_counts")


def run_stream_airport_upsert(spark: SparkSession, root: str) -> DataFrame:
    target = _run(spark, root, "stream_airport_upsert", start_airport_upsert)
    return stored_table(spark, target, AIRPORTS_TABLE).select("id", "city", "state")


def run_stream_daily_late_share(spark: SparkSession, root: str) -> DataFrame:
    target = _run(spark, root, "stream_daily_late_share", start_daily_late_share)
    return read_daily_late_share(spark, target, at_end=True)


def run_stream_load_audit(spark: SparkSession, root: str) -> DataFrame:
    target = _run(spark, root, "stream_load_audit", start_load_audit)
    return spark.read.parquet(f"{target}/load_audit")


# --------------------------------------------------------------------------
# Final results in SQL, after the whole input has been read
# --------------------------------------------------------------------------

_VALID_DISTINCT_SQL = f"SELECT * EXCLUDE (id) FROM ({_silver.SILVER_FLIGHTS_SQL})"

STREAM_INGEST_SILVER_SQL = _VALID_DISTINCT_SQL

STREAM_DEPARTURE_COUNTS_SQL = f"""
SELECT origin_airport_id, CAST(count(*) AS BIGINT) AS departures FROM ({_VALID_DISTINCT_SQL}) GROUP BY 1
"""

STREAM_ROUTE_COUNTS_SQL = f"""
SELECT origin_airport_id, dest_airport_id, CAST(count(*) AS BIGINT) AS flights FROM ({_VALID_DISTINCT_SQL}) GROUP BY 1, 2
"""

STREAM_AIRPORT_UPSERT_SQL = f"""
WITH r AS (
  SELECT origin AS id, split_part(origin_city_name, ',', 1) AS city, origin_state_nm AS state, loaded_at
  FROM flight_rows WHERE {_silver._COMPLETED_SQL}
  UNION ALL
  SELECT dest, split_part(dest_city_name, ',', 1), dest_state_nm, loaded_at
  FROM flight_rows WHERE {_silver._COMPLETED_SQL})
SELECT id, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, city DESC NULLS LAST,
                                                        state DESC NULLS LAST) AS rk FROM r)
WHERE rk = 1
"""

STREAM_DAILY_LATE_SHARE_SQL = f"""
SELECT CAST(strptime(fl_date, '%Y-%m-%d') AS DATE) AS fl_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE trunc(CAST(dep_delay AS DOUBLE)) > 0) AS BIGINT) AS late_flights
FROM (SELECT DISTINCT * FROM flight_rows
      WHERE {_silver._COMPLETED_SQL} AND dep_delay IS NOT NULL
        AND loaded_at < CAST(strptime(fl_date, '%Y-%m-%d') AS TIMESTAMP) + INTERVAL {DAILY_ALLOWANCE_DAYS} DAY)
GROUP BY 1
"""

STREAM_LOAD_AUDIT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE TRY_CAST(cancelled AS DOUBLE) = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(strptime(fl_date, '%Y-%m-%d') AS TIMESTAMP)
                                               + INTERVAL {LATE_LANDING_DAYS} DAY) AS BIGINT) AS late_rows,
       min(CAST(strptime(fl_date, '%Y-%m-%d') AS DATE)) AS min_fl_date,
       max(CAST(strptime(fl_date, '%Y-%m-%d') AS DATE)) AS max_fl_date,
       min(loaded_at) AS first_loaded_at
FROM flight_rows GROUP BY 1
"""
