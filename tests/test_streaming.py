"""Streaming jobs: several landing files, one per micro-batch, with a stop and restart."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.sources.files import full_refresh, stored_table
from contrail.streaming import flights as st
from oracle import assert_same

PARTS = 4


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The odd raw rows split into landing files in loaded_at order (first half, all)."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{data_dir}/odd/flight_rows.parquet")
    ranked = rows.withColumn("__part", F.ntile(PARTS).over(Window.orderBy("loaded_at")))
    folder = f"{work}/landing"
    os.makedirs(folder)
    for i in range(1, PARTS + 1):
        out = f"{work}/part{i}"
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(out)
        (produced,) = glob.glob(f"{out}/*.parquet")
        os.rename(produced, f"{work}/file{i}.parquet")
    return work, folder


def _feed(work, folder, upto):
    for i in range(1, upto + 1):
        src = f"{work}/file{i}.parquet"
        if os.path.exists(src):
            os.rename(src, f"{folder}/flights_{i}.parquet")


STREAMS = {
    "stream_ingest_silver": (st.start_silver_ingest, st.STREAM_INGEST_SILVER_SQL,
                             lambda sp, t: st.read_batches(sp, f"{t}/silver_flights")),
    "stream_departure_counts": (st.start_silver_ingest, st.STREAM_DEPARTURE_COUNTS_SQL,
                                lambda sp, t: st.read_latest_batch(sp, f"{t}/departure_counts")),
    "stream_route_counts": (st.start_silver_ingest, st.STREAM_ROUTE_COUNTS_SQL,
                            lambda sp, t: st.read_latest_batch(sp, f"{t}/route_counts")),
    "stream_airport_upsert": (st.start_airport_upsert, st.STREAM_AIRPORT_UPSERT_SQL,
                              lambda sp, t: stored_table(sp, t, "airports_table").drop("loaded_at")),
    "stream_daily_late_share": (st.start_daily_late_share, st.STREAM_DAILY_LATE_SHARE_SQL,
                                lambda sp, t: st.read_daily_late_share(sp, t, at_end=True)),
    "stream_load_audit": (st.start_load_audit, st.STREAM_LOAD_AUDIT_SQL,
                          lambda sp, t: sp.read.parquet(f"{t}/load_audit")),
}


def test_streams_survive_restart(spark, landing):
    work, folder = landing
    runs = {name: tempfile.mkdtemp(prefix="run-", dir="/tmp") for name in STREAMS}

    def run_all():
        for name, (start, _, _) in STREAMS.items():
            raw = st.raw_stream(spark, folder, max_files_per_trigger=1)
            q = start(raw, f"{runs[name]}/t", f"{runs[name]}/c", {"availableNow": True})
            q.awaitTermination()
            assert q.exception() is None

    _feed(work, folder, PARTS // 2)
    run_all()
    _feed(work, folder, PARTS)
    run_all()
    sources = {"flight_rows": f"{folder}/*.parquet"}
    for name, (_, sql, read) in STREAMS.items():
        out = read(spark, f"{runs[name]}/t")
        columns = [c for c in out.columns if c != "batch_id"]
        assert_same(out.select(*columns), sql, folder, sources=sources)


def test_silver_stream_has_no_duplicates(spark, landing):
    work, folder = landing
    _feed(work, folder, PARTS)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        q = st.start_silver_ingest(st.raw_stream(spark, folder, max_files_per_trigger=2), f"{run}/t", f"{run}/c")
        q.awaitTermination()
    out = st.read_batches(spark, f"{run}/t/silver_flights")
    assert out.count() == out.distinct().count() > 0


def test_silver_stream_from_csv_files(spark, data_dir):
    from contrail.sources.files import csv_write

    root = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    csv_write(spark.read.parquet(f"{root}/flight_rows.parquet"), folder, num_files=3)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = st.raw_stream(spark, folder, pattern="*.csv", fmt="csv", max_files_per_trigger=1)
    q = st.start_silver_ingest(raw, f"{run}/t", f"{run}/c")
    q.awaitTermination()
    assert q.exception() is None
    out = st.read_batches(spark, f"{run}/t/silver_flights")
    assert_same(out, st.STREAM_INGEST_SILVER_SQL, root)


def test_runner_resumes_its_own_checkpoint(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, st.run_stream_departure_counts(spark, root).collect()))
    second = sorted(map(tuple, st.run_stream_departure_counts(spark, root).collect()))
    assert first == second and first


def test_streams_read_folders_of_parts_and_replaced_tables(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/flight_rows.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (rows.limit(100), rows):
        part.repartition(3).write.mode("overwrite").parquet(f"{root}/flight_rows.parquet")
        counted = st.run_stream_load_audit(spark, root).agg(F.sum("rows")).first()[0]
        assert counted == part.count()


def test_an_unreadable_flag_counts_as_not_cancelled(spark, data_dir):
    from contrail.plans import silver

    rows = spark.read.parquet(f"{data_dir}/sf0.001/flight_rows.parquet").limit(50)
    unreadable = rows.withColumn("cancelled", F.lit(""))  # made up for this test
    assert silver.status_rates(unreadable).agg(F.sum("cancelled")).first()[0] == 0


def test_daily_share_takes_files_out_of_landing_order(spark, landing):
    work, folder = landing
    _feed(work, folder, PARTS)
    rows = spark.read.parquet(folder)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number in (2, 0, 3, 1):  # files appear in this order, one micro-batch each
        part = rows.filter(F.pmod(F.month("loaded_at"), F.lit(4)) == number)
        part.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        raw = st.raw_stream(spark, f"{run}/landing")
        st.start_daily_late_share(raw, f"{run}/t", f"{run}/c", allowed_disorder="500 days").awaitTermination()
    found = st.read_daily_late_share(spark, f"{run}/t", at_end=True)
    assert_same(found, st.STREAM_DAILY_LATE_SHARE_SQL, folder, sources={"flight_rows": f"{folder}/*.parquet"})


def test_days_are_emitted_once_when_their_allowance_has_passed(spark, landing):
    work, folder = landing
    _feed(work, folder, PARTS)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = st.raw_stream(spark, folder, max_files_per_trigger=1)
    st.start_daily_late_share(raw, f"{run}/t", f"{run}/c").awaitTermination()
    emitted = spark.read.parquet(f"{run}/t/daily_late_share")
    assert emitted.count() == emitted.select("fl_date").distinct().count() > 300
    assert emitted.select("batch_id").distinct().count() == PARTS


def test_upsert_keeps_airports_that_the_stream_does_not_mention(spark, data_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/flight_rows.parquet")
    known = rows.filter("cancelled = '0' and diverted = '0'").first()["origin"]
    # Airports made up for this test: one the stream lacks, one that it replaces.
    before = spark.createDataFrame([("???", "Old Town", "Nowhere"), (known, "Old Name", "Nowhere")],
                                   "id string, city string, state string")
    full_refresh(spark, f"{run}/t", [lambda _: {"airports_table": before}])
    raw = st.raw_stream(spark, f"{data_dir}/sf0.001", pattern="flight_rows.parquet")
    st.start_airport_upsert(raw, f"{run}/t", f"{run}/c").awaitTermination()
    found = {r.id: r.city for r in stored_table(spark, f"{run}/t", "airports_table").collect()}
    assert found["???"] == "Old Town" and found[known] != "Old Name"


def test_a_lenient_ingest_skips_unreadable_flags(spark, data_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/flight_rows.parquet").limit(50)
    flag = F.when(F.col("dep_delay").cast("double") > 0, F.lit("?")).otherwise(F.col("cancelled"))  # made up for this test
    rows.withColumn("cancelled", flag).write.parquet(f"{run}/landing")
    raw = st.raw_stream(spark, f"{run}/landing")
    st.start_silver_ingest(raw, f"{run}/t", f"{run}/c", strict=False).awaitTermination()
    found = st.read_batches(spark, f"{run}/t/silver_flights")
    assert 0 < found.count() < 50 and found.filter("dep_delay > 0").isEmpty()


def test_a_grown_folder_is_continued_and_a_changed_one_is_read_anew(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/flight_rows.parquet")
    middle = rows.agg(F.percentile_approx(F.unix_date(F.col("loaded_at").cast("date")), 0.5)).first()[0]
    early = F.unix_date(F.col("loaded_at").cast("date")) <= middle
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/flight_rows.parquet"
    runners = {st.run_stream_ingest_silver: st.STREAM_INGEST_SILVER_SQL,
               st.run_stream_departure_counts: st.STREAM_DEPARTURE_COUNTS_SQL,
               st.run_stream_route_counts: st.STREAM_ROUTE_COUNTS_SQL,
               st.run_stream_airport_upsert: st.STREAM_AIRPORT_UPSERT_SQL,
               st.run_stream_daily_late_share: st.STREAM_DAILY_LATE_SHARE_SQL,
               st.run_stream_load_audit: st.STREAM_LOAD_AUDIT_SQL}

    def places():
        return {st.locations(spark, run.__name__.removeprefix("run_"), landing) for run in runners}

    def check():
        for run, sql in runners.items():
            assert_same(run(spark, root), sql, root, sources={"flight_rows": f"{landing}/*.parquet"})

    rows.filter(early).repartition(2).write.parquet(landing)
    check()
    before = places()
    rows.filter(~early).repartition(2).write.mode("append").parquet(landing)
    check()
    assert places() == before
    _, target = st.locations(spark, "stream_ingest_silver", landing)
    batches = {r.batch_id: r.n for r in spark.read.parquet(f"{target}/silver_flights").groupBy("batch_id").agg(
        F.count("*").alias("n")).collect()}
    assert len(batches) == 2 and min(batches.values()) > 0
    rows.filter(early).repartition(3).write.mode("overwrite").parquet(landing)
    check()
    assert not places() & before


def test_daily_share_keeps_no_rows_in_memory_between_batches(spark, landing):
    work, folder = landing
    _feed(work, folder, PARTS)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(folder)
    for _ in range(2):  # the second delivery repeats the first
        rows.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        query = st.start_daily_late_share(st.raw_stream(spark, f"{run}/landing"), f"{run}/t", f"{run}/c", allowed_disorder="500 days")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    found = st.read_daily_late_share(spark, f"{run}/t", at_end=True)
    assert_same(found, st.STREAM_DAILY_LATE_SHARE_SQL, folder, sources={"flight_rows": f"{folder}/*.parquet"})
