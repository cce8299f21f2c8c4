"""Operators on small rows built here, including odd ones, and plan shape checks."""

from __future__ import annotations

import tempfile

import pytest

from contrail.functions.scalars import concat_label, first_token, normalize_code, parse_date, threshold_flag, to_int
from contrail.operators.cleaning import filter_completed
from contrail.plans import gold, silver, tables
from contrail.sources.files import csv_scan, csv_write


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_truncating_casts(spark):
    df = one_col(spark, ["12.5", "-5.9", "0.9", "12.0", None, "3"])
    assert [r[0] for r in df.select(to_int("s")).collect()] == [12, -5, 0, 12, None, 3]


def test_flight_number_keeps_large_values(spark):
    df = one_col(spark, ["16777217.0", "2470.0", "0101.0"])
    assert [r[0] for r in df.select(normalize_code("s")).collect()] == ["16777217", "2470", "101"]


@pytest.mark.parametrize("bad", ["abc", "NaN", "3e10"])
def test_unparseable_measure_fails(spark, bad):
    with pytest.raises(Exception, match="cannot parse"):
        one_col(spark, ["1.0", bad]).select(to_int("s")).collect()


@pytest.mark.parametrize("bad", ["2024-02-30", "2024-1-5", "yesterday"])
def test_unparseable_date_fails(spark, bad):
    with pytest.raises(Exception, match="cannot parse"):
        one_col(spark, ["2024-01-01", bad]).select(parse_date("s")).collect()


def test_lenient_parsing_gives_null(spark):
    df = one_col(spark, ["abc", "2024-02-30"])
    assert [r[0] for r in df.select(to_int("s", strict=False)).collect()] == [None, None]
    assert [r[0] for r in df.select(parse_date("s", strict=False)).collect()] == [None, None]


def test_status_flags(spark):
    df = spark.createDataFrame([("0", "0"), ("0.0", "0"), (None, "0"), ("1", "0"), ("0", "1")], "cancelled string, diverted string")
    assert filter_completed(df, ["cancelled", "diverted"]).count() == 2


def test_labels_and_flags(spark):
    df = spark.createDataFrame([("Port Alder, QA", "Q"), ("No Comma", None), (None, "S")], "label string, state string")
    rows = df.select(first_token("label").alias("c"), concat_label("label", "state").alias("l")).collect()
    assert [r.c for r in rows] == ["Port Alder", "No Comma", None]
    assert [r.l for r in rows] == ["Port Alder, QA, Q", None, None]
    d = spark.createDataFrame([(5,), (0,), (None,), (-3,)], "d int")
    assert [r[0] for r in d.select(threshold_flag("d")).collect()] == [1, 0, 0, 0]


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up rows with commas, quotes, accents, padding and empty values.
    values = [("Bélanger, QC", 'say "hi"', "  padded "), ("", None, "x,y"), ("plain", "ok", "ünïcode")]
    df = spark.createDataFrame(values, "a string, b string, c string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv_write(df.select("c", "a", "b"), out, num_files=2)
    back = csv_scan(spark, out).select("a", "b", "c")
    def key(row):
        return tuple(x or "" for x in row)

    expected = sorted((tuple(None if v == "" else v for v in r) for r in values), key=key)
    assert sorted(map(tuple, back.collect()), key=key) == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_columns_and_stay_on_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = _plan(gold.run_top_airports(spark, root))
    assert "ReadSchema: struct<origin_airport_id:string,dest_airport_id:string>" in plan
    for df in (silver.run_silver_flights(spark, root), gold.run_least_delay_airline_per_airport(spark, root)):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_keys_are_broadcast(spark, data_dir):
    facts = tables.flight_facts(spark, f"{data_dir}/sf0.001")
    dims = tables.airport_dim(spark, f"{data_dir}/sf0.001")
    plan = _plan(gold.top5_airports_flights(facts, gold.top_airports(facts, dims)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_scans_are_pruned_and_filtered(spark, data_dir):
    from contrail.plans import reports

    plan = _plan(reports.run_late_share_per_origin(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<origin_airport_id:string,dep_delay:int>" in plan
    assert "PushedFilters: [IsNotNull(origin_airport_id)]" in plan


def test_dimension_joins_broadcast_by_measured_size(spark, data_dir):
    from contrail.plans import checks, reports

    root = f"{data_dir}/sf0.001"
    for df in (reports.run_state_traffic(spark, root), checks.run_fact_foreign_key_violations(spark, root),
               reports.run_best_airline_per_airport(spark, root)):
        assert "BroadcastHashJoin" in _plan(df)


def test_fact_paths_never_funnel_into_one_partition(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (gold.run_top_airports(spark, root), gold.run_flights_late_binary(spark, root),
               gold.run_top5_airports_flights(spark, root), silver.run_raw_redeliveries(spark, root)):
        assert "SinglePartition" not in _plan(df)


def test_truncation_matches_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
    def check(values):
        text = [repr(v) for v in values]
        got = [r[0] for r in one_col(spark, text).select(to_int("s")).collect()]
        assert got == [int(v) for v in values]

    check()


def test_lenient_status_flags_drop_unreadable_rows(spark):
    df = spark.createDataFrame([("0", "0"), ("x", "0"), ("0", "0.0")], "cancelled string, diverted string")
    assert filter_completed(df, ["cancelled", "diverted"], strict=False).count() == 2
    with pytest.raises(Exception, match="cannot parse cancelled"):
        filter_completed(df, ["cancelled", "diverted"]).collect()


def test_csv_fields_with_line_breaks(spark):
    # Made-up rows whose quoted fields hold line breaks.
    values = [("first\nsecond", "x"), ("plain", "multi\r\nline")]
    df = spark.createDataFrame(values, "a string, b string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    csv_write(df, out, num_files=1)
    back = csv_scan(spark, out, multi_line=True).select("a", "b")
    assert sorted(map(tuple, back.collect())) == sorted(values)


def test_csv_files_are_limited_without_a_shuffle(spark, tmp_path):
    csv_write(spark.range(0, 100, 1, 2), f"{tmp_path}/csv", rows_per_file=20)
    files = csv_scan(spark, f"{tmp_path}/csv").groupBy("_metadata.file_path").count().collect()
    assert sorted(row["count"] for row in files) == [10, 10, 20, 20, 20, 20]
