"""Load the input tables of the flight model from a directory of Parquet files.

``root`` holds ``flight_rows.parquet`` (raw landing rows),
``flight_facts.parquet`` (a stored fact table) and ``airport_dim.parquet``
(a stored airport dimension). Readers select columns by name, so Spark
prunes the scan to what each report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_ROWS = "flight_rows"
FLIGHT_FACTS = "flight_facts"
AIRPORT_DIM = "airport_dim"


def table_file(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def flight_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_file(root, FLIGHT_ROWS))


def flight_facts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_file(root, FLIGHT_FACTS))


def airport_dim(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_file(root, AIRPORT_DIM))
