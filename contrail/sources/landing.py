"""Land delivered CSV files as text, with damaged lines set aside.

A line is damaged if it does not hold exactly one complete field for every column of its
file's header: too few or too many fields, or a quote that is not closed. Lines are judged one
by one, so a damaged one does not affect its neighbours. A file that lacks a required column
is refused whole and named in the report.

Every line is read as text and parsed in tasks. Lines equal to their file's header, wherever
they stand, and empty lines are no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import pin, unpin
from contrail.sources.files import file_headers, file_path, full_refresh, header_columns

ROWS_TABLE = "landed_rows"
DAMAGED_TABLE = "damaged_lines"
REPORT_TABLE = "landed_files"


def parsed_lines(lines: DataFrame, header: str, columns: Sequence[str]) -> DataFrame:
    """Lines ``(source_file, value)`` of files with one header, as ``columns``, ``source_file`` and ``damaged``.

    ``damaged`` is the whole text of a damaged line and null for a good one. An empty field is null.
    """
    names = [f"_{k}" for k in range(len(header_columns(header)))]
    fields = F.from_csv("value", ", ".join(f"{name} string" for name in [*names, "_damaged"]), {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged", "escape": '"'})
    open_quote = F.length(F.replace("value", F.lit('"'))) % 2 != F.length("value") % 2
    at = {column: name for name, column in zip(names, header_columns(header))}
    return lines.filter((F.col("value") != header) & (F.col("value") != "")).withColumn("fields", fields).select(
        *(F.nullif(F.col(f"fields.{at[c]}"), F.lit("")).alias(c) for c in columns), "source_file",
        F.when(F.col("fields._damaged").isNotNull() | open_quote, F.col("value")).alias("damaged"))


def land_csv_files(spark: SparkSession, uri: str | Sequence[str], target: str, columns: Sequence[str],
                   fail_at_damaged: bool = False, name: Column | None = None) -> DataFrame:
    """Store the good lines of CSV files as ``landed_rows`` and the damaged ones as ``damaged_lines``.

    Replaces both tables and ``landed_files``, the report it returns: ``(source_file, loaded, damaged,
    missing_columns)``, one row per file. With ``fail_at_damaged`` any damaged line raises ``CheckFailed``,
    which shows some of them, and the stored tables stay as they were. ``name`` tells what a file is called,
    by default the last part of its path. Files named alike count as one.
    """
    headers = pin(file_headers(spark, uri, name))
    by_header = {row["header"]: row["paths"] for row in headers.groupBy("header").agg(
        F.collect_list("path").alias("paths")).collect()}
    lacking = {header: ",".join(c for c in columns if c not in header_columns(header)) for header in by_header}
    named = headers.select("path", F.col("name").alias("source_file"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file", "damaged"]])
    parts = [spark.createDataFrame([], schema)]
    for header, paths in by_header.items():
        if not lacking[header]:
            lines = spark.read.text(paths).select("value", file_path().alias("path")).join(named, "path")
            parts.append(parsed_lines(lines, header, columns))
    landed = reduce(DataFrame.unionByName, parts)
    missing = spark.createDataFrame(list(lacking.items()), "header string, missing_columns string")

    def store(_: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {ROWS_TABLE: landed.filter("damaged is null").drop("damaged"),
                DAMAGED_TABLE: landed.filter("damaged is not null").select("source_file", F.col("damaged").alias("line"))}

    def report(done: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        count = lambda table, alias: done[table].groupBy("source_file").agg(F.count("*").alias(alias))
        files = headers.join(missing, "header").groupBy(F.col("name").alias("source_file")).agg(
            F.nullif(F.max("missing_columns"), F.lit("")).alias("missing_columns"))
        return {REPORT_TABLE: files.join(count(ROWS_TABLE, "loaded"), "source_file", "left")
                .join(count(DAMAGED_TABLE, "damaged"), "source_file", "left").na.fill(0, ["loaded", "damaged"])
                .select("source_file", "loaded", "damaged", "missing_columns")}

    checks = (lambda done: {"damaged lines": done[DAMAGED_TABLE]}) if fail_at_damaged else None
    stored = full_refresh(spark, target, [store, report], checks)
    unpin(headers)
    return stored[REPORT_TABLE]
