"""File sources and table sinks: header CSV, and stored Parquet tables in versions.

A run writes its tables to a version folder of its own under the target root and
checks them there. One small file, ``current.json``, names the version of every table;
replacing it publishes all of a run's tables at once. A failed run leaves the tables
named there alone, and a table that was read before stays readable, because published
versions are never changed.

Nothing here deletes the versions of earlier runs. The age of a version folder does not
tell whether it is in use, since a table that grows by parts keeps its oldest ones;
``unused_versions`` lists those that no table uses.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.session import run_token


_VERSIONS = "_versions"
#: Entry of the file of versions that names the tables of a run whose later steps failed.
_UNFINISHED = "_unfinished"


class SourceError(RuntimeError):
    """The source cannot be read, lacks a required column or has no rows."""


class CheckFailed(RuntimeError):
    """A staged table broke a key, reference or rule check; nothing was replaced."""


def file_path() -> Column:
    """Path of the file that a row was read from, as it has to be given to read it again."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, paths: str | Sequence[str], name: Column | None = None) -> DataFrame:
    """The first line of every text file, found in tasks: ``(path, name, header)``; an empty file has none.

    ``name`` tells what a file is called, by default the last part of its path.
    """
    path = file_path()
    lines = spark.read.text(paths).select(
        path.alias("path"), (F.regexp_extract(path, "[^/]+$", 0) if name is None else name).alias("name"), "value",
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    return lines.filter("start = 0").groupBy("path", "name").agg(F.min_by("value", "at").alias("header"))


def header_columns(header: str) -> list[str]:
    return next(csv.reader([header]))


def csv_scan(spark: SparkSession, uri: str | Sequence[str], options: Mapping[str, str] | None = None,
             multi_line: bool = False, required: Sequence[str] | None = None) -> DataFrame:
    """Read header CSV files with every column as nullable text, bound by header name.

    Files may differ in the order of their columns and in further columns, which are null for
    the rows of files without them. A file that lacks one of the ``required`` columns fails the
    read and is named; without a list, every file must have all columns that any of them has.

    Schema inference is off, so each
    field stays exactly as delivered; an empty field reads as null. Fields may
    be quoted to hold commas or quotes (a quote inside a quoted field is
    doubled). Files are split across tasks; set ``multi_line`` only when quoted
    fields hold line breaks, since such files are read whole by one task each.
    Without it, such a file fails the read, as every malformed row does, even
    if only rows are counted. Object-store credentials and endpoints
    (``fs.s3a.*``) come from the caller's session configuration.
    """
    paths = uri if isinstance(uri, str) else list(uri)
    by_header = {row["header"]: row["paths"] for row in file_headers(spark, paths).groupBy("header").agg(
        F.collect_list("path").alias("paths")).collect()}
    columns = {header: header_columns(header) for header in by_header}
    needed = set(required if required is not None else (c for found in columns.values() for c in found))
    lacking = {header: sorted(needed - set(found)) for header, found in columns.items() if needed - set(found)}
    if lacking:
        raise SourceError("; ".join(f"{file} lacks columns {missing}" for header, missing in lacking.items()
                                    for file in by_header[header]))
    found = None
    for header in sorted(by_header):
        reader = (spark.read.option("header", "true").option("inferSchema", "false").option("enforceSchema", "false")
                  .option("columnPruning", "false")
                  .option("multiLine", str(multi_line).lower()).option("escape", '"').option("mode", "FAILFAST")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        part = reader.csv(by_header[header])
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found if found is not None else spark.read.option("header", "true").csv(paths)


def csv_write(df: DataFrame, path: str, num_files: int | None = None, rows_per_file: int = 0) -> None:
    """Write header CSV files that ``csv_scan`` reads back value for value.

    Every non-empty field is quoted and written untrimmed, so commas, quotes
    and padding survive; a null or
    an empty string is written as an empty unquoted field, which reads back
    as null.

    ``num_files`` shuffles all rows into so many files, so each task writes more the larger the
    table is. ``rows_per_file`` limits files without a shuffle: every task begins new ones as needed.
    """
    out = df.repartition(num_files) if num_files else df
    (out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).option("header", "true").option("quoteAll", "true")
     .option("escape", '"').option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def source_probe(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Fetch one row of the required columns before anything is written.

    Raises ``SourceError`` when a column is missing, the source cannot be
    read, or it holds no rows; otherwise returns ``df`` unchanged.
    """
    missing = [c for c in required_cols if c not in df.columns]
    if missing:
        raise SourceError(f"source lacks required columns: {missing}")
    try:
        rows = df.select(*required_cols).limit(1).collect()
    except Exception as exc:  # the reader's own error names the cause
        raise SourceError(f"source cannot be read: {exc}") from exc
    if not rows:
        raise SourceError("source has no rows")
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def table_scan(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read a stored table: ``root/name`` as Parquet, or a catalog table by name."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(table_path(root, name))


def conform_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the columns and types of ``schema``, selected by name.

    Extra columns are dropped; a missing column or a type that cannot be
    widened fails.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for conformed output: {missing}")
    return df.select(*schema.names).to(schema)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str | None = None) -> DataFrame:
    """Create the catalog namespace and a Parquet table ``name`` if absent.

    ``name`` may be qualified (``namespace.table``); ``path`` places the
    table's files (an external table) instead of the warehouse default.
    Returns the table.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def _hadoop_delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _violations(checks: Mapping[str, DataFrame], sample: int = 5) -> dict[str, list[str]]:
    """Up to ``sample`` offending rows per named check, found in one Spark job."""
    if not checks:
        return {}
    parts = [df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("row")).limit(sample)
             for name, df in checks.items()]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    out: dict[str, list[str]] = {}
    for r in found.collect():
        out.setdefault(r["check"], []).append(r["row"])
    return out


def _current(spark: SparkSession, target: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(target, "current.json"))
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _read_current(spark: SparkSession, target: str) -> dict:
    path, fs = _current(spark, target)
    return json.loads(spark.read.text(path.toString(), wholetext=True).first()[0]) if fs.exists(path) else {}


def current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """Version folder of every table published under ``target``."""
    return {name: version for name, version in _read_current(spark, target).items() if name != _UNFINISHED}


def unfinished_run(spark: SparkSession, target: str) -> dict[str, str]:
    """Tables that the last run had written and checked when a later step failed, with their version folders."""
    return _read_current(spark, target).get(_UNFINISHED, {})


def unused_versions(spark: SparkSession, target: str) -> list[str]:
    """Version folders that neither a published table nor an unfinished run uses, oldest first.

    A run that is still writing has a folder here as well, so leave young ones alone.
    """
    path, fs = _current(spark, target)
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_path(target, _VERSIONS))
    found = sorted(fs.listStatus(folder), key=lambda f: f.getModificationTime()) if fs.exists(folder) else []
    used = {*current_versions(spark, target).values(), *unfinished_run(spark, target).values()}
    return [version for version in (f"{_VERSIONS}/{f.getPath().getName()}" for f in found) if version not in used]


def stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The published version of a table; it stays readable when a newer one is published."""
    return spark.read.parquet(table_path(target, f"{current_versions(spark, target)[name]}/{name}"))


def stored_parts(spark: SparkSession, target: str, name: str, schema: T.StructType | str) -> DataFrame:
    """All published parts ``name-...`` of a table that each run adds one part to; empty before the first.

    The full name of one part gives that part alone.
    """
    paths = [table_path(target, f"{version}/{part}") for part, version in current_versions(spark, target).items()
             if part == name or part.startswith(f"{name}-")]
    # The limit tells the optimizer that the table is empty, so nothing is shuffled to be compared with it.
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema).limit(0)


def _replace_current(spark: SparkSession, target: str, version: str, content: Mapping) -> None:
    """Replace the file that names all versions, in one step."""
    path, fs = _current(spark, target)
    # An object store replaces a file in one step when it is written, others when one is renamed.
    whole = fs.getUri().getScheme() in ("s3a", "s3", "gs")
    fresh = path if whole else spark._jvm.org.apache.hadoop.fs.Path(table_path(target, f"{version}/_next"))
    out = fs.create(fresh, True)
    out.write(json.dumps(content).encode())
    out.close()
    if whole:
        return
    files = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = spark._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(fs.makeQualified(fresh), fs.makeQualified(path), options)


Step = Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]]


def full_refresh(spark: SparkSession, target: str, steps: Sequence[Step],
                 checks: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]] | None = None,
                 resumable: bool = False, replaced: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Replace related tables under ``target`` with new contents, all or none.

    1. Each step gets the tables written so far and returns new ones, which
       are written once to this run's version folder.
    2. After the first step, ``checks`` receives its tables and returns named
       violation DataFrames; if any is non-empty, ``CheckFailed`` is raised.
    3. When every table is written, one file is replaced to publish them.
       Published tables in ``replaced`` go at the same time.

    On any failure the previous tables stay as they are, and the run's folder
    is removed. Only a ``resumable`` run whose first step has passed its checks
    keeps that step's tables, unpublished, for ``resume_refresh``. Returns the
    stored tables read back.
    """
    return _run_steps(spark, target, steps, checks, resumable, replaced, {})


def resume_refresh(spark: SparkSession, target: str, steps: Sequence[Step]) -> dict[str, DataFrame]:
    """Finish a resumable run that failed: take its first step's tables and do the ``steps`` after it."""
    left = unfinished_run(spark, target)
    if not left:
        raise SourceError("there is no unfinished run")
    return _run_steps(spark, target, steps, None, False, (), left)


def _run_steps(spark: SparkSession, target: str, steps: Sequence[Step], checks, resumable: bool, replaced: Sequence[str],
               given: Mapping[str, str]) -> dict[str, DataFrame]:
    version, kept = f"{_VERSIONS}/{run_token()}", False
    versions = dict(given)
    staged = {name: spark.read.parquet(table_path(target, f"{folder}/{name}")) for name, folder in given.items()}
    try:
        for number, step in enumerate(steps):
            for name, df in step(staged).items():
                path = table_path(target, f"{version}/{name}")
                df.write.parquet(path)
                staged[name], versions[name] = spark.read.parquet(path), version
            if number == 0:
                failures = _violations(checks(staged)) if checks is not None else {}
                if failures:
                    raise CheckFailed(f"checks failed, no table replaced: {failures}")
                if resumable:
                    _replace_current(spark, target, version, current_versions(spark, target) | {_UNFINISHED: versions})
                    kept = True
        left = {name: folder for name, folder in current_versions(spark, target).items() if name not in replaced}
        _replace_current(spark, target, version, left | versions)
    except BaseException:
        if not kept:
            _hadoop_delete(spark, table_path(target, version))
        raise
    return staged
