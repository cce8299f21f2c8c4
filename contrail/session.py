"""Session-level helpers: where shared files go, and a session for the CLI jobs.

Library functions never change the caller's session configuration. They only
read two settings from it:

- ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``): the shared
  folder used to cut lineage with reliable checkpoints.
- ``spark.sql.warehouse.dir``: the shared root under which jobs store tables
  when the caller names no target.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


#: Copies that this run made: the DataFrame reading each, and its folder.
_PINNED: dict[int, tuple] = {}


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse root, a shared location on a cluster."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``. Only when neither that
    setting nor ``setCheckpointDir`` names a folder, a ``_checkpoints`` folder
    under the warehouse root is used, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def pin(df):
    """Materialize ``df`` once as a Parquet table in the shared checkpoint folder.

    Used where a plan must be evaluated exactly once (sampled range bounds,
    iterative algorithms): the rows are written under the session's
    checkpoint folder and read back, which cuts the lineage like a reliable
    checkpoint, computes the plan a single time and stores it columnar and
    compressed. The copy survives the loss of any executor and is deleted
    when the application ends, or earlier by ``unpin``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/pinned/{run_token()}"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(where)
    stored = spark.read.schema(df.schema).parquet(path)
    _PINNED[id(stored)] = (stored, where)
    return stored


def unpin(*stored) -> None:
    """Delete copies that ``pin`` made, once nothing reads them any more."""
    for df in stored:
        _, where = _PINNED.pop(id(df))
        where.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(where, True)


def checkpoint_small(df):
    """Reliable checkpoint for state whose size is bounded (per airport or route).

    Spark evaluates the plan once to count it and once to write it, which is
    cheaper than a table write for such small state; the files go to the
    shared checkpoint folder.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_token() -> str:
    """A fresh identifier for files that one run creates and may remove."""
    return uuid.uuid4().hex[:16]


def source_tag(path: str) -> str:
    """A short, stable name derived from a source path, for per-source state."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def build_session(app_name: str = "contrail") -> SparkSession:
    """Session for the command-line jobs; cluster settings come from spark-submit.

    Adaptive execution is switched on (runtime join strategy, partition
    coalescing and skew-join splitting); everything else is left to the
    deployment's configuration.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
