"""The command-line runner finds every report and writes one as Parquet."""

from __future__ import annotations

import tempfile

from contrail.__main__ import main


def test_writes_a_report(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    assert main(["busiest_origins", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 10
