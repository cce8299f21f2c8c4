"""Rerunnable jobs: replacement in full, staging and checks, failure leaves tables intact."""

from __future__ import annotations

import tempfile

import pytest
from contrail.sources.files import SourceError, stored_table


def fresh_target() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"


def stored_rows(spark, target, name):
    return sorted(map(tuple, stored_table(spark, target, name).collect()))


def csv_folder(texts: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(text)
    return folder


def test_csv_columns_are_bound_by_name_in_every_file(spark):
    from contrail.sources.files import csv_scan

    folder = csv_folder({"a": "origin,dest\nAAA,BBB\n", "b 2": "dest,origin\nBBB,AAA\n", "c": "dest\nCCC\n", "d": ""})
    rows = csv_scan(spark, folder, required=["dest"]).select("origin", "dest").collect()
    assert sorted(map(tuple, rows), key=str) == [("AAA", "BBB"), ("AAA", "BBB"), (None, "CCC")]
    for required in (None, ["origin"]):
        with pytest.raises(SourceError, match=r"c\.csv lacks columns \['origin'\]"):
            csv_scan(spark, folder, required=required)


def test_line_breaks_in_quotes_are_refused_or_read(spark):
    from contrail.sources.files import csv_scan

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.csv", "w") as file:
        file.write('origin,dest\n"A\nB",CCC\n')
    with pytest.raises(Exception, match="[Mm]alformed"):
        csv_scan(spark, folder).count()
    assert csv_scan(spark, folder, multi_line=True).count() == 1
