"""Landing CSV files with damaged lines: every line is kept somewhere, whole files are refused and named."""

from __future__ import annotations

import tempfile

import pytest

from contrail.sources.files import CheckFailed, stored_table
from contrail.sources.landing import land_csv_files

# Made-up files: damaged lines stand between good ones.
FILES = {
    "a.csv": 'id,city,n\n1,"Ünz, AB",5\n2,short\n3,"open,5\n4,"say ""hi""",\n\n5,x,5,6\n6, padded ,7\n',
    "b 1.csv": 'n,id,city,more\n5,7,"y",z\n5,8,y,"open\n',
    "lacks.csv": "id,n\n9,5\n10,6,7\n",
    "header only.csv": "id,city,n\n",
    "c.csv": "id,city,n\r\n11,\"\",1\r\n",
}


@pytest.fixture
def delivered() -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
    return folder


def test_good_and_damaged_lines_are_stored_apart(spark, delivered):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = land_csv_files(spark, delivered, target, ["id", "city", "n"])
    assert sorted(map(tuple, report.collect())) == [
        ("a.csv", 3, 3, None), ("b 1.csv", 1, 1, None), ("c.csv", 1, 0, None), ("header only.csv", 0, 0, None),
        ("lacks.csv", 0, 0, "city")]
    rows = sorted(map(tuple, stored_table(spark, target, "landed_rows").collect()))
    assert rows == [("1", "Ünz, AB", "5", "a.csv"), ("11", None, "1", "c.csv"), ("4", 'say "hi"', None, "a.csv"),
                    ("6", " padded ", "7", "a.csv"), ("7", "y", "5", "b 1.csv")]
    damaged = sorted(map(tuple, stored_table(spark, target, "damaged_lines").collect()))
    assert damaged == [("a.csv", "2,short"), ("a.csv", '3,"open,5'), ("a.csv", "5,x,5,6"), ("b 1.csv", '5,8,y,"open')]


def test_damaged_lines_can_fail_the_load(spark, delivered):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_csv_files(spark, f"{delivered}/c.csv", target, ["id"])
    with pytest.raises(CheckFailed, match="2,short"):
        land_csv_files(spark, delivered, target, ["id", "city", "n"], fail_at_damaged=True)
    assert stored_table(spark, target, "landed_rows").count() == 1
