"""End-to-end CLI tests, from input files to reports and tables. All file contents are synthetic."""

import csv
import json

import pytest

from kinrate.cli import main
from tests.made_up import write_tables
from tests.support import assert_same_rows

RATINGS = [
    "user,business,stars",
    "u1,A,5",
    "u2,A,3",
    "user,business,stars",
    'u1, "B",4',
    "broken",
    "u2,C,five",
]
MORE_RATINGS = ["who,what,rating", "u3,C,1", "u3,D,2", "u3,D,4"]
REQUESTS = ["user,business", "u3,A", "nobody,nowhere", "", "u1,Z,5", "new,D", "u3,A"]


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def run(*args):
    main([str(arg) for arg in args])


def read_report(report_dir, header):
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(report_dir.glob("part-*"))
    ]
    assert parts and all(part[0] == header.split(",") for part in parts)
    return [row for part in parts for row in part[1:]]


def test_query_command_writes_parquet(spark, tmp_path):
    write_tables(tmp_path, {"ratings": [(1, "u", "b", 2.0), (2, "u", "b", 4.0)]})
    run("query", "user_rating_means", tmp_path, tmp_path / "out")
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [("u", 2, 1, 3.0)])
