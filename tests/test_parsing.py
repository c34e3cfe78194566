"""Test reading and validating input lines. All lines, including the malformed ones, are synthetic."""

import gzip

import pytest
from kinrate.sources.lines import list_files_excluding, number_lines, scan_files
from tests.support import assert_same_rows

HEADER = "user,business,stars"

# Columns: input line, status when parsed as a rating, parsed rating, status when parsed as an ID pair.
CSV_CASES = [
    (HEADER, "header", None, "header"),
    ("u,b,4.5", "ok", ("u", "b", 4.5), "ok"),
    (" u,B , 03.0 ", "ok", (" u", "B ", 3.0), "ok"),
    ('u,b,5.000,"open, quote', "ok", ("u", "b", 5.0), "ok"),
    ('"u","b",1', "ok", ('"u"', '"b"', 1.0), "ok"),
    ("", "too_few_fields", None, "too_few_fields"),
    ("u;b;4", "too_few_fields", None, "too_few_fields"),
    ("u,b", "too_few_fields", None, "ok"),
    ("u,", "too_few_fields", None, "empty_id"),
    (",b,five", "empty_id", None, "empty_id"),
    *(
        (f"u,b,{stars}", "bad_stars", None, "ok")
        for stars in (
            "",
            "NaN",
            "45",
            "0.99",
            "5.01",
            "4.",
            "+4",
            "4e0",
            "4d",
            "\t4",
            "4\u2028",
            "٤",
            '"4"',
        )
    ),
]

JSON_FIELDS = '"business_id": "b", "review_count": 7, "stars": 4'
JSON_CASES = {
    "ok": [
        f"{{{JSON_FIELDS}}}",
        f' {{"about": {{"stars": "n/a", "k": 1, "k": 2}}, {JSON_FIELDS}}} ',
        '{"stars":0.4e1,"review_count":7,"business\\u005fid":"\\u0062"}',
    ],
    "not_an_object": [
        "",
        "null",
        "7",
        "retrying",
        f"{{{JSON_FIELDS}",
        f"{{{JSON_FIELDS},}}",
        f"[{{{JSON_FIELDS}}}]",
        f"{{{JSON_FIELDS}}} trailing",
        f"{{{JSON_FIELDS}}},{{}}",
        f"{{{JSON_FIELDS}}},{{}}] trailing",
        f'{{{JSON_FIELDS}, "other": NaN}}',
        f"{{{JSON_FIELDS}}}".replace('"', "'"),
    ],
    "missing_field": [
        "{}",
        f'{{"nested": {{{JSON_FIELDS}}}}}',
        f"{{{JSON_FIELDS}}}".replace("4", "null"),
    ],
    "wrong_type": [
        f"{{{JSON_FIELDS}}}".replace(old, new)
        for old, replacements in {
            '"b"': ["5", "{}"],
            "7": ["7.5", '"7"', "9" * 19],
            "4": ['"4"', "true"],
        }.items()
        for new in replacements
    ],
}


def test_lines_are_numbered_across_splits_files_and_line_endings(spark, tmp_path):
    long_file = (
        ["header", ""]
        + [f"line {number}" for number in range(3, 400)]
        + ["header", "windows"]
    )
    (tmp_path / "a.csv").write_text("\n".join(long_file))
    (tmp_path / "b.csv").write_bytes(b"windows\r\ninner\rreturn\r\n")
    (tmp_path / "c.csv").touch()
    (tmp_path / "d").mkdir()
    (tmp_path / "d" / "e.csv.gz").write_bytes(gzip.compress("zipped é\n".encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    files = (long_file, ["windows", "inner\rreturn"], ["zipped é"])
    expected = [
        (line_no, line, line == lines[0])
        for lines in files
        for line_no, line in enumerate(lines, start=1)
    ]
    lines = number_lines(scan_files(session, str(tmp_path)), session).select(
        "seq", "line_no", "line", "equals_first"
    )
    assert_same_rows(lines, [(seq, *row) for seq, row in enumerate(expected, start=1)])


def test_file_exclusion_handles_special_characters_in_names(spark, tmp_path):
    names = ["a b%20.csv", "c[1]{2}*.csv", "é+.csv"]
    for name in [*names, "requests.csv"]:
        (tmp_path / name).write_text(name)
    remaining = list_files_excluding(spark, str(tmp_path), f"file:{tmp_path}/./req*")
    assert_same_rows(scan_files(spark, remaining).select("line"), zip(names))
    with pytest.raises(ValueError, match="no files but"):
        list_files_excluding(spark, f"{tmp_path}/req*", str(tmp_path))
