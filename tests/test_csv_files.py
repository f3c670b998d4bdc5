"""Tests for strict CSV loading. All malformed lines are synthetic."""

import csv
import gzip
import re
from decimal import Decimal
from random import Random

from swaptally.sources import csv_files, schemas
from tests.builders import buy, make_csv_file_rows, csv_line, create_df, values

TRADE = buy(1, 1)


def parse_csv_lines(spark, lines):
    parsed_df = csv_files.parse_lines(
        create_df(spark, make_csv_file_rows("swaps.csv", lines), schemas.CSV_LINES)
    )
    return parsed_df.where("line_no > 1").orderBy("line_no").collect()


def parse_column_values(spark, column, fields):
    """Parse each raw field as `column` and return the values, with None for rejected lines."""
    rows = parse_csv_lines(
        spark, [csv_line(TRADE, **{column: field}) for field in fields]
    )
    return [row[column] if row.outcome == "loaded" else None for row in rows]


def test_decimal_parsing(spark):
    cases = {
        "3E-09": "0.000000003",
        '"+3e-09"': "0.000000003",
        "-1.5E+2": "-150",
        ".5": "0.5",
        "0.0000000005": "0.000000001",
        "0.00000000049": "0",
        "99999999999.9999999994": "99999999999.999999999",
        "": "0",
        '""': "0",
        "0E+50": "0",
        "1E-999999999": "0",
    }
    invalid = [
        "99999999999.9999999995",
        "1E999999999",
        " 1",
        '"1,5"',
        "NaN",
        "1d",
        "٣",
        ".",
        "-",
    ]
    assert parse_column_values(spark, "amount_in", cases) == [
        Decimal(value) for value in cases.values()
    ]
    assert parse_column_values(spark, "amount_in", invalid) == [None] * len(invalid)


def test_integer_parsing(spark):
    fields = ["007", '""', str(2**63 - 1), str(2**63), "-1", "+1", "1.0", "1e3", "1 "]
    assert parse_column_values(spark, "slot", fields) == [7, 0, 2**63 - 1, *[None] * 6]


def test_text_is_unquoted_once_and_otherwise_unchanged(spark):
    rng = Random(3)
    texts = [
        "".join(rng.choices('a"", \\#\té\0\r\ufeff', k=rng.randrange(7)))
        for _ in range(500)
    ]
    texts += ['"' * 9, 'x"' * 20_000, "null", "\\N"]
    for column in ("signature", "dex", "block_timestamp"):
        rows = parse_csv_lines(
            spark, [csv_line({**TRADE, column: text}) for text in texts]
        )
        assert [row[column] for row in rows] == texts


def test_only_well_formed_fields_load(spark):
    rng = Random(4)
    fields = ["".join(rng.choices('a"" ,#\\', k=rng.randrange(6))) for _ in range(1000)]
    valid_field_pattern = re.compile(r'[^",]*|"([^"]|"")*"')
    expected = [
        (
            next(csv.reader([f"{field},"]))[0]
            if valid_field_pattern.fullmatch(field)
            else None
        )
        for field in fields
    ]
    for column in ("signature", "dex", "block_timestamp"):
        assert parse_column_values(spark, column, fields) == expected


def test_malformed_lines_are_reported_without_affecting_adjacent_lines(spark):
    valid_line = csv_line(TRADE)
    lines = [
        "",
        valid_line,
        valid_line[:-5],
        valid_line,
        valid_line + ",1",
        csv_files.HEADER_LINE,
    ]
    assert [(row.problem, row.line_text) for row in parse_csv_lines(spark, lines)] == [
        ("malformed record", ""),
        (None, None),
        ("malformed record", valid_line[:-5]),
        (None, None),
        ("malformed record", valid_line + ",1"),
        ("invalid slot", csv_files.HEADER_LINE),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_numbers = range(1, 1001)
    (tmp_path / "plain.csv").write_text(
        "".join(f"{line_no}\r\n" for line_no in line_numbers)
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"1\n\n3"))
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert values(
        lines_df.where("file_name LIKE '%plain.csv'"), "line_no", "line_text"
    ) == [(line_no, str(line_no)) for line_no in line_numbers]
    assert values(lines_df.where("file_name LIKE '%.gz'"), "line_no", "line_text") == [
        (1, "1"),
        (2, ""),
        (3, "3"),
    ]


def test_load_records_outcome_per_line_and_overwrites_previous_load(spark, output_dir):
    def load(*lines):
        lines_df = create_df(
            spark, make_csv_file_rows("swaps.csv", lines), schemas.CSV_LINES
        )
        return csv_files.load_lines(lines_df, output_dir)

    load(csv_line(TRADE), "junk", "more junk")
    parsed_df = load(csv_line(TRADE), csv_line(TRADE), "junk")
    assert values(parsed_df, "outcome") == [
        ("header",),
        ("loaded",),
        ("loaded",),
        ("rejected",),
    ]
    assert values(csv_files.rejected_lines(parsed_df), "file_name", "line_no") == [
        ("swaps.csv", 4)
    ]
