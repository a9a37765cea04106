"""Tests for reading a large delimited file in parallel splits. Edge-case values are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortline.sources.delimited import read_delimited
from cohortline.sources.schemas import SCHEMAS
from cohortline.sources.snapshot import read_table
from tests.support import assert_rows_equal

HEADER = "row_no,first,last"
TEXT_FRAGMENTS = [
    '"',
    '""',
    "\\",
    "\\N",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\0",
    "#",
    "é",
    "﻿",
    "a",
]


@pytest.fixture(autouse=True)
def small_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda: read_delimited(
        spark, str(tmp_path), StructType().add("row_no", "long")
    )


def cell(value):
    if not isinstance(value, str) or value.isalnum():
        return "" if value is None else str(value)
    return '"' + value.replace('"', '""') + '"'


def write_file(path, rows, end="\n", header=HEADER, last_end=True):
    lines = [header, *(",".join(map(cell, row)) for row in rows)]
    path.write_bytes((end.join(lines) + end * last_end).encode())


def generate_edge_case_rows(fragments, count=1000):
    rng = random.Random(0)
    texts = [None, "", "NULL", "\U0001f600", "several splits\n" * 1000, *fragments]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(count)
    ]
    return [(n, text, rng.choice(texts[5:])) for n, text in enumerate(texts)] + [
        (-1, None, None)
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["Unix", "Windows"])
def test_single_file_is_read_by_multiple_tasks(tmp_path, read, caplog, end):
    rows = generate_edge_case_rows(TEXT_FRAGMENTS)
    write_file(tmp_path / "one.csv", rows, end, last_end=end == "\n")
    actual = read().withColumn("task", F.spark_partition_id()).collect()
    assert_rows_equal([row[:3] for row in actual], rows)
    assert len({row.task for row in actual}) > 4
    assert not caplog.text


def test_multiline_values_are_not_parsed_as_records_or_headers(tmp_path, read, caplog):
    rows = generate_edge_case_rows(
        [*TEXT_FRAGMENTS, ",", "\n7,a,b\n", f"\n{HEADER}\n"], 400
    )
    rows += [(7, "a", "b"), (7, "a", "b"), (8, "\n" + "1,2,3\n" * 2000, "z")]
    write_file(tmp_path / "first.csv", rows[::2])
    write_file(tmp_path / "second.csv", rows[1::2], header=f"﻿{HEADER}")
    write_file(tmp_path / "third.csv", [])
    assert_rows_equal(read(), rows)
    assert not caplog.text


def test_complete_records_are_not_shuffled(tmp_path, read, capsys):
    write_file(
        tmp_path / "one.csv",
        [(n, "a", "b" if n else "two\nlines") for n in range(2000)],
    )
    df = read()
    df.explain()
    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Exchange" not in plan
    assert df.count() == 2000


def test_quotes_in_unquoted_fields_do_not_prevent_splitting(tmp_path, read, caplog):
    lines = '\n1,5" tall,a\n2,b,6"\n3,7","two\nlines"\n4,"a,b,\n",8"'
    (tmp_path / "one.csv").write_text(HEADER + lines * 500)
    rows = [
        (1, '5" tall', "a"),
        (2, "b", '6"'),
        (3, '7"', "two\nlines"),
        (4, "a,b,\n", '8"'),
    ]
    assert_rows_equal(read(), rows * 500)
    assert not caplog.text


def test_split_read_matches_single_task_read_with_unescaped_quotes(
    tmp_path, read, caplog, settings
):
    rng = random.Random(1)

    def generate_field():
        if rng.random() < 0.5:
            return rng.choice(["", "a", '5"', 'a"b"', 'a""', ' "a', '"a"b', '"a"b"c'])
        return cell(
            "".join(rng.choices(['"', ",", "\n", "a", '",', ',"'], k=rng.randint(0, 7)))
        )

    lines = [
        HEADER,
        *(f"{n},{generate_field()},{generate_field()}" for n in range(3000)),
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines) + "\n")
    small_split_rows = read().collect()
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    assert_rows_equal(small_split_rows, read())
    assert len(small_split_rows) == 3000 and not caplog.text


def test_ambiguous_closing_quote_falls_back_to_single_task(
    tmp_path, read, caplog, settings
):
    (tmp_path / "one.csv").write_text(HEADER + '\n1,"a\n5"x,b\n2,b,c' * 500)
    small_split_rows = read().collect()
    assert "read by one task" in caplog.text
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    assert_rows_equal(small_split_rows, read())


@pytest.mark.parametrize(
    "other", [f"{HEADER}\n1,short\n", "row_no,last,first\n1,a,b\n"]
)
def test_malformed_record_or_header_mismatch_raises(tmp_path, read, other):
    write_file(tmp_path / "a.csv", [(n, "a", "b") for n in range(1000)])
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        read().collect()


def test_clinical_notes_round_trip_through_csv(
    spark, small_snapshot, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    forms = read_table(spark, small_snapshot, "datos_clinicos").collect()
    header = ",".join(SCHEMAS["datos_clinicos"].names)
    write_file(tmp_path / "datos_clinicos.csv", forms, header=header)
    assert_rows_equal(read_table(spark, str(tmp_path), "datos_clinicos"), forms)
