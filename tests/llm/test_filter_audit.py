"""Tests for the filter audit against SQL that evaluates each document in every filter order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortline.llm import job_sql, jobs
from cohortline.llm.filter_audit import audit_filters, evaluate_filters
from cohortline.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def make_numbered_words(distinct, total):
    return " ".join(f"w{n % distinct}" for n in range(total))


def write_corpus(directory, docs, labels):
    for name, rows, schema in (
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, schema)
        for conflicting_col in ("part", "words", "step", "row"):
            table = table.append_column(
                conflicting_col, pa.array([conflicting_col] * len(rows), pa.string())
            )
        pq.write_table(table, Path(directory, f"{name}.parquet"))
    return str(directory)


def assert_job_matches_sql(spark, directory):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.read_parquet(f"{directory}/{table}.parquet").create_view(table)
    actual = jobs.filter_interactions(spark, directory)
    expected = connection.sql(job_sql.FILTER_INTERACTIONS)
    assert actual.columns == expected.columns
    assert [dtype for _, dtype in actual.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    rows = actual.collect()
    assert_rows_equal(rows, expected.fetchall())
    return rows


def test_job_matches_reference_sql(spark, corpus_dir):
    assert assert_job_matches_sql(spark, corpus_dir)


def test_edge_case_rows_and_labels(spark, tmp_path):
    clean = make_numbered_words(300, 300)
    docs = [
        (n, text, [None, "", "web"][n % 3]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [
        (20, clean, "clean"),
        (20, clean, "clean"),
        (None, clean, "clean"),
        (21, clean, "web"),
    ]
    docs += [
        (22, "A # " * 60, "web"),
        (23, "A # " * 60, "web"),
        (24, f"{clean} ", "web"),
    ]
    labels = [
        (0, 1, None),
        (21, 1, 0),
        (21, 0, 1),
        *[(23, 1, 1)] * 2,
        (None, 1, 1),
        (99, 1, 1),
    ]
    rows = assert_job_matches_sql(spark, write_corpus(tmp_path, docs, labels))
    assert len(rows) == 3 * 120 * 5
    assert {row[3:] for row in rows if row.part == "clean"} == {(3, 0, 0, 0, 0, 0, 0)}


def test_texts_exactly_at_thresholds_pass(spark):
    cases = {
        make_numbered_words(100, 200): None,
        make_numbered_words(199, 199): "is_short",
        make_numbered_words(100, 201): "is_repetitive",
        make_numbered_words(200, 200).replace(" ", " ", 1): "is_short",
        f"{make_numbered_words(200, 200)} {'É😀' * 45}{'A' * 20}": None,
        f"{make_numbered_words(200, 200)} {'É😀' * 44}é{'A' * 21}": "is_shouting",
        f"{make_numbered_words(200, 200)}|": "has_symbols",
    }
    rows = [(n, text, "web") for n, text in enumerate(cases)]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )
    results = sorted(evaluate_filters(docs).collect())
    failed_filters = [
        [name for name, value in row.asDict().items() if value is True]
        for row in results
    ]
    assert failed_filters == [[name] if name else [] for name in cases.values()]


def test_attributes_removals_across_overlapping_filters(spark):
    rows = [("p", True, True)] * 4 + [("p", True, None), ("p", False, False)]
    flags_df = create_local_df(spark, rows, "part string, spam boolean, ads boolean")
    audit = audit_filters(flags_df, {name: F.col(name) for name in ("spam", "ads")})
    assert_rows_equal(
        audit.drop("part"),
        [
            ("spam>ads", 1, 1, 5, 0, 1, 6),
            ("spam>ads", 2, 1, 0, 4, 0, 4),
            ("ads>spam", 1, 2, 4, 0, 0, 4),
            ("ads>spam", 2, 1, 1, 4, 1, 6),
        ],
    )


@pytest.mark.parametrize("count", [0, 8])
def test_rejects_invalid_filter_count(no_documents, count):
    with pytest.raises(ValueError, match="from 1 to 7 filters"):
        audit_filters(no_documents, {str(n): F.lit(True) for n in range(count)})


def test_empty_input(spark, tmp_path):
    assert assert_job_matches_sql(spark, write_corpus(tmp_path, [], [])) == []
