"""Tests for sort-based exact deduplication."""

import re
from hashlib import sha256
from pathlib import Path

import pytest

from cohortline.llm import exact_dedup, job_sql, jobs
from cohortline.llm.corpus import select_keyed_texts
from cohortline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal


def reference_exact_dedup(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = sha256(content.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


def test_job_matches_reference_sql(spark, corpus_dir, corpus):
    expected = corpus.sql(job_sql.EXACT_DUPLICATE_GROUPS)
    actual = jobs.exact_duplicate_groups(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a\tb", "a \r\n b", " a b", "a\u00a0b", "A b", "ab", None, ""]
    actual = find_exact_duplicates(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.keep_id for row in actual.collect()] == [0, 0, 0, 3, 4, 5, 6, 7, 7]


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_groups_duplicates_across_range_boundaries(spark, ranges):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["hot text"] * 150,
        *(generate_text(9, n % 70) for n in range(200)),
    ]
    rows = [
        *enumerate(texts),
        (40, "hot text"),
        (28, "hot  text"),
        (None, "a"),
        (-1, "x" * 5000),
    ]
    rows += [(None, "nameless")] * 2
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), ranges=ranges),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("id_of", [int, lambda _: None], ids=["own ids", "no ids"])
def test_hot_key_and_common_prefix_do_not_skew_ranges(spark, id_of):
    prefix = "the same long opening " * 9
    rows = [(id_of(n), prefix + (str(n) if n % 3 else "")) for n in range(3000)]
    texts = select_keyed_texts(documents(spark, rows), "doc_id", "text")
    range_bounds = exact_dedup._sample_range_bounds(texts, 20)
    ranged_df = exact_dedup._with_range(
        exact_dedup._with_range_key(texts), range_bounds
    )
    assert (
        max(size for _, size in ranged_df.groupBy("range").count().collect())
        < 2 * 3000 / 20
    )


def test_range_count_scales_with_input_size(spark, corpus_dir, settings):
    size = Path(corpus_dir, "documents.parquet").stat().st_size
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(size // 500)})
    range_count = exact_dedup._choose_range_count(
        jobs.read_table(spark, corpus_dir, "documents")
    )
    assert range_count in (500, 501)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (2, "a b"),
        (1, "a\nb"),
        (3, None),
        (3, None),
        (3, "other"),
        (None, "x"),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df,
        documents(spark, [(1, "a\nb"), (3, None), (3, "other"), (None, "x")]),
    )


def test_supports_custom_column_names_and_id_types(spark):
    docs = spark.sql("VALUES ('b', 'same'), ('a', 'same') AS pages (url, body)")
    assert_rows_equal(
        drop_exact_duplicates(docs, id_col="url", text_col="body"), [("a", "same")]
    )


def test_empty_input(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()
