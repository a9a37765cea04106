"""End-to-end pipeline tests on a corpus seeded with rows that each filter should drop."""

import pytest

import corpus_pipeline
from cohortline.operators.rows import create_local_df
from cohortline.sources.storage import materialise
from tests.llm.support import replace_words, generate_text, with_conflicting_columns
from tests.llm.tokens import count_valid_sequences, expected_pieces
from tests.support import assert_rows_equal

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_ROWS = [
    (n, generate_text(150, n, lang), lang)
    for n, lang in enumerate(["en", "de", "ru"] * 8)
]
CLEAN_ROWS += [
    (30, generate_text(9000, 30), None),
    (None, generate_text(150, 31), "en"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(100, None, "en"), (101, "", None), (102, "12 + 34", "de")],
    "exact_dedup": [CLEAN_ROWS[0], (103, CLEAN_ROWS[1][1].replace(" ", "\n"), "de")],
    "near_dedup": [(104, replace_words(CLEAN_ROWS[3][1], 70), "en")],
    "decontamination": [
        (
            105,
            f"{generate_text(400, 40)} {BENCHMARK_ITEM} {generate_text(400, 41)}",
            "en",
        )
    ],
}


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_corpus(rows):
        docs = with_conflicting_columns(
            create_local_df(spark, rows, "doc_id long, text string, lang string")
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_rows(spark, folder_of):
    remaining = [
        *CLEAN_ROWS,
        *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
    ]
    input_dir = folder_of(remaining)
    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialise(stage(spark, docs, input_dir))
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining.remove(row)
        assert docs.dtypes == input_df.dtypes
        assert_rows_equal(docs.select("doc_id", "text", "lang"), remaining)
    packed = pack(spark, docs, input_dir).collect()
    assert_rows_equal(
        [row[:5] for row in packed],
        expected_pieces([row[:2] for row in CLEAN_ROWS], 2048),
    )
    assert count_valid_sequences(packed, 2048) < len(CLEAN_ROWS)


def test_pipeline_packs_most_of_sample_corpus(spark, corpus_dir, corpus_texts):
    packed = corpus_pipeline.run(spark, corpus_dir).collect()
    retained_texts = {row.doc_id: corpus_texts[row.doc_id] for row in packed}
    assert (
        0.8 * len(corpus_texts) < len(retained_texts) < len(set(corpus_texts.values()))
    )
    assert_rows_equal(
        [row[:5] for row in packed], expected_pieces(retained_texts.items(), 2048)
    )


def test_pipeline_handles_empty_corpus(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).isEmpty()
