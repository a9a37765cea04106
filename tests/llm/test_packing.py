"""Tests that packing preserves all tokens, leaves no gaps and uses few sequences."""

import math
import random
import zlib

import pytest

from cohortline.llm import jobs
from cohortline.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from cohortline.llm.tokenizing import load_encoder
from cohortline.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.tokens import count_valid_sequences, expected_pieces
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(jobs.PACKING_TOKENIZER)


def make_pieces_df(spark, lengths):
    return with_conflicting_columns(
        create_local_df(spark, [(n,) for n in lengths], "length int")
    )


def test_best_fit_selects_fullest_bin_that_fits():
    assert pack_best_fit([6, 7, 3, 5, 4, 5], 10) == (
        [0, 1, 1, 3, 0, 3],
        [0, 0, 7, 0, 6, 5],
    )


def reference_best_fit(sizes, capacity):
    """Return sorted bin loads from a naive best fit that scans all bins for each item."""
    loads = []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def get_sequence_lengths(packed):
    return sorted(
        row[1] for row in packed.groupBy("sequence_id").sum("length").collect()
    )


def test_tie_break_prefers_first_piece_and_most_recently_used_bin(spark):
    pieces = create_local_df(
        spark, enumerate([4, 6, 6, 4]), "n int, length int"
    ).coalesce(1)
    placements = sorted(pack_pieces(pieces, capacity=10).drop("length").collect())
    assert placements == [(0, 2, 6), (1, 1, 0), (2, 2, 0), (3, 1, 6)]


@pytest.mark.parametrize("shortest", [1, 400])
def test_multilevel_packing_approximates_global_best_fit(spark, shortest):
    rng = random.Random(0)
    lengths = [rng.randint(shortest, 999) for _ in range(3000)]
    reference_loads = reference_best_fit(sorted(lengths, reverse=True), 1000)
    pieces = make_pieces_df(spark, lengths)
    assert get_sequence_lengths(pack_pieces(pieces, capacity=1000)) == reference_loads
    loads = get_sequence_lengths(
        pack_pieces(pieces, capacity=1000, full=1, group_size=200, fan_in=2)
    )
    assert sum(loads) == sum(lengths) and loads[-1] <= 1000 < loads[0] + loads[1]
    assert len(loads) <= 1.03 * len(reference_loads)


def test_job_packs_all_tokens_near_optimally(spark, corpus_dir, corpus_texts):
    packed = jobs.packed_pieces(spark, corpus_dir).collect()
    pieces = expected_pieces(corpus_texts.items(), 2048)
    assert_rows_equal(
        [row[:5] for row in packed], [(*row, zlib.crc32(ids)) for *row, ids in pieces]
    )
    min_sequences = math.ceil(sum(row.length for row in packed) / 2048)
    assert count_valid_sequences(packed, 2048) <= 1.005 * min_sequences


def test_edge_case_rows_round_trip_through_sequences(spark, encoder):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "a " * 63), (20, "a " * 64)]
    pieces = split_into_pieces(documents(spark, rows), encoder, capacity=64)
    packed = pack_pieces(pieces, capacity=64, group_size=50, fan_in=3)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_rows_equal(unpacked, expected_pieces(rows, 64))
    assert count_valid_sequences(packed.collect(), 64) == len(sequences)


def test_underfilled_bins_are_merged_across_levels(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(400)]
    pieces = make_pieces_df(spark, lengths)
    packed = pack_pieces(pieces, capacity=1000, group_size=20, fan_in=4).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert count_valid_sequences(packed, 1000) <= math.ceil(sum(lengths) / 1000) + 1


def test_unmergeable_bins_are_preserved(spark):
    packed = pack_pieces(
        make_pieces_df(spark, [6] * 200), capacity=10, group_size=40, fan_in=5
    )
    assert count_valid_sequences(packed.collect(), 10) == 200


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(make_pieces_df(spark, [length]), capacity=10)


def test_empty_input(no_documents, encoder):
    assert pack_pieces(split_into_pieces(no_documents, encoder)).isEmpty()
