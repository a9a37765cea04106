"""Tests that tiered packing preserves all tokens, fills windows and balances training steps."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortline.llm import jobs
from cohortline.llm.packing import assemble_sequences
from cohortline.llm.tiered_packing import (
    TIERS,
    assemble_steps,
    balance_steps,
    pack_in_tiers,
    plan_windows,
)
from cohortline.llm.tokenizing import load_encoder
from cohortline.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.tokens import count_valid_sequences, library
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(jobs.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    encode = library(jobs.BYTE_LEVEL_TOKENIZER)
    return lambda text: [*encode(text or ""), 1]


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def get_planned_lengths(plan):
    return [(tier, [span.length for span in window]) for tier, window in plan]


def test_long_windows_are_filled_from_shorter_tiers_and_remaining_texts_keep_their_tier():
    plan = plan_windows([13, 6, 6, 4, 3, 2, 2, 1], [4, 16])
    assert get_planned_lengths(plan) == [
        (16, [13, 3]),
        (16, [6, 6, 4]),
        (4, [2, 2]),
        (4, [1]),
    ]


def test_prefers_exact_fit_pair_over_single_longer_filler():
    assert get_planned_lengths(plan_windows([11, 4, 3, 2], [4, 16])) == [
        (16, [11, 3, 2]),
        (4, [4]),
    ]


def test_splits_long_text_when_no_fillers_exist_and_breaks_ties_by_input_order():
    assert plan_windows([6, 6, 6], [2, 8]) == [
        (8, [(6, 0, 0), (2, 1, 0)]),
        (8, [(6, 2, 0), (2, 1, 2)]),
        (2, [(2, 1, 4)]),
    ]


@given(
    st.lists(st.integers(1, 70), max_size=40), st.sets(st.integers(1, 32), min_size=1)
)
def test_plan_assigns_each_token_once_and_fills_all_but_last_window(lengths, tiers):
    plan = plan_windows(lengths, sorted(tiers))
    assigned = [
        (s.text, s.start + n)
        for _, window in plan
        for s in window
        for n in range(s.length)
    ]
    assert sorted(assigned) == [
        (text_index, n) for text_index, size in enumerate(lengths) for n in range(size)
    ]
    padding = [tier - sum(window) for tier, window in get_planned_lengths(plan)]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_plan_splits_few_texts_and_uses_every_tier():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(5.5, 1.1))) for _ in range(4000)]
    plan = plan_windows(lengths, TIERS)
    assert sum(len(window) for _, window in plan) < 1.1 * len(lengths)
    assert {tier for tier, _ in plan} == set(TIERS)


def test_job_packs_all_tokens_with_less_than_one_sequence_of_padding(
    spark, corpus_dir, corpus_texts, ids_of
):
    pieces = jobs.tiered_pieces(spark, corpus_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    assert pieces_by_doc.keys() == corpus_texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids, start = ids_of(corpus_texts[doc_id]), 0
        for piece in doc_pieces:
            checksum = zlib.crc32(encode_token_ids(ids[start : start + piece.length]))
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (
                start,
                checksum,
                len(ids),
            )
            start += piece.length
        assert start == len(ids)
    window_sizes = {piece.sequence_id: piece.tier for piece in pieces}
    assert count_valid_sequences(pieces, 2048) == len(window_sizes)
    assert sum(window_sizes.values()) - sum(piece.length for piece in pieces) < 2048


def test_edge_case_rows_round_trip_through_multiple_pools_and_levels(
    spark, encoder, ids_of, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "a " * 63), (None, None)]
    rows += [(100 + n, generate_text(n, n)) for n in range(30)]
    docs = documents(spark, rows, 7)
    packed = pack_in_tiers(docs, encoder, tiers=[64, 8], end_id=1, pool_tokens=128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    pieces = packed.collect()
    unpacked = [
        (
            piece.doc_id,
            piece.start + n,
            piece.doc_tokens,
            sequences[piece.sequence_id][4 * pos : 4 * pos + 4],
        )
        for piece in pieces
        for n, pos in enumerate(range(piece.offset, piece.offset + piece.length))
    ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, n, len(ids), encode_token_ids([token_id]))
        for doc_id, ids in encoded
        for n, token_id in enumerate(ids)
    ]
    assert_rows_equal(unpacked, expected)
    assert count_valid_sequences(pieces, 64) == len(sequences)
    assert all(
        len(sequences[piece.sequence_id]) == 4 * (piece.tier - piece.padding)
        for piece in pieces
    )
    assert len({piece.sequence_id for piece in pieces if piece.padding}) <= 1


def test_steps_use_single_tier_and_balance_load_across_devices(spark):
    rng, pieces = random.Random(0), []
    for sequence_id in range(2001):
        tier = rng.choice([16, 64])
        split_point = rng.choice([tier // 2, rng.randrange(1, tier)])
        pieces += [
            (sequence_id, tier, split_point),
            (sequence_id, tier, tier - split_point),
        ]
    pieces_df = create_local_df(
        spark, pieces, "sequence_id long, tier long, length long"
    )
    tiers = {sequence_id: tier for sequence_id, tier, _ in pieces}
    steps = defaultdict(list)
    for row in balance_steps(pieces_df, devices=4, device_tokens=64).collect():
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps)))
    assert sorted(row.sequence_id for step in steps.values() for row in step) == sorted(
        tiers
    )
    incomplete_steps = idle_cost = compute_cost = 0
    for step in steps.values():
        (tier,) = {tiers[row.sequence_id] for row in step}
        loads = [
            sum(row.attention for row in step if row.device == device)
            for device in range(4)
        ]
        incomplete_steps += Counter(row.device for row in step) != dict.fromkeys(
            range(4), 64 // tier
        )
        idle_cost = idle_cost + 4 * max(loads) - sum(loads)
        compute_cost = compute_cost + sum(loads)
    assert incomplete_steps <= 2
    assert idle_cost < 0.01 * compute_cost
    assert len({tiers[steps[step][0].sequence_id] for step in range(10)}) == 2


def test_assemble_steps_orders_sequences_per_device_and_excludes_padding_from_segments(
    spark,
):
    rows = [
        (7, 4, 0, 0, None, [5]),
        (7, 4, 0, 1, 1, [6, 7, 8]),
        (3, 4, 2, 0, 2, [70000, 1]),
    ]
    rows += [(5, 4, 0, 0, 2, [2, 2, 2, 2]), (9, 8, 0, 0, 2, [*range(8)])]
    pieces = create_local_df(
        spark,
        [
            (*placement, len(ids), encode_token_ids(ids), "clash")
            for *placement, ids in rows
        ],
        "sequence_id long, tier long, padding long, offset long, doc_id long, length long, "
        "ids binary, step string",
    )
    assignments = [(3, 1, 0), (7, 1, 0), (5, 1, 1), (9, 0, 0)]
    schedule = create_local_df(
        spark, assignments, "sequence_id long, step long, device int"
    )
    assert sorted(assemble_steps(pieces, schedule, pad_id=300).collect()) == [
        (0, 0, 8, encode_token_ids([*range(8)]), [(2, 0, 8)]),
        (
            1,
            0,
            4,
            encode_token_ids([70000, 1, 300, 300, 5, 6, 7, 8]),
            [(2, 0, 2), (None, 4, 1), (1, 5, 3)],
        ),
        (1, 1, 4, encode_token_ids([2, 2, 2, 2]), [(2, 0, 4)]),
    ]


def test_rejects_zero_length_tier(no_documents, encoder):
    with pytest.raises(ValueError, match="at least one id"):
        pack_in_tiers(no_documents, encoder, tiers=[0, 8])


def test_empty_input(no_documents, encoder):
    packed = pack_in_tiers(no_documents, encoder)
    assert packed.isEmpty() and balance_steps(packed).isEmpty()
    assert assemble_steps(packed, balance_steps(packed)).isEmpty()
