import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.support.comparison import assert_same_rows
from tillflow.llm import jobs
from tillflow.llm.packing import assemble_sequences, pack
from tillflow.llm.packing_plan import (
    enumerate_exact_fits,
    non_negative_least_squares,
    plan_bins,
)
from tillflow.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_documents


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validated_sequence_lengths(pieces, window):
    """Assert that sequences have consecutive ids, contiguous pieces and at most `window` tokens; return their lengths."""
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    sequence_lengths = []
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= window
    return sequence_lengths


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    fragments = [
        *"abZ1.,'! ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "'s",
        "'ll",
        "the",
        "é",
        "ß",
        "я",
        "語",
        "🙂",
        "\0",
        "\x1c",
        "\x85",
    ]
    fragments += ["\xa0", " ", "　", "<|endoftext|>", "<|", "|>"]
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = Encoder(read_tokenizer_definition(name))
    for batch_size in (1500, 1, 1500):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(30)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_enumerates_all_exact_fits():
    sizes = [1, 2, 5, 6, 9, 12, 20]
    candidates = (
        combo
        for count in (1, 2, 3)
        for combo in combinations_with_replacement(sizes[::-1], count)
    )
    assert sorted(enumerate_exact_fits(20, sizes, 3)) == sorted(
        combo for combo in candidates if sum(combo) == 20
    )


def test_least_squares_satisfies_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(2).integers(1, 1000, 40))
    slots = np.array(
        [
            (*combo, 0, 0)[:3]
            for combo in enumerate_exact_fits(40, list(range(1, 41)), 3)
        ]
    )
    solution = non_negative_least_squares(slots, histogram)
    matrix = np.stack([np.bincount(row, row > 0, 41) for row in slots], axis=1)
    neg_gradient = matrix.T @ (histogram - matrix @ solution)
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[solution > 0]).max() < 1e-5
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_allocates_exactly_one_slot_per_item(counts):
    slot_counts = Counter()
    for combination, num_bins in plan_bins(np.array([0, *counts]), depth=3).items():
        assert sum(combination) <= len(counts) and num_bins > 0
        for size in combination:
            slot_counts[size] += num_bins
    assert [slot_counts[size + 1] for size in range(len(counts))] == counts


def test_plan_for_billions_of_items_has_low_padding_overhead():
    sizes = np.arange(257)
    histogram = (1e8 * sizes * np.exp(-sizes / 45)).astype(np.int64)
    assert sum(plan_bins(histogram, depth=3).values()) * 256 < 1.005 * (
        histogram @ sizes
    )


@pytest.mark.parametrize("window", [16, 515])
def test_packing_round_trip_preserves_edge_case_documents(documents, ids_of, window):
    texts = [
        None,
        "",
        " ",
        "a" * 5000,
        "Größe 語 " * 3000,
        " the" * (window - 1),
        " the" * window,
        "tie",
        "tie",
    ]
    rows = [*enumerate(texts), (20, "twice"), (20, "twice")]
    packed = pack(
        tokenize_documents(documents([*rows, (None, "no id")]), window, end_id=1),
        window,
    )
    validated_sequence_lengths(packed.collect(), window)

    actual = []
    for sequence in assemble_sequences(packed, window, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.tokens :] == (
            [] if sequence.tokens.bit_count() == 1 else [7] * (window - sequence.tokens)
        )
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, ids[start : start + window])
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    ]
    assert sorted(actual) == sorted(expected)


def test_packing_is_independent_of_partitioning_and_extra_columns(table):
    pieces = table(
        [(n, 0, 1 + n * 37 % 64) for n in range(300)],
        doc_id="int64",
        start="int64",
        length="int64",
    )
    packed = pack(pieces, 64)
    assert (
        packed.columns.count("offset") == 1
        and packed.where("size = 'extra'").count() == 300
    )
    baseline = pack(pieces.select("doc_id", "start", "length").repartition(7), 64)
    assert_same_rows(packed.select(baseline.columns), baseline)


def test_empty_input_returns_no_sequences(documents):
    assert (
        assemble_sequences(
            pack(tokenize_documents(documents([]), 16, end_id=1), 16), 16, pad_id=0
        ).count()
        == 0
    )


def test_packs_sample_data_with_low_padding_overhead(
    spark, sample_dir, sample_rows, ids_of
):
    encoded = {row["doc_id"]: ids_of(row["text"]) for row in sample_rows("documents")}
    pieces = jobs.pack_documents(spark, sample_dir()).collect()
    for piece in pieces:
        ids = encoded[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
    sequence_lengths = validated_sequence_lengths(pieces, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, encoded.values()))
        > 0.985 * 2048 * len(sequence_lengths)
    )
