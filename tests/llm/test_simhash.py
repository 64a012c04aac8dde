import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.support.comparison import assert_same_rows
from tillflow.llm import jobs
from tillflow.llm.simhash import build_block_masks, find_near_duplicates


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_near_duplicates(rows, max_distance=3):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array([doc_id for doc_id, _ in rows])
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return [doc_id for doc_id, _ in rows], fingerprints, labels.tolist()


def test_any_three_bit_flips_leave_at_least_one_key_unchanged():
    masks = build_block_masks(max_distance=3, key_blocks=3)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "key_blocks", "bucket_limit"),
    [(3, 3, 4096), (3, 1, 16), (2, 2, 8), (0, 1, 2)],
)
def test_edge_cases_match_brute_force_regardless_of_bucketing(
    documents, distance, key_blocks, bucket_limit
):
    rng = random.Random(7)
    base_words = [f"w{i}" for i in range(200)]
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a\xa0b c",
        "a b",
        "a\tb",
        "a b c d",
        "long text " * 100_000,
    ]
    texts += [
        " ".join(
            rng.choice(base_words) if rng.random() < 0.012 else word
            for word in base_words
        )
        for _ in range(500)
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    rows += rows[:20]
    ids, fingerprints, labels = brute_force_near_duplicates(rows, distance)
    assert 20 < len(set(labels)) < len(set(ids))
    actual = find_near_duplicates(
        documents([*rows, (None, "one")]), 3, distance, key_blocks, bucket_limit
    )
    assert_same_rows(
        actual, list(zip(ids, fingerprints.view(np.int64).tolist(), labels))
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).count() == 0


def test_sample_data_matches_brute_force(spark, sample_dir, sample_rows):
    ids, fingerprints, labels = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )
    expected = list(
        zip(ids, (f"{value:016x}" for value in fingerprints.tolist()), labels)
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, sample_dir()), expected)
