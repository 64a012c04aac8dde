import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.comparison import assert_same_rows, run_sql
from tillflow.llm import jobs, jobs_sql
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.radix_trie import RadixTrie

KEYS = st.text("ab\0", max_size=6).map(str.encode)


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@settings(database=None)
@given(st.lists(st.tuples(KEYS, st.integers(-9, 9))), KEYS.filter(len))
def test_trie_spills_all_keys_outside_retained_prefix(entries, prefix):
    trie, expected = RadixTrie(), defaultdict(list)
    for key, doc_id in entries:
        trie.insert(key, doc_id, holder=doc_id)
        expected[key].append(doc_id)
    for retained_prefix, has_prefix in ((prefix, False), (None, True)):
        assert [
            (key, entry.owner, entry.rows, list(entry.holders))
            for key, entry in trie.spill(retained_prefix)
        ] == [
            (key, min(ids), len(ids), ids)
            for key, ids in sorted(expected.items())
            if key.startswith(prefix) == has_prefix
        ]


@pytest.mark.parametrize("trie_bytes", [1, 5000, 1 << 25])
def test_edge_cases_match_brute_force_at_any_memory_limit(documents, trie_bytes):
    rng = random.Random(3)
    long_text = "wörd " * 500_000
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a\xa0b",
        "a\x1cb",
        long_text,
        long_text.replace(" ", "\r\n"),
        long_text + "!",
    ]
    texts += ["hot copy"] * 300 + [
        "".join(rng.choices("ab \t\n\x0b\x0c\r", k=5)) for _ in range(600)
    ]
    rows = [
        *zip(rng.sample(range(-999, 999), len(texts)), texts),
        *[(5000, "repeated row")] * 4,
        (5000, "same id"),
    ]
    assert_same_rows(
        find_exact_duplicates(documents([*rows, (None, "hot copy")]), trie_bytes),
        brute_force_duplicates(rows),
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).count() == 0


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, sample_dir()),
        run_sql(jobs_sql.EXACT_DUPLICATES, sample_dir()),
    )
