import random
import re

import pytest
from pyspark.sql.functions import lit, sequence

from tests.support.comparison import assert_same_rows, run_sql
from tillflow.llm import decontamination, jobs, jobs_sql
from tillflow.llm.decontamination import find_contamination, winnow


@pytest.fixture
def benchmark_of(table):
    return lambda rows: table(rows, item_id="int64", text="string")


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    widths = set(map(len, ngram_index))
    for doc_id, text in set(rows):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("gram", "broadcast_bytes"), [(5, 1 << 26), (2, -1), (10, 1 << 26)]
)
def test_repetitive_and_edge_case_texts_match_brute_force(
    documents, benchmark_of, monkeypatch, gram, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(gram)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = list(
        enumerate(
            [
                None,
                "",
                "?!",
                "Straße",
                "É 語",
                "x y z",
                "a " * 14,
                *map(generate_text, [7, 8, 9, 10, 11, 30]),
            ]
        )
    )
    items += [items[-1], (None, generate_text(12)), (99, items[-1][1])]
    texts = [
        None,
        "",
        "STRAße",
        "STRASSE",
        "é 語",
        "É-語",
        "x y",
        "x y z",
        "a " * 9,
        "a " * 10,
        "a " * 50,
    ]
    rows = [
        *enumerate(texts + [generate_text(rng.randrange(60)) for _ in range(200)]),
        (7, "x y z"),
        (None, "x y z"),
    ]
    actual = find_contamination(documents(rows), benchmark_of(items), gram=gram)
    assert_same_rows(actual, list(brute_force_contamination(rows, items)))


def test_finds_passage_at_end_of_long_text(documents, benchmark_of):
    passage = "one two three four five six seven eight nine ten"
    text = " ".join(map(str, range(300_000))) + " " + passage
    actual = find_contamination(
        documents([(1, text), (2, text[:-1])]),
        benchmark_of([(4, f"zero {passage} eleven")]),
    )
    assert_same_rows(
        actual, [(1, 300_010, list(range(300_000, 300_010)), [4]), (2, 300_010, [], [])]
    )


def test_winnowing_selects_sparse_fingerprints_covering_every_window(spark):
    words_df = spark.range(1).select(
        sequence(lit(1), lit(7000)).cast("array<string>").alias("words")
    )
    positions = [
        row.position
        for row in winnow(words_df, width=10, gram=5).select("position").collect()
    ]
    assert 1800 < len(positions) < 2200
    assert all(
        0 < current - previous <= 6
        for previous, current in zip([-1, *positions], [*positions, 6996])
    )


def test_empty_tables(documents, benchmark_of):
    assert find_contamination(documents([]), benchmark_of([(1, "a b")])).collect() == []
    assert_same_rows(
        find_contamination(documents([(1, "a b")]), benchmark_of([])), [(1, 2, [], [])]
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(jobs_sql.BENCHMARK_CONTAMINATION, sample_dir())
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(jobs.benchmark_contamination(spark, sample_dir()), expected)
