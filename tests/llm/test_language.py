import random

import numpy as np
import pytest

from tillflow.llm import jobs
from tillflow.llm.language import fit_language_model, predict_language

# Synthetic languages. The second is written in two scripts.
SYLLABLES = {
    "open": ["ka", "mi", "to", "nu", "la"],
    "latin": ["str", "ech", "olf", "urg"],
    "cyrillic": ["жи", "до", "ры"],
}
LANGUAGE_BY_STYLE = {"open": "aa", "latin": "bb", "cyrillic": "bb"}


def generate_text(style, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[style], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def collect_predictions(docs, model):
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", predict_language("text", model)).collect()
        )
    ]


@pytest.fixture(scope="module")
def examples(table):
    rows = [
        (generate_text(style, 40, seed), lang)
        for style, lang in LANGUAGE_BY_STYLE.items()
        for seed in range(60)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "aa"),
        ("123", "digits"),
        (generate_text("open", 9), None),
        *rows[:1] * 100,
    ]
    return table(rows + edge_cases, text="string", lang="string")


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, clusters=3, sample_size=50)


def test_language_has_centroid_per_script(documents, examples, model):
    assert set(model.languages) == {"aa", "bb"} and np.allclose(
        np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4
    )
    docs = documents(
        enumerate(generate_text(style, 80, seed=999) for style in LANGUAGE_BY_STYLE)
    )
    predictions = collect_predictions(docs, model)
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for lang in LANGUAGE_BY_STYLE.values()
    ]
    baseline = collect_predictions(
        docs, fit_language_model(examples, clusters=1, sample_size=50)
    )
    assert all(
        single.score < multi.score <= 1
        for single, multi in zip(baseline[1:], predictions[1:])
    )


def test_length_and_case_do_not_cause_rejection(documents, model):
    texts = [
        "kami",
        generate_text("open", 5).upper(),
        generate_text("open", 300_000),
        "kami",
    ]
    assert {
        (row.lang, row.rejected)
        for row in collect_predictions(documents(enumerate(texts)), model)
    } == {("aa", False)}


def test_texts_without_letters_are_undetermined_and_unknown_languages_rejected(
    documents, model
):
    predictions = collect_predictions(
        documents(enumerate([None, "", "12 + 3 ́🙂", "καλημέρα κόσμε", "語"])), model
    )
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert all(row.lang in ("aa", "bb") and row.rejected for row in predictions[3:])


def test_handles_empty_training_and_prediction_inputs(documents, table, model):
    empty_model = fit_language_model(table([], text="string", lang="string"))
    assert collect_predictions(documents([(1, "word"), (2, "")]), empty_model) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert collect_predictions(documents([]), model) == []


def test_predicts_languages_of_held_out_sample_data(spark, sample_dir, sample_rows):
    languages = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    high_quality_ids = {
        row["doc_id"] for row in sample_rows("labels") if row["quality"]
    }
    predictions = jobs.document_languages(spark, sample_dir()).collect()
    assert len(predictions) == len(languages)
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert not any(
        row.rejected for row in predictions if row.doc_id in high_quality_ids
    )


def test_duplicates_do_not_exclude_languages_from_training_sample(table):
    rows = [
        ("en", "the cat sat on the mat"),
        ("de", "die katze sitzt"),
        *[("de", "der hund schläft")] * 5000,
    ]
    model = fit_language_model(
        table(rows, lang="string", text="string"), clusters=2, sample_size=10
    )
    assert model.languages == ["de", "de", "en"]
