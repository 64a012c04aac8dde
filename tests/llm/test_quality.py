import numpy as np

from tillflow.llm import jobs
from tillflow.llm.additive_model import fit_additive_model
from tillflow.llm.quality import fit_quality_model, quality_score


def make_clean_text(variant):
    return " ".join(
        f"Sentence {word} tells a little more."
        for word in ("one", "two", "six", "ten")[: 1 + variant % 4]
    )


def make_spam_text(variant):
    return "BUY!!! $$$ ### " * (2 + variant % 9)


def test_pairwise_interaction_learns_xor_but_main_effects_do_not():
    features = np.random.default_rng(4).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def accuracy(model):
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    interaction_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert (1, 3) in interaction_model.tables and accuracy(interaction_model) > 0.93
    assert accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0)) < 0.6


def test_training_and_scoring_handle_edge_case_rows(documents, table):
    rows = [
        (doc_id, make_clean_text(doc_id // 2) if doc_id % 2 else make_spam_text(doc_id))
        for doc_id in range(200)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "語\0🙂"),
        (203, make_clean_text(3) * 20_000),
        (None, make_clean_text(1)),
        rows[0],
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(202)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs = documents(rows + edge_cases)
    model = fit_quality_model(
        docs, table(labels, doc_id="int64", label="int64"), sample_size=150
    )
    scored = docs.select("doc_id", quality_score("text", model)).collect()
    scores = dict(scored)
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(200))
    assert scores[200] == scores[201]


def test_scores_are_defined_with_few_or_no_labels(documents, table):
    docs = documents([(1, "Some text.")])

    def fit_and_score(labels):
        model = fit_quality_model(docs, table(labels, doc_id="int64", label="int64"))
        assert documents([]).select(quality_score("text", model)).collect() == []
        return docs.select(quality_score("text", model)).first()[0]

    assert fit_and_score([(1, 0)]) < fit_and_score([]) == 0.5 < fit_and_score([(1, 1)])


def test_predicts_labels_of_held_out_sample_data(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels", "0.1")}
    scored = jobs.quality_scores(spark, sample_dir("0.1")).collect()
    assert len(scored) == 10_000 and all(
        row.predicted == (row.score >= 0.3) for row in scored
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 500 and np.mean(is_correct) > 0.98
