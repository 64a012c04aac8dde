import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tillflow.storage.scratch import materialize

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}
PASSAGE = "which of these ten words will the model have seen before"


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, table, data_dir):
    def make_text(topic, num_sentences=200):
        return " ".join(
            f"the {topic}{i} is in the {topic}." for i in range(num_sentences)
        )

    texts = {
        1: make_text("garden"),
        2: make_text("garden").replace(" ", "\n "),
        3: make_text("garden").upper(),
        4: make_text("kitchen") + " " + PASSAGE,
        5: make_text("library", 30_000),
        6: None,
        7: "",
        8: "12345 !!!",
    }
    rows = [(doc_id, text, "en", None, None) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (9, "καλημέρα κόσμε " * 50, None, "web", 0),
        (10, make_text("harbour"), None, "web", 0),
    ]
    rows += [(None, make_text("station"), "en", "web", 0)]
    docs = input_docs = table(rows, **COLUMNS)
    expected_ids_by_stage = [
        [-1, 1, 1, 2, 3, 4, 5, 10],
        [1, 3, 4, 5, 10],
        [1, 4, 5, 10],
        [1, 5, 10],
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes, name
        assert (
            sorted(row.doc_id for row in docs.select("doc_id").fillna(-1).collect())
            == expected
        ), name

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {1, 5, 10}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    pq.write_table(pa.schema(COLUMNS).empty_table(), f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_packs_most_sample_documents_without_truncation(spark, sample_dir):
    packed = (
        corpus_pipeline.run(spark, sample_dir("0.001"))
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert 140 < len(packed) < 200 and all(row.doc_tokens == row[2] for row in packed)
