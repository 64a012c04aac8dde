"""Tests for jobs that take caller-supplied exchange rates or a lexicon. The rates and reviews are synthetic."""

from datetime import date

from tests.support.builders import make_staged_file
from tests.support.comparison import assert_same_rows
from tillflow.operators.schemas import create_literal_df
from tillflow.plans import feedback
from tillflow.sources.feeds import INVOICES, REVIEWS


def test_lexicon_sentiment_counts_every_word_occurrence(spark, make_shop):
    reviews = [
        ("A", 5, "GREAT, great; poor"),
        ("A", 1, "greatly"),
        ("A", 3, "poor"),
        (None, None, None),
    ]
    fields = ("review_id", "product_sku", "rating", "body")
    shop = make_shop(
        drop_files=[
            make_staged_file(
                REVIEWS,
                [
                    dict(zip(fields, (str(n), *review)))
                    for n, review in enumerate(reviews)
                ],
            )
        ]
    )
    lexicon_df = create_literal_df(
        spark, [("Great", 1), ("great", 1), ("poor", -1)], "word string, weight int"
    )
    expected = [("A", 3, 1, 1, 0.0, 3.0, 0.5), (None, 1, 0, 0, 0.0, None, None)]
    assert_same_rows(
        feedback.review_sentiment_lexicon(spark, shop, lexicon_df), expected
    )
    assert shop.lake.table("gold/review_scores").read().count() == 4
