"""Tests for PII redaction. All addresses, numbers and names are synthetic."""

import random
import re
from hashlib import sha256
from math import log

from tests.support.comparison import assert_same_rows
from tillflow.llm import jobs
from tillflow.llm.pii import sanitise


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


def find_entity_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_entities_match_reference_regexes_on_adversarial_text(documents):
    fragments = [
        *"@@..--+ _()0179a",
        "é",
        "🙂",
        "\n",
        "x@y.z",
        "255",
        "256",
        "0007",
        "1.2.3",
        "+44 ",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(6)
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=25)) for _ in range(1500)),
    ]
    actual = sanitise(documents(enumerate(texts))).collect()
    assert {span.kind for row in actual for span in row.spans} >= set(REFERENCE_RULES)
    for row in actual:
        spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "term"
        ]
        assert sorted(spans) == sorted(find_entity_spans(texts[row.doc_id])), texts[
            row.doc_id
        ]


def test_generalises_or_removes_identifying_terms(documents):
    background = [
        (doc_id, f"the head of the harbour wrote note {doc_id} to us")
        for doc_id in range(10, 300)
    ]
    rows = [
        (1, "🙂 Quillon of Harrowgate wrote to q@mail.test"),
        (
            2,
            "note to Q@mail.test: the head of Harrowgate, Quillon. "
            + "the " * 20
            + "QUILLON",
        ),
        *[(3, "Zebedee wrote to z@mail.test")] * 2,
    ]
    actual = sanitise(documents(rows + background), min_texts=2)
    assert_same_rows(
        actual.select("doc_id", "text"),
        [
            (1, "🙂  of har* wrote to [EMAIL]"),
            (2, "note to [EMAIL]: the head of har*, . " + "the " * 20),
            *[(3, "Zebedee wrote to [EMAIL]")] * 2,
            *background,
        ],
    )
    spans = [(2, 9, "term", ""), (13, 23, "term", "har*"), (33, 44, "email", "[EMAIL]")]
    assert_same_rows(actual.where("doc_id = 1").select("spans"), [(spans,)])


def test_redacts_name_cooccurring_with_single_entity_by_default(documents):
    rows = [
        (0, "ask Zebedee at z@mail.test"),
        *((doc_id, "ask at the zebra house") for doc_id in range(1, 50)),
    ]
    assert (
        sanitise(documents(rows)).where("doc_id = 0").first().text
        == "ask zeb* at [EMAIL]"
    )


def test_redacts_name_regardless_of_distance_from_entity(documents):
    body = "we wrote to you " * 10
    rows = [
        (0, f"Zebedee {body}z@mail.test"),
        (1, "Quillon q@mail.test"),
        (2, f"q@mail.test {body}Quillon"),
    ]
    rows += [(doc_id, f"{body}quite a zebra") for doc_id in range(3, 50)]
    assert_same_rows(
        sanitise(documents(rows)).where("doc_id < 3").select("doc_id", "text"),
        [(0, f"zeb* {body}[EMAIL]"), (1, "qui* [EMAIL]"), (2, f"[EMAIL] {body}qui*")],
    )


def test_sanitised_terms_match_brute_force(documents):
    rng = random.Random(5)
    words = [[f"w{int(rng.paretovariate(0.5))}" for _ in range(40)] for _ in range(200)]
    emails = [
        [f"u{int(rng.paretovariate(0.4))}@mail.test" for _ in range(rng.randrange(4))]
        for _ in range(200)
    ]
    docs = [*zip(words, emails), *zip(words[:20], emails)]

    def is_disclosure_risk(word, email):
        email_lists = [
            doc_emails for doc_words, doc_emails in docs if word in doc_words
        ]
        self_information = log(
            len(docs) / sum(email in doc_emails for _, doc_emails in docs)
        )
        return (
            1
            + log(
                sum(email in doc_emails for doc_emails in email_lists)
                / len(email_lists)
            )
            / self_information
            > 0.8
        )

    expected = [
        (doc_id, word)
        for doc_id, (doc_words, doc_emails) in enumerate(docs)
        for word in doc_words
        if any(is_disclosure_risk(word, email) for email in doc_emails)
    ]
    texts = [" ".join(doc_words + doc_emails) for doc_words, doc_emails in docs]
    actual = [
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in sanitise(documents(enumerate(texts))).collect()
        for span in row.spans
        if span.kind == "term"
    ]
    assert len(actual) == len(expected) > 0
    assert_same_rows(actual, expected)


def test_redacts_cardholder_name_despite_unrelated_numbers(documents):
    rows = [(0, "Zebedee Quillon, age 42, card 4111 1111 1111 1111")]
    rows += [(doc_id, "quite a zebra card, age 42") for doc_id in range(1, 50)]
    assert (
        sanitise(documents(rows)).where("doc_id = 0").first().text
        == "zeb* qui*, age 42, card [CARD]"
    )


def test_term_overlapping_entity_leaves_only_placeholder(documents):
    rows = [
        (0, "Zebedee4111111111111111"),
        (1, "5555555555554444Quillon"),
        (2, "+1 555 010 0199Harrowgate"),
    ]
    rows += [(doc_id, "zebra 5550 0190") for doc_id in range(3, 50)]
    actual = sanitise(documents(rows)).where("doc_id < 3")
    assert_same_rows(
        actual.select("doc_id", "text"), [(0, "[CARD]"), (1, "[CARD]"), (2, "[PHONE]")]
    )


def test_handles_edge_case_rows(documents):
    repetitive_text = f"{'a' * 300_000} @ {'1 ' * 100_000}x {'7' * 300_000}.1"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "ring +1 (555) 010-0199.", "ring [PHONE]."),
        (3, "me@10.0.0.1 or +10.20.30.40 55", "[EMAIL] or [PHONE]"),
        (4, f"{repetitive_text} b@c{'.d' * 100_000}", f"{repetitive_text} [EMAIL]"),
        (
            5,
            "".join(f"é u{i}@mail.test " for i in range(20_000)),
            "é [EMAIL] " * 20_000,
        ),
    ]
    actual = sanitise(
        documents((doc_id, text) for doc_id, text, _ in cases), min_texts=2
    )
    assert_same_rows(
        actual.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases],
    )


def test_redacts_all_names_in_long_contact_list(documents):
    contact_list = "".join(f"name{i}x u@m{i}.test\n" for i in range(20_000))
    rows = [(0, contact_list), *((doc_id, "a name") for doc_id in range(1, 50))]
    actual = sanitise(documents(rows)).where("doc_id = 0").select("text")
    assert actual.first().text == "nam* [EMAIL]\n" * 20_000


def test_empty_input_returns_no_rows(documents):
    assert sanitise(documents([])).collect() == []


def test_sample_data_matches_reference_regexes(spark, sample_dir, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    actual = jobs.personal_data(spark, sample_dir()).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = find_entity_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind) for kind in REFERENCE_RULES
        )
