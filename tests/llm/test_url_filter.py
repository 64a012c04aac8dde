"""Tests for URL filtering. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.support.comparison import assert_same_rows
from tillflow.llm import jobs
from tillflow.llm.url_filter import classify_urls, mine_rules


def tokenize_url(url):
    parts = re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups()
    named_parts = zip(("host", "path", "query"), parts)
    return {
        f"{name}:{word}"
        for name, part in named_parts
        for word in re.findall(r"\w+", part)
    }


@pytest.fixture(scope="module")
def examples():
    """Return labelled URLs, blocked only when the host contains `free` and the path contains `prize`."""
    rng = random.Random(9)
    sites = [
        (rng.choice(["free", "news", "shop"]), rng.choice(["prize", "help", "blog"]))
        for _ in range(300)
    ]
    return [
        (
            f"http://{host}.test/{segment}/{i}",
            "block" if (host, segment) == ("free", "prize") else "allow",
        )
        for i, (host, segment) in enumerate(sites)
    ]


@pytest.fixture(scope="module")
def mined(table, examples):
    edge_cases = [
        (None, "block"),
        ("http://x.test/", None),
        ("http://x.test/", "maybe"),
        *examples[:1] * 100,
    ]
    return mine_rules(
        table(examples + edge_cases, url="string", verdict="string"), min_support=0.05
    )


def brute_force_rules(examples, min_count):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in examples:
        for tokens in (
            frozenset(combo)
            for size in (1, 2, 3)
            for combo in combinations(tokenize_url(url), size)
        ):
            itemset_counts[tokens] += 1
            rule_counts[tokens, verdict] += 1
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_count and n / itemset_counts[rule[0]] >= 0.95
    }
    return [
        (
            sorted(tokens),
            verdict,
            rule_counts[tokens, verdict] / len(examples),
            confidence,
        )
        for (tokens, verdict), confidence in confidences.items()
        if not any(
            itemset < tokens
            and label == verdict
            and confidences[itemset, label] >= confidence
            for itemset, label in confidences
        )
    ]


def test_mined_rules_match_brute_force(examples, mined):
    expected = brute_force_rules(examples, 15)
    assert (["host:free", "path:prize"], "block") in [rule[:2] for rule in expected]
    assert_same_rows(
        [(sorted(row.tokens), *row[1:]) for row in mined.collect()], expected
    )


def test_mined_rules_match_brute_force_for_long_urls(table, examples):
    rng = random.Random(4)
    shared_params = [f"s{n}" for n in range(12)]
    optional_params = [f"v{n}" for n in range(10)]
    long_examples = [
        (f"{url}?{'&'.join(shared_params + rng.sample(optional_params, 4))}", verdict)
        for url, verdict in examples
    ]
    expected = brute_force_rules(long_examples, 5)
    assert (["host:free", "path:prize"], "block") in [rule[:2] for rule in expected]
    assert {len(rule[0]) for rule in expected} == {1, 2, 3}
    rules = mine_rules(table(long_examples, url="string", verdict="string")).collect()
    assert len(rules) == len(expected)
    assert_same_rows([(sorted(row.tokens), *row[1:]) for row in rules], expected)


def test_curated_rules_take_precedence_and_edge_case_urls_are_classified(table, mined):
    long_path = "/" + "/".join(f"p{i}" for i in range(30_000))
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?x=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://free.org/prize", "free.org", "/prize", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        (
            "http://Éx.net/to/http://a.com/de/",
            "Éx.net",
            "/to/http://a.com/de/",
            None,
            "allow",
        ),
        ("https://my.FREE.net/win/prize", "my.free.net", "/win/prize", None, "block"),
        (
            f"https://free.net{long_path}/prize",
            "free.net",
            f"{long_path}/prize",
            None,
            "block",
        ),
        ("https://prize.net/free", "prize.net", "/free", None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "a.com/de/", "://")],
    ]
    rows = [*enumerate(cases), (8, cases[8]), (None, cases[8])]
    pages = table(
        [(page_id, case[0]) for page_id, case in rows], page_id="int64", url="string"
    )
    classified = classify_urls(pages, jobs.URL_RULES, mined)
    assert_same_rows(
        classified.drop("mined_rule"), [(page_id, *case[1:]) for page_id, case in rows]
    )


def test_mining_avoids_combinatorial_explosion_on_cooccurring_tokens(table, examples):
    spam_examples = [
        (f"http://spam.test/{'/'.join(f't{n}' for n in range(60))}/{i}", "block")
        for i in range(150)
    ]
    rules = mine_rules(
        table(examples + spam_examples, url="string", verdict="string"),
        min_support=0.05,
    )
    classified = classify_urls(
        table([(1, spam_examples[0][0] + "x")], page_id="int64", url="string"),
        [],
        rules,
    )
    assert classified.first().verdict == "block"


@pytest.mark.parametrize(
    "hot_verdict, settings",
    [("allow", {}), ("allow", {"min_support": 0.05}), ("block", {})],
)
def test_mines_rule_for_rare_spam_host_despite_host_skew(
    table, examples, hot_verdict, settings
):
    rare_examples = [(f"http://pills.test/{i}", "block") for i in range(5)]
    hot_examples = [(f"http://hot.test/{i}", hot_verdict) for i in range(3000)]
    rules = mine_rules(
        table(examples + rare_examples + hot_examples, url="string", verdict="string"),
        **settings,
    )
    classified = classify_urls(
        table([(1, "http://pills.test/new")], page_id="int64", url="string"), [], rules
    ).first()
    assert (classified.verdict, classified.mined_rule) == ("block", "host:pills")


def test_blocks_single_page_spam_host_unless_allowed_by_curated_rule(
    spark, table, tmp_path
):
    urls = [
        "http://free-bets.test/en/",
        "http://casino.org/",
        *(f"http://news.test/en/{n}" for n in range(50)),
    ]
    table(list(enumerate(urls)), page_id="int64", url="string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    blocked = jobs.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    assert_same_rows(blocked.select("page_id", "rule", "mined_rule"), [(0, None, None)])


def test_empty_tables(table, mined):
    empty_rules = mine_rules(table([], url="string", verdict="string"))
    page = table([(1, "http://a.net/")], page_id="int64", url="string")
    assert classify_urls(page, [], empty_rules).first().verdict == "allow"
    assert (
        classify_urls(
            table([], page_id="int64", url="string"), jobs.URL_RULES, mined
        ).collect()
        == []
    )


def test_sample_verdicts_follow_curated_rules_and_otherwise_block_only_spam(
    spark, sample_dir, sample_rows
):
    urls = {row["page_id"]: row["url"] for row in sample_rows("pages", "0.1")}
    classified = jobs.url_verdicts(spark, sample_dir("0.1")).collect()
    assert len(classified) == len(urls)
    for row in classified:
        assert (row.host, row.path) == re.search(
            "://([^/?#]*)([^?#]*)", urls[row.page_id]
        ).groups()
        matching_rules = [
            r
            for r in jobs.URL_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        assert (
            (row.rule, row.verdict) == (longest_match.name, longest_match.verdict)
            if longest_match
            else row.rule is None
        )
    fallback_verdicts = {
        (bool(re.search("casino|bets|pills", row.host)), row.verdict)
        for row in classified
        if row.rule is None
    }
    assert fallback_verdicts == {(True, "block"), (False, "allow")}
