"""Classify URLs as allowed or blocked using curated rules, falling back to mined association rules.

Level-wise frequent-pattern mining finds the combinations of URL tokens associated with each verdict in labelled
data. Rules that meet the support and confidence thresholds go into an inverted index keyed by their rarest token,
so each URL is compared only with the candidate rules indexed under its own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.llm.spans import ascii_lower
from tillflow.llm.tables import text_or_empty
from tillflow.operators.joins import broadcast_if_small, join_dimension
from tillflow.operators.schemas import create_literal_df, union_all
from tillflow.storage.scratch import materialize

VERDICTS = ALLOW, BLOCK = "allow", "block"
# Capture groups: host, path and query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
RULE_SCHEMA = "tokens array<string>, verdict string, support double, confidence double"


@dataclass(frozen=True)
class CuratedRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def match_curated(pages: DataFrame, rules: Sequence[CuratedRule]) -> DataFrame:
    """Return each page's `page_id`, `url`, `host`, `path`, and longest matching `rule` and `verdict` (null if none).

    Block rules win ties on length. A null URL is treated as empty, and a URL without `://` has no host or path.
    """
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name)
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(is_match, rule_struct).otherwise(best_match)
    return (
        pages.select("page_id", text_or_empty("url").alias("url"))
        .withColumns(
            {"host": ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
        )
        .withColumn("curated", best_match)
        .select("page_id", "url", "host", "path", "curated.*")
    )


def tokenize_url() -> Column:
    """Split the `url` column into distinct lowercase tokens, each prefixed with `host:`, `path:` or `query:`."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(group)), lit(TOKEN_PATTERN), 0
        )
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_distinct(
        concat(
            tokenize_part("host:", 1),
            tokenize_part("path:", 2),
            tokenize_part("query:", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.0,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules from `url` and `verdict` rows, returning `tokens`, `verdict`, `support` and `confidence`.

    A rule has at most `max_tokens` tokens, rarest first, and must hold for at least `min_urls` URLs. It is pruned if
    a subset of its tokens predicts the verdict with at least the same confidence. Mining is exhaustive regardless of
    the number of URLs or tokens per URL. To keep only common rules, set `min_support`: the minimum fraction of URLs
    with the rule's verdict that it must match. The returned `support` is instead a fraction of all URLs.

    Input rows are deduplicated. Rows with a null URL or a verdict other than allow or block are ignored.
    """
    valid_urls = labelled_urls.select("url", "verdict").where(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    indicators = {
        verdict: (col("verdict") == verdict).cast("long") for verdict in VERDICTS
    }
    examples = _add_basket_ids(valid_urls.distinct().withColumns(indicators))
    verdict_counts = examples.agg(*_sum_verdict_counts()).fillna(0).first()
    total = sum(verdict_counts)
    if total < min_urls:
        return create_literal_df(labelled_urls.sparkSession, [], RULE_SCHEMA)

    min_counts = {
        verdict: max(min_urls, min_support * verdict_counts[verdict])
        for verdict in VERDICTS
    }
    is_supported = {
        verdict: col(verdict) >= min_counts[verdict] for verdict in VERDICTS
    }
    patterns = _mine_frequent_patterns(
        examples, is_supported[ALLOW] | is_supported[BLOCK], max_tokens
    )
    rules = [
        patterns.where(is_supported[verdict]).select(
            "tokens",
            lit(verdict).alias("verdict"),
            (col(verdict) / total).alias("support"),
            (col(verdict) / col("fitted")).alias("confidence"),
        )
        for verdict in VERDICTS
    ]
    confident_rules = materialize(
        union_all(rules).where(col("confidence") >= min_confidence)
    )
    return materialize(_prune_redundant_rules(confident_rules, max_tokens))


def classify_urls(
    pages: DataFrame,
    curated_rules: Sequence[CuratedRule],
    mined_rules: DataFrame,
    is_spam: Column | None = None,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, curated `rule`, `verdict` and supporting `mined_rule`.

    Curated rules take precedence. Next, a URL is blocked if the `is_spam` predicate on the `url` column is true, even
    if its site is too small to yield a mined rule. Otherwise the highest-confidence mined rule applies, with ties
    broken by support and then in favour of blocking. Unmatched, null and malformed URLs are allowed.
    Null ids and duplicate rows are preserved, extra columns are ignored, and empty input gives empty output.
    """
    curated_matches = match_curated(pages, curated_rules)
    unmatched_urls = curated_matches.where(col("rule").isNull()).select(
        "url", tokenize_url().alias("present")
    )
    priority = struct("confidence", "support", "verdict", "tokens")
    best_rules = (
        _match_mined_rules(unmatched_urls, mined_rules)
        .groupBy("url")
        .agg(F.max(priority).alias("mined"))
    )
    spam_verdict = lit(None) if is_spam is None else when(is_spam, BLOCK)
    verdict = coalesce("verdict", spam_verdict, "mined.verdict", lit(ALLOW))
    return join_dimension(curated_matches, best_rules, "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        when(col("mined.verdict") == verdict, array_join("mined.tokens", " ")).alias(
            "mined_rule"
        ),
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract("url", URL_PARTS_PATTERN, group)


def _add_basket_ids(baskets: DataFrame) -> DataFrame:
    return materialize(baskets.withColumn("basket", monotonically_increasing_id()))


def _sum_verdict_counts() -> list[Column]:
    return [F.sum(verdict).alias(verdict) for verdict in VERDICTS]


def _mine_frequent_patterns(
    examples: DataFrame, is_frequent: Column, max_tokens: int
) -> DataFrame:
    """Return frequent combinations of `tokens` with their matching URL counts, in total (`fitted`) and per verdict.

    A pattern is not extended if all its URLs share a verdict, or if a subset of it matches exactly the same URLs.
    In both cases, any longer rule would have a subset with the same confidence.
    """
    null_count = lit(None).cast("long")
    occurrences = examples.select(
        "basket", *VERDICTS, explode(tokenize_url()).alias("token")
    ).withColumns(
        {"tokens": array("token"), "with_token": null_count, "with_part": null_count}
    )
    levels = []
    for _ in range(max_tokens):
        if levels:
            occurrences = _extend_patterns(
                occurrences, levels[-1].where(least(*VERDICTS) > 0)
            )
        counts = (
            occurrences.groupBy("tokens", "with_part")
            .agg(*_sum_verdict_counts())
            .withColumn("fitted", col(ALLOW) + col(BLOCK))
        )
        is_more_selective = ~col("fitted").eqNullSafe(col("with_part"))
        levels.append(
            materialize(counts.where(is_frequent & is_more_selective).drop("with_part"))
        )
    return union_all(levels)


def _extend_patterns(occurrences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Generate the next level's occurrences by pairing, per basket, `patterns` that differ only in their last token.

    Tokens are ordered by URL count (`with_token`). Baskets with the same prefix and extensions are merged first.
    """
    extension = struct(
        coalesce("with_token", "fitted").alias("with_token"), "token", "fitted"
    )
    branches = _add_basket_ids(
        join_dimension(
            occurrences, patterns.select("tokens", "fitted"), "tokens", "inner"
        )
        .groupBy(
            "basket", *VERDICTS, array_remove("tokens", col("token")).alias("prefix")
        )
        .agg(sort_array(collect_list(extension)).alias("steps"))
        .where(F.size("steps") > 1)
        .groupBy("prefix", "steps")
        .agg(*_sum_verdict_counts())
    )
    suffix = F.slice("steps", col("place") + 2, F.size("steps"))
    pairs = branches.select(
        "*", posexplode("steps").alias("place", "first")
    ).withColumn("second", explode(suffix))
    return pairs.select(
        "basket",
        *VERDICTS,
        "second.token",
        "second.with_token",
        concat("prefix", array("first.token", "second.token")).alias("tokens"),
        least("first.fitted", "second.fitted").alias("with_part"),
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to the rules whose tokens are all in `present`, using each rule's first token as the join key."""
    index = broadcast_if_small(rules.withColumn("key", col("tokens")[0]), rules.count())
    candidates = urls.withColumn("key", explode_outer("present")).join(index, "key")
    return candidates.where(F.size(array_except("tokens", "present")) == 0)


def _prune_redundant_rules(rules: DataFrame, max_tokens: int) -> DataFrame:
    index_sets = [
        indices
        for size in range(max_tokens)
        for indices in combinations(range(max_tokens), size)
    ]
    subsets = array(
        *(
            array_compact(array(*(get("tokens", i) for i in indices)))
            for indices in index_sets
        )
    )
    subset_rules = rules.select(
        col("tokens").alias("part"),
        "verdict",
        col("confidence").alias("part_confidence"),
    )
    redundant_rules = (
        rules.withColumn("part", explode(subsets))
        .join(subset_rules, ["part", "verdict"])
        .where(
            (F.size("part") < F.size("tokens"))
            & (col("part_confidence") >= col("confidence"))
        )
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")
