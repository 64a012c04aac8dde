"""Redact PII, and the terms that could re-identify it, using only built-in Spark functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers, detected by regex. A term
discloses the fraction PMI(entity, term) / IC(entity) of an entity's information (Sánchez and Batet, "C-sanitized:
a privacy model for document redaction and sanitization", 2016). Probabilities are relative document frequencies, and
co-occurrence is counted at the document level. In a document that mentions an entity, a term that exceeds the
disclosure threshold is generalised to its prefix, or removed if the prefix also exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    length,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillflow.functions.columns import ColumnOrName, is_true
from tillflow.llm.spans import split_around_spans
from tillflow.llm.tables import text_or_empty
from tillflow.operators.joins import broadcast_if_small, join_dimension
from tillflow.storage.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
STEM_LENGTH = 3
OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS_TYPE = "array<struct<start: long, end: long, kind: string, replacement: string>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum. `translate` maps a digit to the digit sum of its double."""

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, "12345678", "24681357")
        )

    reversed_digits = split(reverse(_extract_digits(match)), "")
    total = aggregate(
        transform(reversed_digits, apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x.cast("int"),
    )
    return length(_extract_digits(match)).between(16, 19) & (total % 10 == 0)


class EntityKind(NamedTuple):
    """A PII detection rule: `clue` prefilters texts, `is_valid` validates a match, and `identity` canonicalises it."""

    pattern: str
    clue: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# Possessive quantifiers and look-behinds keep the search linear on long runs, and do not change what is matched.
ENTITY_KINDS = {
    "email": EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
        is_valid=isnotnull,
        identity=lower,
    ),
    "ip": EntityKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        clue=lambda text: text.rlike(r"\.[0-9]"),
        is_valid=lambda match: match.rlike(
            rf"^(?>{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}$"
        ),
        identity=lambda match: match,
    ),
    "card": EntityKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        clue=lambda text: text.rlike("[0-9]"),
        is_valid=_is_card_number,
        identity=_extract_digits,
    ),
    "phone": EntityKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=lambda text: text.contains("+"),
        is_valid=lambda match: length(_extract_digits(match)).between(8, 15),
        identity=_extract_digits,
    ),
}


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.8, min_texts: int = 1
) -> DataFrame:
    """Redact PII and return `doc_id`, the sanitised `text` and its `spans` for each row.

    A span has `start` and exclusive `end` in code points of the original text, a `kind` (one of `ENTITY_KINDS`, or
    `term`) and a `replacement`. Matches of one kind are leftmost and do not overlap; those of different kinds may.
    In a text that mentions an entity, every occurrence of a term is sanitised if it discloses more than
    `max_disclosure` of that entity and co-occurs with it in at least `min_texts` distinct texts. The default is one,
    as a name that appears nowhere else in the corpus fully identifies the entity. Texts without entities are unchanged.

    Null text is treated as empty. Null ids and duplicate rows are reported like any other row, other columns are
    ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    pii_texts = materialize(_deduplicate_pii_texts(texts))
    mentions = materialize(_find_mentions(pii_texts))
    disclosive_forms = _find_disclosive_forms(
        texts, pii_texts, _group_entity_cohorts(mentions), max_disclosure, min_texts
    )
    entity_spans = mentions.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    term_spans = _find_term_spans(pii_texts, disclosive_forms)
    edits = _resolve_overlapping_spans(
        term_spans.unionByName(entity_spans.select(term_spans.columns))
    )

    gaps = split_around_spans(
        col("bytes"), col("edits.first_byte"), col("edits.covered")
    )
    redacted_text = array_join(
        zip_with(gaps, "edits.written", lambda gap, repl: concat_ws("", gap, repl)), ""
    )
    originals = texts.select(
        "doc_id", "digest", col("text").cast("binary").alias("bytes")
    )
    return join_dimension(originals, edits, "digest").select(
        "doc_id",
        coalesce(redacted_text, col("bytes").cast("string")).alias("text"),
        coalesce("edits.span", array().cast(SPANS_TYPE)).alias("spans"),
    )


def _extract_matches(text: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _generalise_term(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LENGTH), lit("*"))


def _term_forms(terms: Column) -> Column:
    """Return the distinct lowercased terms and their generalisations."""
    forms = transform(
        array_distinct(terms),
        lambda term: array(lower(term), _generalise_term(lower(term))),
    )
    return array_distinct(flatten(forms))


def _deduplicate_pii_texts(texts: DataFrame) -> DataFrame:
    """Return the distinct texts that mention an entity, with the row count of each in `copies`."""
    has_entity = lit(False)
    for kind in ENTITY_KINDS.values():
        has_entity |= exists(
            when(kind.clue(col("text")), _extract_matches("text", kind.pattern)),
            kind.is_valid,
        )
    return (
        texts.where(has_entity)
        .groupBy("digest", "text")
        .agg(count("*").alias("copies"))
    )


def _extract_occurrences(pattern: str) -> Column:
    """Pair each `match` with the text `before` it, starting from the end of the previous match."""
    return arrays_zip(
        _extract_matches("text", pattern).alias("match"),
        split("text", pattern).alias("before"),
    )


def _with_match_offsets(occurrences: DataFrame) -> DataFrame:
    """Add each match's start and end offsets in code points and bytes, using cumulative lengths within its text."""
    window = (
        Window.partitionBy("digest", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment = concat("before", "match")
    return (
        occurrences.withColumns(
            {"characters": length(segment), "bytes": octet_length(segment)}
        )
        .drop("before")
        .withColumns(
            {
                "end": F.sum("characters").over(window),
                "end_byte": F.sum("bytes").over(window),
            }
        )
        .withColumn("start", col("end") - length("match"))
        .withColumn("first_byte", col("end_byte") - octet_length("match"))
    )


def _find_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return every valid match with its `entity` key and offsets."""
    matches_by_kind = [
        struct(
            lit(name).alias("kind"),
            when(kind.clue(col("text")), _extract_occurrences(kind.pattern)).alias(
                "found"
            ),
        )
        for name, kind in ENTITY_KINDS.items()
    ]
    match = col("match")
    canonical_values = [
        when((col("kind") == name) & kind.is_valid(match), kind.identity(match))
        for name, kind in ENTITY_KINDS.items()
    ]
    candidates = (
        pii_texts.select("digest", "copies", inline(array(*matches_by_kind)))
        .select("digest", "copies", "kind", posexplode("found"))
        .select("digest", "copies", "kind", "pos", "col.*")
        .where(match.isNotNull())
        .withColumn("entity", concat("kind", lit(":"), coalesce(*canonical_values)))
    )
    return _with_match_offsets(candidates).where(col("entity").isNotNull())


def _group_entity_cohorts(mentions: DataFrame) -> DataFrame:
    """Return one row per text and entity `cohort`, with the cohort's document frequency in `named`.

    A cohort is a set of entities that occur in exactly the same texts, keyed by a 128-bit checksum of those texts.
    A term discloses them all equally, so the addresses in a contact list are scored once rather than individually.
    """
    entity_texts = mentions.select("entity", "digest", "copies").distinct()
    checksum_halves = [
        bit_xor(xxhash64(substring("digest", start, 16))) for start in (1, 17)
    ]
    checksum = unhex(format_string("%016x%016x", *checksum_halves))
    cohorts = entity_texts.groupBy("entity").agg(
        checksum.alias("cohort"), F.sum("copies").alias("named")
    )
    return (
        join_dimension(entity_texts, cohorts, "entity", "inner")
        .drop("entity")
        .distinct()
    )


def _materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialise and count the small side of a join, broadcasting it if it fits to avoid shuffling the large side."""
    materialised = materialize(df)
    return broadcast_if_small(materialised, materialised.count())


def _find_disclosive_forms(
    texts: DataFrame,
    pii_texts: DataFrame,
    text_cohorts: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return, per text, each term `form` that exceeds the disclosure threshold for an entity in that text.

    A pair's co-occurrence count is bounded by the lower of its two document frequencies. Pairs that do not exceed the
    threshold even at that bound are pruned before counting.
    """
    information_content = log(lit(texts.count()) / col("named"))

    def is_disclosive(cooccurrence_count: Column) -> Column:
        pmi = log(cooccurrence_count / col("count")) + information_content
        return try_divide(pmi, information_content) > max_disclosure

    form = explode(_term_forms(_extract_matches("text", TERM_PATTERN))).alias("form")
    form_doc_freqs = _materialise_for_join(texts.select(form).groupBy("form").count())
    pairs = materialize(
        join_dimension(
            pii_texts.select("digest", form), form_doc_freqs, "form", "inner"
        )
        .join(_materialise_for_join(text_cohorts), "digest")
        .where(is_disclosive(least("named", "count")))
    )
    disclosive_pairs = (
        pairs.groupBy("cohort", "form", "named", "count")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .where((col("texts") >= min_texts) & is_disclosive(col("together")))
        .select("cohort", "form")
    )
    return join_dimension(
        pairs, _materialise_for_join(disclosive_pairs), ["cohort", "form"], "left_semi"
    ).select("digest", "form")


def _find_term_spans(pii_texts: DataFrame, disclosive_forms: DataFrame) -> DataFrame:
    """Return a span for every occurrence of a term that discloses an entity mentioned in the same text."""
    forms_by_text = disclosive_forms.groupBy("digest").agg(
        _build_hash_set(collect_set("form")).alias("risky")
    )
    term = lower("match")
    is_stem_safe = ~_hash_set_contains("risky", _generalise_term(term)) & (
        length(term) > STEM_LENGTH
    )
    replacement = when(is_stem_safe, _generalise_term(term)).otherwise("")
    occurrences = (
        pii_texts.join(forms_by_text, "digest")
        .select("digest", "risky", posexplode(_extract_occurrences(TERM_PATTERN)))
        .select("digest", "risky", "pos", "col.*", lit(TERM_KIND).alias("kind"))
        .withColumn("replacement", when(_hash_set_contains("risky", term), replacement))
        .drop("risky")
    )
    spans = _with_match_offsets(occurrences).where(col("replacement").isNotNull())
    return spans.select(
        "digest", "kind", "start", "end", "first_byte", "end_byte", "replacement"
    )


def _build_hash_set(values: Column) -> Column:
    """Hash n values into about sqrt(n) buckets, so that lookups stay fast for texts with very many values."""
    n_buckets = ceil(sqrt(size(values))).cast("int")
    bucket_ids = sequence(lit(0), n_buckets - 1)
    return transform(
        bucket_ids,
        lambda bucket: F.filter(values, lambda x: pmod(F.hash(x), n_buckets) == bucket),
    )


def _hash_set_contains(hash_set: str, value: Column) -> Column:
    return array_contains(get(hash_set, pmod(F.hash(value), size(hash_set))), value)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Resolve overlaps and collect each text's spans into a sorted list of edits.

    A span contained in an earlier entity emits no replacement, and is dropped if it is a term. A term that partially
    overlaps an entity is removed rather than generalised, as its prefix could be part of that entity.
    """
    span_window = Window.partitionBy("digest").orderBy("start", desc("end"), "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_term = col("kind") == TERM_KIND
    neighbour_offsets = {
        "covered": F.max("end_byte").over(preceding_window),
        "entity_end": F.max(when(~is_term, col("end"))).over(preceding_window),
        "next_start": lead("start").over(span_window),
    }
    is_contained = is_true(col("end") <= col("entity_end"))
    has_overlap = is_true(
        (col("start") < col("entity_end")) | (col("next_start") < col("end"))
    )
    edit = struct(
        "first_byte",
        (-col("end")).alias("longest_first"),
        struct("start", "end", "kind", "replacement").alias("span"),
        greatest("covered", "end_byte").alias("covered"),
        when(~is_contained, col("replacement")).alias("written"),
    )
    spans = spans.withColumns(neighbour_offsets).where(~(is_term & is_contained))
    spans = spans.withColumn(
        "replacement", when(is_term & has_overlap, "").otherwise(col("replacement"))
    )
    return spans.groupBy("digest").agg(sort_array(collect_list(edit)).alias("edits"))
