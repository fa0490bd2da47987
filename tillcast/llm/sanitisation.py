"""Information-theoretic PII sanitisation using only built-in Spark functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers, detected by regex. Redacting
them is not enough when another term, such as a surname, reveals them. Following Sánchez and Batet's C-sanitisation, a
term t discloses the fraction PMI(c; t) / IC(c) of entity c, where IC(c) = -log p(c) is the entity's information
content. Probabilities are estimated from document frequencies in the corpus itself.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exp,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    percentile,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.frames import (
    TextSlicer,
    evaluate_once,
    materialise,
    prefix_scan,
    text_or_empty,
    with_text_slicer,
)
from tillcast.operators.joins import fits_broadcast, join_lookup

TERM_KIND = "term"
_SPANS_TYPE = "array<struct<start:int, priority:int, end:int, kind:string, value:string, replacement:string>>"
_OUTPUT_SPAN_FIELDS = ("kind", "start", "end")
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Fingerprints are the first sliding windows over a text's sorted term hashes, so only very similar texts share them.
_FINGERPRINTS, _FINGERPRINT_TERMS = 16, 4
_MEETINGS_PER_TASK = 250_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses a protected entity.

    A term and an entity co-occur when they appear anywhere in the same document. The disclosure score is weighted by
    the confidence that this is not due to chance; `min_contexts` can also require a minimum number of differently
    worded documents containing both. A term is replaced by its class at a score of `generalise_at` or more, and removed
    at `remove_at` or more. This applies to all documents, or only to those with an entity if `everywhere` is false.

    Near duplicates, which share at least `copied_share` of a longer document's terms and at least `min_copied_terms`,
    add no evidence; a share above 1 disables this check. Templated documents do count: a term set is a template if at
    least `template_factor` times as many documents use it as contain the entity.
    """

    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_contexts: int = 1
    everywhere: bool = True
    copied_share: float = 0.7
    min_copied_terms: int = 15
    template_factor: float = 3


class _Detector(NamedTuple):
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


# Each entity kind has a cheap prefilter regex, a full pattern and a validator for its matches. The look-behinds and
# possessive quantifiers do not affect the matches; they keep time linear and stack depth constant on very long runs.
_DETECTORS = {
    "email": _Detector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _Detector(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": _Detector("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _Detector(
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
ENTITY_KINDS = tuple(_DETECTORS)


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans_column: str = "pii_spans",
) -> DataFrame:
    """Redact PII in `text` and list the detected spans in `spans_column` as `kind`, `start` and `end`.

    An entity is replaced by its kind, such as `[EMAIL]`. A disclosing term, of kind `term`, is removed or replaced by
    `[NUMBER]`, `[NAME]` or `[TERM]`. Offsets are code points in the original text, end exclusive. Spans are sorted by
    start, then in `ENTITY_KINDS` order, and spans of different kinds may overlap. All rows are kept, including
    duplicates, and texts without findings, including null and empty ones, are unchanged. An existing `spans_column` is
    replaced, and empty input gives empty output. A task uses about 100 bytes per term of its longest text.
    """
    corpus = documents.select(
        struct("*").alias("row"), text_or_empty("text").alias("text")
    )
    # The explode prevents the optimiser from re-evaluating the detectors inside the filters below.
    with_entities = corpus.withColumn(
        "entities", explode(array(find_entity_spans(col("text"))))
    )
    pii_documents = with_entities.filter(size("entities") > 0)
    with_terms = _add_disclosing_terms(
        with_entities,
        corpus,
        materialise(
            disclosing_terms(corpus, pii_documents, policy), "disclosing-terms"
        ),
    )

    has_findings = (size("entities") > 0) | (
        isnotnull("terms") & lit(policy.everywhere)
    )
    spans = sort_array(
        concat("entities", _term_spans(col("text"), col("terms"), policy))
    )
    unchanged = struct(col("row.text").alias("text"), array().alias("pii_spans"))
    results = with_terms.select(
        "row",
        inline(
            array(
                when(has_findings, evaluate_once(spans, _redact_spans)).otherwise(
                    unchanged
                )
            )
        ),
    )

    retained_columns = [
        name for name in documents.columns if name.lower() != spans_column.lower()
    ]
    columns = [
        col("text") if name == "text" else col("row")[name].alias(name)
        for name in retained_columns
    ]
    return results.select(*columns, col("pii_spans").alias(spans_column))


def find_entity_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each entity kind that pass validation."""
    spans = concat(*(_detect_pii_spans(text, kind) for kind in _DETECTORS))
    return when(text.rlike("[0-9@]"), spans).otherwise(array().cast(_SPANS_TYPE))


def disclosing_terms(
    corpus: DataFrame, pii_documents: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the hash and maximum `disclosure` over all entities of each `term` that reaches `policy.generalise_at`.

    `corpus` contains every `text`; `pii_documents` contains only those with `entities`.
    """
    # Add a pseudo-count of one document without the entity to keep its information content above zero.
    total_documents = corpus.count() + 1
    term_sets = materialise(_distinct_term_sets(pii_documents), "wordings")
    # A pair that occurs in only one term set has zero confidence, so filtering it early does not affect the result.
    context_count = count("*").alias("seen")
    has_min_contexts = col("seen") >= max(policy.min_contexts, 2)

    def disclosure_score(joint_count_column: str) -> Column:
        return 1 + log(col(joint_count_column) / col("with_term")) / log(
            total_documents / col("with_entity")
        )

    # Entities in exactly the same documents, such as the addresses in a log, score the same, so keep only one of them.
    all_mentions = term_sets.select(
        "wording", "copies", "length", explode("entities").alias("entity")
    )
    entity_aggs = F.sum("copies").alias("with_entity"), bit_xor("wording").alias(
        "holders"
    )
    entities = (
        all_mentions.groupBy("entity")
        .agg(*entity_aggs, context_count)
        .filter(has_min_contexts)
    )
    entities = (
        entities.groupBy("holders", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("holders")
    )
    mentions = materialise(
        join_lookup(
            all_mentions, materialise(entities, "entities"), ["entity"], "inner"
        ),
        "mentions",
    )

    # A term set's most frequent entity bounds its terms' disclosure. Large term sets are salted into `spread` buckets.
    num_salts = ceil(F.sum("length") / _MEETINGS_PER_TASK).alias("spread")
    term_set_stats = materialise(
        mentions.groupBy("wording").agg(
            F.max("with_entity").alias("with_entity"), num_salts
        ),
        "loads",
    )
    with_stats = term_sets.join(term_set_stats.hint("merge"), "wording")
    context_terms = with_stats.select(
        *term_set_stats.columns, explode("terms").alias("term")
    )
    fingerprints = with_stats.select(
        "wording", explode(_fingerprints(col("terms"))).alias("term")
    )
    candidates = (
        context_terms.groupBy("term")
        .agg(context_count)
        .filter(has_min_contexts)
        .select("term")
    )
    candidates = materialise(
        candidates.union(fingerprints.select("term")).distinct(), "suspects"
    )
    # If the candidates are too large to broadcast, count all terms. Both paths pre-aggregate before any shuffle.
    features = evaluate_once(
        _distinct_term_hashes("text"), lambda terms: concat(terms, _fingerprints(terms))
    )
    occurrences = corpus.select(explode(features).alias("term"))
    document_frequency = count("*").alias("with_term")
    if fits_broadcast(candidates):
        term_counts = (
            occurrences.join(broadcast(candidates), "term", "left_semi")
            .groupBy("term")
            .agg(document_frequency)
        )
    else:
        term_counts = (
            occurrences.groupBy("term")
            .agg(document_frequency)
            .join(candidates, "term", "left_semi")
        )
    term_counts = materialise(term_counts, "term-counts")

    # A term occurs in at most all of the entity's documents. This bound prunes common words before pairs are counted.
    may_disclose = disclosure_score("with_entity") >= policy.generalise_at
    eligible_terms = (
        join_lookup(context_terms, term_counts, ["term"], "inner")
        .filter(may_disclose)
        .drop("with_entity")
    )
    cooccurrences = materialise(
        _meetings(eligible_terms, mentions, term_set_stats).filter(may_disclose),
        "meetings",
    )
    longest = F.max(struct("length", "wording"))["wording"].alias("longest")
    pairs = cooccurrences.groupBy("entity", "with_entity", "term", "with_term")
    pairs = pairs.agg(F.sum("copies").alias("with_both"), context_count, longest)
    pairs = pairs.filter(
        has_min_contexts & (disclosure_score("with_both") >= policy.generalise_at)
    )

    # Filled-in fields change some of a template's fingerprints, so estimate its usage from the 75th percentile count.
    template_counts = join_lookup(fingerprints, term_counts, ["term"], "inner").groupBy(
        col("wording").alias("longest")
    )
    template_counts = materialise(
        template_counts.agg(percentile("with_term", 0.75).alias("users")), "users"
    )
    pairs = materialise(join_lookup(pairs, template_counts, ["longest"]), "pairs")
    is_template = coalesce("users", lit(0)) >= policy.template_factor * col(
        "with_entity"
    )
    discounted = _discount_near_duplicates(
        pairs.filter(~is_template), cooccurrences, term_sets, policy
    )

    max_disclosure = F.max(
        disclosure_score("with_both") * _confidence(total_documents)
    ).alias("disclosure")
    term_scores = (
        discounted.unionByName(pairs.filter(is_template))
        .filter(has_min_contexts)
        .groupBy("term")
        .agg(max_disclosure)
    )
    return term_scores.filter(col("disclosure") >= policy.generalise_at)


def _meetings(terms: DataFrame, held: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each term set's term-entity co-occurrences. The join salts the terms and replicates the entities."""
    salts = explode(sequence(lit(0), col("spread") - 1)).alias("salt")
    entities = held.join(
        loads.select("wording", "spread").hint("merge"), "wording"
    ).select(*held.columns, salts)
    salted_terms = terms.withColumn("salt", pmod("term", "spread")).drop("spread")
    # The output is much larger than the inputs, so fix the partition count to stop Spark coalescing their partitions.
    num_partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_terms.repartition(num_partitions, "wording", "salt")
        .join(entities.hint("merge"), ["wording", "salt"])
        .drop("salt")
    )


def _discount_near_duplicates(
    pairs: DataFrame,
    cooccurrences: DataFrame,
    term_sets: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Recompute `seen` without near duplicates of each pair's `longest` term set, which repeat all its rare words."""
    other_contexts = join_lookup(
        cooccurrences,
        pairs.select("entity", "term", "longest"),
        ["entity", "term"],
        "inner",
    )
    other_contexts = other_contexts.filter("wording != longest").select(
        "entity", "term", "wording", "longest"
    )
    originals = term_sets.selectExpr(
        "wording AS longest", "terms AS original", "length"
    )
    originals = originals.join(pairs, "longest", "left_semi")
    total_terms = originals.agg(F.sum("length")).first()[0] or 0
    comparisons = (
        other_contexts.select("wording", "longest")
        .distinct()
        .join(term_sets.select("wording", "terms"), "wording")
    )
    comparisons = join_lookup(comparisons, originals, ["longest"], "inner", total_terms)

    overlap = size(array_intersect("terms", "original"))
    is_near_duplicate = overlap >= greatest(
        policy.copied_share * col("length"), lit(policy.min_copied_terms)
    )
    non_duplicates = materialise(
        comparisons.filter(~is_near_duplicate).select("wording", "longest"),
        "fresh-wordings",
    )
    contexts_by_pair = join_lookup(
        other_contexts, non_duplicates, ["wording", "longest"], "inner"
    ).groupBy("entity", "term")
    return pairs.drop("seen").join(
        contexts_by_pair.agg((count("*") + 1).alias("seen")), ["entity", "term"]
    )


def _confidence(total_documents: int) -> Column:
    """Return one minus the Chernoff bound on an unrelated term co-occurring with the entity in `seen` term sets.

    Duplicates are excluded, as is the first co-occurrence, which every word in the entity's document has.
    """
    observed = col("seen") - 1
    excluded = col("with_both") - observed
    expected = (
        (col("with_term") - excluded)
        / (total_documents - excluded)
        * (col("with_entity") - excluded)
    )
    tail_bound = exp(observed - expected + observed * log(expected / observed))
    return when(observed > expected, 1 - tail_bound).otherwise(0.0)


def _add_disclosing_terms(
    documents: DataFrame, corpus: DataFrame, term_scores: DataFrame
) -> DataFrame:
    """Add `terms`, a map from each disclosing term in the row's text to its score, or null if there are none.

    Only hashes of the texts containing such a term are shuffled, unless even those are too large to broadcast.
    """
    join_key = xxhash64("text").alias("key")
    matched_terms = join_lookup(
        corpus.select(join_key, _explode_distinct_terms("text")),
        term_scores,
        ["term"],
        "inner",
    )
    matched_terms = materialise(matched_terms.distinct(), "used-terms")
    terms = matched_terms.groupBy("key").agg(
        map_from_entries(collect_list(struct("term", "disclosure"))).alias("terms")
    )
    return join_lookup(
        documents.select("*", join_key), terms, ["key"], "left", matched_terms.count()
    )


def _term_hash(term: Column) -> Column:
    return xxhash64(lower(term))


def _distinct_term_hashes(text: str) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), _term_hash)
    )


def _fingerprints(terms: Column) -> Column:
    def hash_windows(min_hashes: Column) -> Column:
        hashes = transform(
            min_hashes,
            lambda _, i: xxhash64(F.slice(min_hashes, i + 1, _FINGERPRINT_TERMS)),
        )
        return F.slice(
            hashes, 1, greatest(size(min_hashes) - _FINGERPRINT_TERMS + 1, lit(0))
        )

    return evaluate_once(
        F.slice(sort_array(terms), 1, _FINGERPRINTS + _FINGERPRINT_TERMS - 1),
        hash_windows,
    )


def _explode_distinct_terms(text: str) -> Column:
    """Explode the text into one row per distinct term hash, ignoring case."""
    return explode(_distinct_term_hashes(text)).alias("term")


def _distinct_term_sets(pii_documents: DataFrame) -> DataFrame:
    """Deduplicate documents by their sets of `entities` and `terms`, adding a `wording` hash, `copies` and `length`."""

    def hash_entity(span: Column) -> Column:
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return xxhash64(span["kind"], value)

    sets = {
        "entities": array_distinct(transform("entities", hash_entity)),
        "terms": _distinct_term_hashes("text"),
    }
    sorted_sets = pii_documents.select(
        *(sort_array(hashes).alias(name) for name, hashes in sets.items())
    )
    grouped = sorted_sets.groupBy(xxhash64(*sets).alias("wording"))
    deduplicated = grouped.agg(
        count("*").alias("copies"), *(first(name).alias(name) for name in sets)
    )
    return deduplicated.withColumn("length", size("terms"))


def _detect_pii_spans(text: Column, kind: str) -> Column:
    prefilter, pattern, is_valid = _DETECTORS[kind]
    spans = _match_spans(
        text, pattern, kind, lambda value: when(is_valid(value), f"[{kind.upper()}]")
    )
    return when(text.rlike(prefilter), spans).otherwise(array().cast(_SPANS_TYPE))


def _term_spans(text: Column, disclosures: Column, policy: DisclosurePolicy) -> Column:
    def get_replacement(term: Column) -> Column:
        placeholder = (
            when(term.rlike(r"^\p{N}"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        disclosure = try_element_at(disclosures, _term_hash(term))
        return evaluate_once(
            disclosure,
            lambda score: when(score >= policy.remove_at, "").when(
                score.isNotNull(), placeholder
            ),
        )

    spans = _match_spans(text, _TERM_PATTERN, TERM_KIND, get_replacement)
    return when(disclosures.isNotNull(), spans).otherwise(array().cast(_SPANS_TYPE))


def _match_spans(
    text: Column, pattern: str, kind: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches with a non-null replacement, computing offsets from match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"),
            lit((*ENTITY_KINDS, TERM_KIND).index(kind)).alias("priority"),
            end.alias("end"),
            lit(kind).alias("kind"),
            value.alias("value"),
            get_replacement(value).alias("replacement"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return zip_with(values, F.slice(ends, 2, size(values)), build_span)

    spans = evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda span: span["replacement"].isNotNull())


def _redact_spans(spans: Column) -> Column:
    """Return the redacted `text` and its `pii_spans`.

    A span contained in an earlier span is redacted as part of it, and is omitted from `pii_spans` if it is a term.
    """

    def apply_replacements(covered_ends: Column) -> Column:
        def build_segment(
            span: Column, covered_end: Column, slice_text: TextSlicer
        ) -> Column:
            return when(
                span["end"] > covered_end,
                concat(slice_text(covered_end, span["start"]), span["replacement"]),
            )

        segments = with_text_slicer(
            "text",
            lambda slice_text: transform(
                spans, lambda span, i: build_segment(span, covered_ends[i], slice_text)
            ),
        )
        suffix = substr(col("text"), element_at(covered_ends, -1) + 1)
        text = when(size(spans) > 0, concat(array_join(segments, ""), suffix))
        reported_spans = F.filter(
            spans,
            lambda span, i: (span["kind"] != TERM_KIND)
            | (span["end"] > covered_ends[i]),
        )
        output_spans = transform(
            reported_spans,
            lambda span: struct(
                *(span[name].alias(name) for name in _OUTPUT_SPAN_FIELDS)
            ),
        )
        return struct(
            text.otherwise(col("row.text")).alias("text"),
            output_spans.alias("pii_spans"),
        )

    return evaluate_once(prefix_scan(spans["end"], greatest), apply_replacements)
