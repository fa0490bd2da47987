"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

The benchmark's normalised word n-grams are broadcast as hash sets. Every n-gram of every document is probed against
them during the scan, and each match is verified word by word, so only verified matches are shuffled.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillcast.llm.frames import evaluate_once, materialise, text_or_empty
from tillcast.operators.joins import broadcast_if_small, join_lookup

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20
# Word delimiters: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# N-grams are prefiltered on a prefix of this many words, which rules out nearly all of them before they are built.
_PREFIX_WORDS = 3
_BYTES_PER_ENTRY = 64


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (word index ranges, end exclusive) and the sorted matching `item_ids`.

    An n-gram is `ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter; ASCII letters
    are lower-cased. A word is a hit if it falls within any matching n-gram. Null text on either side has no words, and
    an item with a null id produces hits but is omitted from `item_ids`. All rows are preserved, including those with a
    null or duplicate `doc_id`, and existing columns with the output names are overwritten. If the benchmark's n-grams
    exceed `max_broadcast_bytes`, they are split into chunks of that size and the documents are scanned once per chunk.
    Empty input returns no rows, and an empty benchmark produces no hits. Each task needs about 100 bytes of memory per
    word of its longest text.
    """
    ngrams = build_benchmark_ngrams(benchmark, ngram_size)
    hits = _find_hits(documents, ngrams, max_broadcast_bytes)
    item_matches = join_lookup(
        hits.select("document", "gram").distinct(), ngrams, ["gram"], "inner"
    )
    item_ids = item_matches.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    contamination = materialise(
        _merge_into_spans(hits).join(item_ids, "document"), "contamination"
    )
    n_entries = (
        contamination.select(F.sum(size("spans") + size("item_ids"))).first()[0] or 0
    )

    n_words = (
        regexp_count(text_or_empty("text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    rows = documents.select(
        struct("*").alias("row"), _document_key().alias("document"), n_words
    )
    rows = rows.join(broadcast_if_small(contamination, n_entries), "document", "left")
    spans = coalesce("spans", array())
    new_columns = {
        "n_words": col("n_words"),
        "n_hit": aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "hit_spans": spans,
        "item_ids": coalesce("item_ids", array()),
    }
    passthrough = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in new_columns
    ]
    return rows.select(
        *passthrough, *(column.alias(name) for name, column in new_columns.items())
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return, unchanged, the rows in which `mark_contamination` would find no hits. Empty input returns no rows."""
    hits = _find_hits(
        documents, build_benchmark_ngrams(benchmark, ngram_size), max_broadcast_bytes
    )
    rows = documents.select(struct("*").alias("row"), _document_key().alias("document"))
    return rows.join(
        broadcast_if_small(hits.select("document").distinct()), "document", "left_anti"
    ).select("row.*")


def remove_hit_spans(marked: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text` in the output of `mark_contamination`."""
    spans = col("hit_spans")

    def drop_hit_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    retained = evaluate_once(
        regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        drop_hit_tokens,
    )
    cleaned = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0), array_join(retained, "")
    )
    return marked.withColumn(
        "text", when(size(spans) > 0, cleaned).otherwise(col("text"))
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct n-grams per `item_id`, as a space-separated `gram` and its `length` in words."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        size("words") > 0
    )
    length = least(size("words"), lit(ngram_size))
    starts = items.select(
        "*", explode(sequence(lit(1), size("words") - length + 1)).alias("start")
    )
    ngram = array_join(F.slice("words", col("start"), length), " ")
    return materialise(
        starts.select(
            "item_id", ngram.alias("gram"), length.alias("length")
        ).distinct(),
        "windows",
    )


def _words(text_col: str) -> Column:
    lowercased = translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _document_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids; struct field equality is null-safe."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"))


def _find_hits(
    documents: DataFrame, benchmark_ngrams: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per n-gram match: the `document`, the `gram`, and its `start` and `end` word offsets."""
    ngrams = benchmark_ngrams.select("gram", "length").distinct()
    width = least("length", lit(_PREFIX_WORDS))
    n_bytes, widths = ngrams.select(
        F.sum(octet_length("gram") + _BYTES_PER_ENTRY), collect_set(width)
    ).first()
    n_chunks = max(1, -(-(n_bytes or 0) // max_broadcast_bytes))
    chunk_id = pmod(F.hash("gram"), lit(n_chunks))
    scans = (
        _scan(documents, ngrams.filter(chunk_id == i), widths or [_PREFIX_WORDS])
        for i in range(n_chunks)
    )
    return reduce(DataFrame.union, (materialise(scan, "hits") for scan in scans))


def _scan(
    documents: DataFrame, ngrams: DataFrame, prefix_widths: list[int]
) -> DataFrame:
    """Probe each position once per prefix width, so a one-word item does not weaken the prefilter for other items."""

    def hash_prefix(words: Column, start: Column, width: int) -> Column:
        # Out-of-range words are null, which xxhash64 ignores.
        return xxhash64(*(get(words, start + offset) for offset in range(width)))

    ngram_prefix = hash_prefix(split("gram", " "), lit(0), _PREFIX_WORDS)
    prefixes = ngrams.select(ngram_prefix.alias("opening"), "length").distinct()
    words, start = col("words"), col("start")
    # The explode stops the optimiser from re-tokenising the text at every reference to `words`.
    tokenised = documents.select(_document_key().alias("document"), "text")
    tokenised = tokenised.select(
        "document", explode(array(_words("text"))).alias("words")
    )
    positions = tokenised.select("*", posexplode(words).alias("start", "word"))
    probes = (
        when(start + width <= size(words), hash_prefix(words, start, width))
        for width in prefix_widths
    )
    candidates = positions.withColumn("opening", explode(array(*probes))).join(
        broadcast(prefixes), "opening"
    )
    # Using the full n-gram as the join key makes the hash lookup verify each match.
    with_ngrams = candidates.withColumn(
        "gram", array_join(F.slice(words, start + 1, col("length")), " ")
    )
    verified = with_ngrams.join(broadcast(ngrams), ["gram", "length"])
    return verified.select(
        "document", "gram", "start", (start + col("length")).alias("end")
    )


def _merge_into_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent hits into sorted `spans`."""
    window = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    longest_hits = hits.groupBy("document", "start").agg(F.max("end").alias("end"))
    flagged = longest_hits.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window))
    spans = with_span_ids.groupBy("document", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("document").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
