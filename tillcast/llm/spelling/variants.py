"""Group the words of a corpus by canonical spelling.

The vocabulary grows with the corpus, so it is sharded across tasks. Two words at edit distance 1 share the half that
does not contain the edit, so those halves serve as blocking keys. Each shard is indexed and searched independently.
A skewed key is repeatedly extended by half of the remaining symbols, which splits its block without losing any pairs.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from tillcast.llm.frames import materialise, text_or_empty
from tillcast.llm.spelling.fm_index import VocabularyIndex
from tillcast.operators.joins import join_lookup, salted_join

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
_NEIGHBOURS_SCHEMA = "word string, n long, n_near long, best string, best_n long"
_QUERY_BATCH_SIZE = 4096


def word_occurrences(documents: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a row of `doc_id` and `word` for each match of `pattern` in the full `text`, lowercasing only A to Z.

    Null and empty texts produce no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    tokens = explode(regexp_extract_all(text_or_empty("text"), lit(pattern), 0))
    # `lower` is many times faster than `translate` and is equivalent on ASCII.
    is_ascii = length("word") == octet_length("word")
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower("word")).otherwise(translated)
    return documents.select("doc_id", tokens.alias("word")).withColumn(
        "word", lowercased
    )


@dataclass(frozen=True)
class SpellingVariants:
    """Groups spelling variants, given word thresholds, a form-to-variant frequency ratio and a shard size in symbols."""

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5
    shard_symbols: int = 1 << 17

    def __post_init__(self) -> None:
        if self.min_ratio <= 1 or self.min_length < 1:
            raise ValueError(
                "a form must be more common than its variants, and a word must not be empty"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return `form`, `root`, `n`, `n_near` and `form_n` per distinct `word` meeting `min_length` and `min_count`.

        Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is its
        most frequent neighbour (ties go to the smallest in code-point order) if that is at least `min_ratio` times as
        frequent, and null otherwise. Its root is the end of its chain of forms. Null words and other columns are
        ignored, and empty input gives empty output. A task uses about 200 bytes per symbol in its shard, and a single
        very long word may fill a shard.
        """
        words = (
            occurrences.filter(length("word") >= self.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
        )
        words = materialise(words.filter(col("n") >= self.min_count), "vocabulary")

        best_neighbour = when(
            isnotnull("best"),
            struct((-col("best_n")).alias("rarity"), "best", "best_n"),
        )
        word_stats = words.unionByName(
            self._neighbours(words), allowMissingColumns=True
        ).groupBy("word", "n")
        word_stats = word_stats.agg(
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            F.min(best_neighbour).alias("nearest"),
        )
        form = when(col("nearest.best_n") >= self.min_ratio * col("n"), col("nearest"))
        with_forms = word_stats.withColumns(
            {"form": form["best"], "form_n": form["best_n"]}
        ).drop("nearest")
        with_forms = materialise(with_forms, "forms")
        with_roots = with_forms.join(
            _resolve_roots(with_forms).hint("merge"), "word", "left"
        )
        return with_roots.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _neighbours(self, words: DataFrame) -> DataFrame:
        """Return each word's neighbour count and most frequent neighbour for every shard where it has any."""
        members = self._members(words)
        num_shards = math.ceil(
            (members.select(F.sum(_symbol_count())).first()[0] or 1)
            / self.shard_symbols
        )
        sharded = members.withColumn("shard", pmod("family", lit(num_shards)))
        return sharded.groupBy("shard").applyInArrow(_search_shard, _NEIGHBOURS_SCHEMA)

    def _members(self, words: DataFrame) -> DataFrame:
        """Assign each word to every `family` (blocking key) that may contain one of its neighbours.

        A family covers the pairs whose shorter word has `length` symbols and whose edit position is in
        [`first`, `stop`). Its members are identical outside that range.
        """
        lengths = words.withColumn(
            "length", explode(array(length("word"), length("word") - 1))
        )
        lengths = lengths.filter(col("length") >= self.min_length)
        members = _split_families(
            lengths.withColumns({"first": lit(0), "stop": col("length") + 1})
        )
        # Splitting cannot shrink one long word or a single-position family, whose size is bounded by the alphabet.
        finalised = members.limit(0)
        splittable_size = F.sum(_symbol_count()) - F.max(_symbol_count())
        while True:
            sizes = (
                members.filter("stop - first > 1")
                .groupBy("family")
                .agg(splittable_size.alias("crowd"))
            )
            oversized = materialise(
                sizes.filter(col("crowd") > self.shard_symbols), "crowded-families"
            )
            if not (num_oversized := oversized.count()):
                return finalised.unionByName(members)
            flagged = materialise(
                join_lookup(members, oversized, ["family"], lookup_rows=num_oversized),
                "families",
            )
            finalised = finalised.unionByName(
                flagged.filter(isnull("crowd")).drop("crowd")
            )
            members = _split_families(flagged.filter(isnotnull("crowd")))


def _symbol_count() -> Column:
    return length("word") + 1


def _split_families(members: DataFrame) -> DataFrame:
    edit_start = col("first")
    edit_stop = col("stop")
    midpoint = shiftright(edit_start + edit_stop, 1)
    halves = (
        struct(low.alias("first"), high.alias("stop"))
        for low, high in ((edit_start, midpoint), (midpoint, edit_stop))
    )
    affixes = left("word", edit_start), right("word", col("length") - edit_stop)
    split_members = members.select("word", "n", "length", inline(array(*halves)))
    return split_members.withColumn(
        "family", xxhash64("length", edit_start, edit_stop, *affixes)
    )


def _search_shard(members: pa.Table) -> pa.Table:
    _, family_ids, family_sizes = np.unique(
        members["family"].to_numpy(), return_inverse=True, return_counts=True
    )
    # Word ids are assigned by descending frequency, so a word's best neighbour is the one with the smallest id.
    members = members.filter(family_sizes[family_ids] > 1).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    encoded = members["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = np.zeros(len(words), np.int64)
    neighbour_counts = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    counts[word_ids] = members["n"].to_numpy()

    # Query only the shorter word of a pair and record the match for both. Equal-length words match in both directions.
    lengths = pc.utf8_length(words).to_numpy()
    edit_start = members["first"].to_numpy()
    edit_stop = members["stop"].to_numpy()
    query_rows = np.flatnonzero(members["length"].to_numpy() == lengths[word_ids])
    index = VocabularyIndex(words) if len(query_rows) else None
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        query_ids, match_ids = index.one_edit_from(
            word_ids[batch], edit_start[batch], edit_stop[batch]
        )
        is_longer = lengths[match_ids] > lengths[query_ids]
        for source_ids, neighbour_ids in (
            (query_ids, match_ids),
            (match_ids[is_longer], query_ids[is_longer]),
        ):
            np.add.at(neighbour_counts, source_ids, 1)
            np.minimum.at(best_ids, source_ids, neighbour_ids)

    output_ids = np.flatnonzero(neighbour_counts)
    columns = (
        words.take(output_ids),
        counts[output_ids],
        neighbour_counts[output_ids],
        words.take(best_ids[output_ids]),
        counts[best_ids[output_ids]],
    )
    return pa.table(list(columns), ["word", "n", "n_near", "best", "best_n"])


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` that has a form by pointer jumping, doubling the hops followed each iteration."""
    links = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_links = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = materialise(salted_join(links, next_links, ["root"]), "roots")
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(isnotnull("further")).isEmpty():
            return links
