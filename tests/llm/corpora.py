"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.runtime import create_small_dataframe

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block bucket component digest document end entities gram id key kept n_tokens offset original payload rank row "
    "score shard spans start term token_ids variant version words anchor column_0 content failed family good "
    "kept_bytes n part removed_spans repeats step word"
).split()

# Fragments that exercise edge cases in word, whitespace and letter classification.
_EDGE_CASE_FRAGMENTS = [
    *"aAsZ09 '.,-\n\t\r\x00\x0b\x1c\x85\xa0éÉßİ́  　中😀²",
    "  ",
    "'ll",
    "'s",
    "the",
]
edge_case_texts = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


def generate_text(
    seed: object,
    n_words: int,
    syllables: Sequence[str] = "ba do fi gu ka le mo ni pu ra se ti vo".split(),
) -> str:
    """Generate a text of `n_words` synthetic words, each with one to four syllables."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, coalesced to two partitions, with the conflicting columns added."""
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, allowing nulls and preserving duplicates."""
    return sorted(map(tuple, rows), key=repr)
