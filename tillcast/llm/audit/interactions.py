"""Evaluate quality filters on each document and count what each filter removes under every ordering.

Each filter is evaluated on the original input rather than on the output of earlier filters, so a document's outcome in
any ordering depends only on the set of filters it fails. Documents are therefore aggregated once by that set, and the
metrics for every ordering are derived from those counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from tillcast.llm.audit.transducer import SYMBOLS, text_metrics
from tillcast.llm.frames import materialise

# Output size grows factorially: seven filters already produce 35,280 rows per group.
MAX_FILTERS = 7
_STEPS_TYPE = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


@dataclass(frozen=True)
class QualityFilters:
    """Thresholds for five common filters: A too short, B repetitive, C excess uppercase, D symbols, E duplicate."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2

    def failures(self) -> dict[str, Column]:
        """Map each filter's letter to its failure condition on the output of `profile_documents`."""
        return {
            "A": col("words") < self.min_words,
            "B": 100 * col("distinct_words") < self.min_distinct_percent * col("words"),
            "C": 100 * col("capitals") > self.max_capital_percent * col("code_points"),
            "D": col("symbols") > 0,
            "E": col("later_copy"),
        }


def profile_documents(
    documents_df: DataFrame, labels_df: DataFrame, symbols: str = SYMBOLS
) -> DataFrame:
    """Return each document's `doc_id`, `source`, `text_metrics`, and `later_copy`, `good` and `toxic` flags.

    `later_copy` marks a document whose text duplicates that of a smaller `doc_id` anywhere in the table; null and empty
    texts compare equal. Rows with the same ID and text do not flag each other, and identical rows are collapsed into
    one with their count in `repeats`. A document is `good` or `toxic` if any corresponding label is positive. Documents
    with a null ID have no labels and are never flagged as duplicates. Other columns are ignored, and empty input gives
    empty output. Text digests are shuffled instead of the full texts.
    """
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    metrics_df = documents_df.select(
        "doc_id", "source", digest, text_metrics("text", symbols).alias("measures")
    )
    metrics_df = metrics_df.select("doc_id", "source", "digest", "measures.*")
    profiles_df = materialise(
        metrics_df.groupBy(*metrics_df.columns).agg(F.count("*").alias("repeats")),
        "profiles",
    )

    # Join on both digest and ID to avoid skew from large groups of duplicates.
    canonical_df = profiles_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(False).alias("later_copy")
    )
    flags_df = labels_df.groupBy("doc_id").agg(
        _has_positive_label("quality").alias("good"),
        _has_positive_label("toxic").alias("toxic"),
    )
    with_id_df = profiles_df.filter(isnotnull("doc_id")).join(
        canonical_df.hint("merge"), ["digest", "doc_id"], "left"
    )
    with_id_df = with_id_df.fillna({"later_copy": True}).join(
        flags_df.hint("merge"), "doc_id", "left"
    )
    combined_df = with_id_df.unionByName(
        profiles_df.filter(isnull("doc_id")), allowMissingColumns=True
    )
    return combined_df.fillna(False, ["later_copy", "good", "toxic"]).drop("digest")


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    group_col: Column | str,
    loss_conditions: Mapping[str, Column | str] | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Compute removal metrics for every ordering of the filters in `failures`, which are keyed by single letters.

    Return one row per `part` (the value of `group_col`), `filter_order` and `step`, with these counts:

    - `kept`: rows remaining after the step.
    - `removed`: rows dropped at the step.
    - `redundant`: rows that fail the step's `filter` but were dropped earlier.
    - `unique_fails`: rows that fail only this filter.
    - `shapley`: this filter's `removed` summed over all orderings.

    Each entry in `loss_conditions` adds a count of the removed rows that match its condition. Rows are weighted by the
    `frequency` column, if given. A null group key becomes the empty string, a null condition is treated as false, and
    empty input gives empty output.
    """
    if not 0 < len(failures) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in failures
    ):
        raise ValueError(f"name between 1 and {MAX_FILTERS} filters by one letter each")
    loss_conditions, weight = dict(loss_conditions or {}), (
        col(frequency) if frequency else lit(1)
    )
    failure_mask = sum(
        when(failure, 1 << bit).otherwise(0)
        for bit, failure in enumerate(failures.values())
    )
    counts = [
        F.sum(weight),
        *(
            F.sum(when(coalesce(cond, lit(False)), weight))
            for cond in loss_conditions.values()
        ),
    ]
    counts_df = df.groupBy(
        concat_ws("", group_col).alias("part"), failure_mask.alias("failed")
    )
    counts_df = counts_df.agg(
        array(*(coalesce(count, lit(0)) for count in counts)).alias("counts")
    )
    groups_df = counts_df.groupBy("part").agg(
        collect_list(struct("failed", "counts")).alias("tally")
    )

    def sum_counts(weight_fn: Callable[[Column], Column], index: int = 0) -> Column:
        terms = transform(
            "tally",
            lambda entry: weight_fn(entry["failed"]).cast("long")
            * entry["counts"][index],
        )
        return aggregate(terms, lit(0).cast("long"), lambda acc, x: acc + x)

    def fails_any(mask: Column, filter_mask_col: str) -> Column:
        return mask.bitwiseAND(col(filter_mask_col)) != 0

    def is_removed_at_step(mask: Column) -> Column:
        return fails_any(mask, "own") & ~fails_any(mask, "earlier")

    def count_removal_orderings(mask: Column) -> Column:
        """Count the orderings in which this filter removes the row. Each failed filter comes first equally often."""
        return when(
            fails_any(mask, "own"), math.factorial(len(failures)) / bit_count(mask)
        ).otherwise(0)

    return groups_df.select(
        "*", inline(_build_permutation_steps(list(failures)))
    ).select(
        "part",
        "filter_order",
        "step",
        sum_counts(
            lambda mask: ~fails_any(mask, "own") & ~fails_any(mask, "earlier")
        ).alias("kept"),
        sum_counts(is_removed_at_step).alias("removed"),
        sum_counts(
            lambda mask: fails_any(mask, "own") & fails_any(mask, "earlier")
        ).alias("redundant"),
        sum_counts(lambda mask: mask == col("own")).alias("unique_fails"),
        *(
            sum_counts(is_removed_at_step, index).alias(name)
            for index, name in enumerate(loss_conditions, 1)
        ),
        sum_counts(count_removal_orderings).alias("shapley"),
        "filter",
    )


def _has_positive_label(label_col: str) -> Column:
    return bool_or(col(label_col).cast("int") == 1)


def _build_permutation_steps(letters: list[str]) -> Column:
    """Build the steps of every permutation, with bitmasks for the current (`own`) and preceding (`earlier`) filters."""
    masks = {letter: 1 << bit for bit, letter in enumerate(letters)}
    steps = [
        {"filter_order": "".join(order), "step": index + 1, "filter": letter}
        | {"own": masks[letter], "earlier": sum(map(masks.get, order[:index]))}
        for order in permutations(letters)
        for index, letter in enumerate(order)
    ]
    return from_json(lit(json.dumps(steps)), _STEPS_TYPE)
