"""Tests for hash-based suffix sorting and substring deduplication."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text, sort_rows
from tillcast.llm.repeats import removal, suffix_sort
from tillcast.llm.repeats.anchors import MinimizerScheme, repeated_ranges
from tillcast.llm.repeats.removal import SubstringDeduplicator
from tillcast.llm.texts import offsets_of
from tillcast.operators.joins import BROADCAST_SETTING

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 9]), max_size=25
).map(b"".join)


def to_byte_array(data):
    return np.frombuffer(data, np.uint8)


def assert_suffixes_sorted(data, bucket_offsets, **options):
    starts = np.arange(len(data))
    ends = np.full(len(data), len(data))
    order, lcp = suffix_sort.sort_suffixes(
        to_byte_array(data), starts, ends, np.array(bucket_offsets), **options
    )
    for low, high in pairwise(bucket_offsets):
        expected_order = sorted(range(low, high), key=lambda start: data[start:])
        expected_lcp = [
            len(commonprefix([data[a:], data[b:]])) for a, b in pairwise(expected_order)
        ]
        assert (order[low:high].tolist(), lcp[low:high].tolist()) == (
            expected_order,
            [-1, *expected_lcp][: high - low],
        )


def assert_equals_brute_force(spark, rows, deduplicator):
    result_df = deduplicator.apply(create_documents_df(spark, rows))
    actual = [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in result_df.collect()
    ]
    expected = brute_force.remove_repeated_spans(
        [text for _, text in rows], deduplicator.min_bytes
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *rest) for (doc_id, _), rest in zip(rows, expected, strict=True)
    )
    return result_df


@settings(deadline=None)
@given(repetitive_bytes, st.integers(0, 100))
def test_suffixes_are_sorted_within_their_buckets(data, split_index):
    assert_suffixes_sorted(data, [0, min(split_index, len(data)), len(data)])


def test_sort_retries_on_hash_collision(monkeypatch):
    sort_calls = []
    original_merge_sort = suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: sort_calls.append(1) or original_merge_sort(*args),
    )
    for seed in range(10):
        assert_suffixes_sorted(
            bytes(random.Random(seed).choices(b"abc", k=40)), [0, 40], modulus=251
        )
    assert len(sort_calls) > 15


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 36),
    st.integers(0, 3),
)
def test_sorting_only_minimizers_finds_every_repeated_window(texts, width, level):
    data = b"".join(texts)
    offsets = offsets_of(list(map(len, texts)))
    batches = MinimizerScheme(width, level).pieces(to_byte_array(data), offsets)
    segments = [segment for batch in batches for segment in zip(*batch, strict=True)]
    starts, ends, positions, minimizers = (
        np.array(sorted(segments, key=lambda segment: segment[3]), np.int64)
        .reshape(-1, 4)
        .T
    )
    window_starts = [
        pos for low, high in pairwise(offsets) for pos in range(low, high - width + 1)
    ]
    assert (
        sorted(
            pos
            for low, high in zip(starts, ends, strict=True)
            for pos in range(low, high - width + 1)
        )
        == window_starts
    )

    segment_bytes = to_byte_array(
        b"".join(data[low:high] for low, high in zip(starts, ends, strict=True))
    )
    bucket_offsets = np.append(
        np.unique(minimizers, return_index=True)[1], len(minimizers)
    )
    lows, highs = repeated_ranges(
        segment_bytes,
        offsets_of(ends - starts),
        positions - starts,
        bucket_offsets,
        width,
    )

    windows = [data[pos : pos + width] for pos in window_starts]
    repeated_starts = [
        pos
        for pos, window in zip(window_starts, windows, strict=True)
        if windows.count(window) > 1
    ]
    covered = {
        byte
        for low, high in zip(starts + lows, starts + highs, strict=True)
        for byte in range(low, high)
    }
    assert covered == {pos + byte for pos in repeated_starts for byte in range(width)}


def test_edge_cases_match_brute_force_and_preserve_columns(spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (None, generate_text(4, 90)),
        (None, generate_text(4, 90)),
    ]
    rows += [
        (5, f"<{passage[:200]}>"),
        (6, f"[{passage[:200]}]"),
        (7, f"<{passage[300:499]}>"),
        (8, passage[300:499]),
    ]
    # A false repeat spanning a document boundary, a self-overlapping repeat, and one that splits a UTF-8 character.
    rows += [
        (9, passage[600:750]),
        (10, passage[750:900]),
        (11, passage[600:900]),
        (12, "ab" * 101),
        (13, "z" * 200),
    ]
    rows += [(14, f"{generate_text(14, 50)}é"), (15, f"{generate_text(14, 50)}è")]
    rows += [(16, f"{long_text} {long_text[70_000:70_300]}"), (17, "y" * 70_000)]

    result_df = assert_equals_brute_force(spark, rows, SubstringDeduplicator())

    assert sorted(result_df.columns) == sorted(create_documents_df(spark, []).columns)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3, None, 5, 12, 14)] == [
        None,
        "",
        "short",
        "",
        "<>",
        "",
        "�",
    ]
    assert all(
        rows_by_id[doc_id].text == dict(rows)[doc_id]
        for doc_id in (7, 8, 9, 10, 11, 13)
    )
    assert {
        row[name]
        for row in rows_by_id.values()
        for name in ("block", "content", "column_0")
    } == {"extra"}


@pytest.mark.parametrize(
    "cells", [1000, 0], ids=["few crowds", "too many to broadcast"]
)
def test_skewed_minimizer_buckets_are_split_without_missing_repeats(
    spark, configure, monkeypatch, cells
):
    configure(BROADCAST_SETTING, cells)
    rng = random.Random(cells)
    passage = generate_text("common", 8)
    original_repeated_ranges = removal.repeated_ranges

    def find_repeats_with_size_check(data, bounds, leads, buckets, width):
        assert np.diff(buckets).max() <= 48
        return original_repeated_ranges(data, bounds, leads, buckets, width)

    def generate_noise():
        return "".join(rng.choices("xyz", k=rng.randint(0, 30)))

    monkeypatch.setattr(removal, "repeated_ranges", find_repeats_with_size_check)
    rows = [
        (n, generate_noise() + passage[: rng.choice([12, 20, 99])] + generate_noise())
        for n in range(400)
    ]
    assert_equals_brute_force(
        spark,
        rows,
        SubstringDeduplicator(min_bytes=24, bucket_pieces=24, block_bytes=400),
    )


def test_handles_empty_input_with_only_text_column(spark):
    assert (
        SubstringDeduplicator()
        .apply(create_documents_df(spark, []).select("text"))
        .collect()
        == []
    )
