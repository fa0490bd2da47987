"""Tests for byte-pair encoding and the token store against reference tokenizer libraries."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    edge_case_texts,
    sort_rows,
)
from tillcast.llm import byte_pairs
from tillcast.llm.jobs import (
    MULTILINGUAL_RANKS,
    STORE_TOKENIZER,
    resolve_vocabulary_path,
)
from tillcast.llm.token_store import (
    DocumentEncoder,
    ParquetLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from tillcast.llm.word_cache import IDS_TYPE, WordCache
from tillcast.runtime import create_small_dataframe

ROWS = [
    (None, "no id"),
    (-4, None),
    (0, ""),
    (1, "It's  café\n\n😀 <|endoftext|> 12"),
    (2, "again"),
    (2, "again"),
]
ROWS += [
    (3, generate_text(1, 40_000)),
    (4, "a" * 20_000),
    *((10 * n, generate_text(n, 150)) for n in range(1, 300)),
]
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))


def test_pretokenization_and_merges_match_tiktoken(ranks):
    reference_encoding = brute_force.tiktoken_encoding(ranks)

    @deterministic_settings
    @given(edge_case_texts)
    def assert_matches_reference(text):
        words = regex.findall(byte_pairs.SPLIT_PATTERN, text)
        token_ids = [
            token_id
            for word in words
            for token_id in byte_pairs.encode_word(word.encode(), ranks)
        ]
        assert token_ids == reference_encoding.encode_ordinary(text)

    assert_matches_reference()


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS[1:3], []], ids=["odd", "wordless", "empty"]
)
def test_distributed_encoding_matches_tiktoken_and_round_trips(spark, ranks, rows):
    encoded_df = byte_pairs.encode(
        create_documents_df(spark, rows),
        ranks,
        keep=["doc_id", "block"],
        block_bytes=40_000,
    )
    reference_encoding = brute_force.tiktoken_encoding(ranks)
    expected = [
        (
            doc_id,
            "extra",
            reference_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert sort_rows(byte_pairs.decode(encoded_df, ranks).collect()) == sort_rows(
        expected
    )


def test_only_words_and_token_ids_are_shuffled(spark, ranks, plan_of):
    plan = plan_of(byte_pairs.encode(create_documents_df(spark, ROWS[:5]), ranks))
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids_df = create_small_dataframe(
        spark,
        [(None,), ([ranks[b"a"], None],), ([-1],), ([ranks[b"a"]],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded
        for row in byte_pairs.decode(token_ids_df.coalesce(1), ranks).collect()
    ] == [None, None, None, b"a"]


@pytest.mark.parametrize(
    ("max_bytes", "calls"), [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "a"])]
)
def test_word_cache_encodes_each_word_once_within_capacity(max_bytes, calls):
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], IDS_TYPE)

    cache = WordCache(encode, max_bytes)
    for words in (["a", "bb", "a"], ["ccc", "bb"], ["bb", "a", "ccc"]):
        assert cache.ids_of(pa.array(words)).to_pylist() == [
            [len(word)] for word in words
        ]
    assert encoded_words == calls


@pytest.mark.parametrize("name", [STORE_TOKENIZER, "word_bpe_49k.json"])
def test_word_splitting_preserves_token_ids(name):
    encoder = DocumentEncoder(resolve_vocabulary_path(name))
    texts = []

    @deterministic_settings
    @given(st.lists(edge_case_texts, min_size=1, max_size=6))
    def collect_texts(batch):
        texts.extend(batch)

    collect_texts()
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == brute_force.encode_with_reference_tokenizer(
        resolve_vocabulary_path(name), texts
    )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_is_contiguous_and_ordered_by_doc_id(
    spark, tmp_path, configure, capsys, encoding, stored_as
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 3)
    tokenizer_path = resolve_vocabulary_path(STORE_TOKENIZER)
    store_dir = str(tmp_path)
    write_token_store(
        create_documents_df(spark, ROWS[::-1]),
        store_dir,
        tokenizer_path,
        7,
        ParquetLayout(encoding, 16_000, 4000),
    )

    encoded_docs = [
        [*token_ids, 7]
        for token_ids in brute_force.encode_with_reference_tokenizer(
            tokenizer_path, (text for _, text in ROWS)
        )
    ]
    offsets = [0, *accumulate(map(len, encoded_docs))]
    store_df = read_token_store(spark, store_dir)
    expected = [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(ROWS, offsets, encoded_docs)
    ]
    assert sorted(map(tuple, store_df.collect()), key=lambda row: row[1]) == expected

    start, end = offsets[80] + 5, offsets[130] + 9
    range_rows = sorted(
        read_token_range(spark, store_dir, start, end).collect(),
        key=lambda row: row.start,
    )
    assert [token_id for row in range_rows for token_id in row.token_ids] == [
        token_id for token_ids in encoded_docs for token_id in token_ids
    ][start:end]

    file_metadata = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/part-*"))
    ]
    column_chunk = file_metadata[-1].row_group(0).column(4)
    assert len(file_metadata) == 3 and file_metadata[-1].num_row_groups > 1
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_column_index
        and column_chunk.has_offset_index
    )

    store_df.filter(col("doc_id") == 3).select("n_tokens").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,3)" in plan and "token_ids" not in plan


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(STORE_TOKENIZER),
        0,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []
