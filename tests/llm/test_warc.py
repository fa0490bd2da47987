"""Tests for the WARC record format, the WARC data source and page archiving."""

import gzip
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.llm.corpora import generate_text, sort_rows, add_conflicting_columns
from tillcast.llm.jobs import web_archive_round_trip
from tillcast.llm.warc.archive import archive_pages, read_archived_pages
from tillcast.llm.warc.records import format_record, scan_records
from tillcast.llm.warc.source import WarcReader, read_warc
from tillcast.runtime import create_small_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "https://example.org/1", LARGE),
    (9, "https://example.org/9", LARGE),
    (9, "https://example.org/9", LARGE),
]
PAGES += [
    (None, None, LARGE),
    (2, None, SMALL),
    (3, "https://example.org/\r\nWARC-Type: forged", SMALL),
    (4, "", None),
]
PAGES += [
    (5, "https://example.org/5", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "u", generate_text(1, 100_000)),
]


def read(path, columns, *filters):
    schema = (
        StructType()
        .add("warc_type", "string")
        .add("page_id", "long")
        .add("payload", "binary")
    )
    reader = WarcReader(
        {"path": str(path), "pushFilters": "true"},
        StructType([schema[name] for name in columns]),
    )
    assert not list(reader.pushFilters(list(filters)))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_round_trip_with_large_duplicates_stored_as_revisits(
    spark, tmp_path, capsys, compression
):
    archive_dir = tmp_path / "two words"
    # The file count depends on how pages are partitioned, so fix the partitioning regardless of core count.
    page_batches_rdd = spark.sparkContext.parallelize([PAGES[:6], PAGES[6:]], 2)
    pages_df = add_conflicting_columns(
        spark.createDataFrame(page_batches_rdd.flatMap(list), PAGE_SCHEMA)
    )
    archive_pages(
        pages_df,
        str(archive_dir),
        compression=compression,
        maxFileBytes=1500,
        splitBytes=1,
    )
    # Simulate a partial file left by a task that failed mid-write.
    (archive_dir / "part-lost.warc.open").write_bytes(b"WARC/1.1\r\nConte")

    records_df = read_archived_pages(spark, str(archive_dir), partitionBytes=3000)
    revisits_df = records_df.where(
        (col("warc_type") == "revisit") & (col("page_id") < 5)
    )
    (revisit,), actual = revisits_df.collect(), records_df.collect()

    expected = [(1, "revisit", 9, b"")] + [
        (page_id, "response", None, (html or "").encode())
        for page_id, _, html in PAGES[1:]
    ]
    assert sort_rows(
        (r.page_id, r.warc_type, r.refers_to_page_id, r.payload) for r in actual
    ) == sort_rows(expected)
    assert {row.warc_record_id for row in actual if row.page_id == 9} == {
        revisit.warc_refers_to
    }
    assert len(list(archive_dir.glob("part-*"))) > 3
    assert (
        read_warc(spark, str(archive_dir), "warc_type string, offset long")
        .select(F.max("offset"))
        .first()[0]
        < 1500
    )
    revisits_df.explain("formatted")
    assert ") Filter" not in capsys.readouterr().out
    if compression == "gzip":
        assert all(
            gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
            for path in archive_dir.glob("*.gz")
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "new"))
    assert (
        read_archived_pages(spark, str(tmp_path / "new"), payloads=False).collect()
        == []
    )


def test_column_pruning_and_filter_pushdown_skip_payload_decoding(tmp_path):
    # The first record is deliberately corrupted so that any attempt to decompress its payload fails.
    record_to_corrupt = format_record(
        {"WARC-Type": "resource", "Page-ID": 1},
        generate_text(1, 50_000).encode(),
        compress=True,
    )
    valid_record = format_record({"WARC-Type": "response"}, b"fine", compress=True)
    (tmp_path / "a.warc.gz").write_bytes(
        record_to_corrupt[:2000]
        + b"\xff" * (len(record_to_corrupt) - 2000)
        + valid_record
    )
    all_columns = ["warc_type", "page_id", "payload"]

    assert read(tmp_path, all_columns[:2]) == [("resource", 1), ("response", None)]
    assert read(tmp_path, all_columns, api.EqualTo(("warc_type",), "response")) == [
        ("response", None, b"fine")
    ]
    assert read(tmp_path, all_columns, api.Not(api.In(("page_id",), (1, 2)))) == []
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read(tmp_path, all_columns)


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip.compress(b"".join(records)),
    ],
    ids=["plain", "a member per record", "one member"],
)
def test_reads_third_party_archives(pack):
    bodies = [
        generate_text(n, size).encode() for n, size in enumerate((20_000, 3, 0, 9000))
    ]
    template = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n  line\r\nCONTENT-LENGTH: %d\r\n\r\n%s\r\n\r\n"
    content = pack([template % (len(body), body) for body in bodies])

    records = enumerate(
        scan_records(io.BufferedReader(io.BytesIO(content)), 0, len(content))
    )
    actual = [
        (record.headers["note"], record.read_block()[1])
        for index, record in records
        if index
    ]

    assert actual == [("folded line", body) for body in bodies[1:]]
    with pytest.raises(ValueError, match="cut off"):
        list(
            scan_records(
                io.BufferedReader(io.BytesIO(content[:-99])), 0, len(content) - 99
            )
        )


def test_small_files_share_a_partition(tmp_path):
    record = format_record({"WARC-Type": "resource"}, b"x", compress=False)
    for index in range(5):
        (tmp_path / f"{index}.warc").write_bytes(record)
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": 2 * len(record)}, StructType()
    )
    assert [len(partition.ranges) for partition in reader.partitions()] == [2, 2, 1]


def test_round_trip_job_in_plain_thread_matches_brute_force(spark, sample_dir):
    with ThreadPoolExecutor(1) as pool:
        actual = pool.submit(
            lambda: web_archive_round_trip(spark, sample_dir).collect()
        ).result()

    pages_pdf = pd.read_parquet(f"{sample_dir}/pages.parquet")
    payloads = dict(
        zip(pages_pdf.page_id, pages_pdf.html.fillna("").map(str.encode), strict=True)
    )
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = (
            max(other_id for other_id in payloads if payloads[other_id] == payload)
            if len(payload) >= 1000
            else page_id
        )
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert sort_rows(actual) == sort_rows(expected)
