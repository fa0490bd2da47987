"""Tests for reading folders of untrusted files as numbered lines. The malformed bytes and file names are synthetic."""

import random

import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tests.helpers import read_csv_parts, read_table
from tillcast.plans import deliveries
from tillcast.runtime import map_concurrently
from tillcast.sources import delivery_folders
from tillcast.sources.delivery_folders import read_delivery_folders
from tillcast.sources.tables import CSV_LINES, Inputs

UTF8_BOM = "\N{BYTE ORDER MARK}".encode()
RANDOM_BYTES = b"".join(
    random.Random(3).choices(
        [b"\n", b"\r", b"a", "é".encode(), "😀".encode(), b"\xff", b'"', UTF8_BOM],
        k=400,
    )
)
EDGE_CASE_FILES = {
    (2, "train.csv"): UTF8_BOM + b'Store,Dept\r\n"1\n2", 3 \r\n\n\nlast',
    (2, "Train.CSV"): b"\n",
    (2, "_notes, [1]*%20.gz"): b"not packed\n\xc3\n\xc3",
    (2, ".hidden"): UTF8_BOM,
    (2, "more/inner.csv"): b"x" * 70_000 + b"\nshort\n",
    (10, "noise"): RANDOM_BYTES,
    (2**40, "one"): b"1",
}


def write_files(folder, files):
    for (bundle_id, file_name), content in files.items():
        (folder / str(bundle_id) / file_name).parent.mkdir(parents=True, exist_ok=True)
        (folder / str(bundle_id) / file_name).write_bytes(content)
    return str(folder)


def numbered_lines(files):
    rows = [
        (*file_key, line_no, line.decode(errors="replace"))
        for file_key, content in sorted(files.items())
        for line_no, line in enumerate(content.removesuffix(b"\n").split(b"\n"), 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


@pytest.mark.parametrize("split_bytes", [1, 50, delivery_folders.SPLIT_BYTES])
def test_lines_and_line_numbers_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    files = {
        file_key: content
        for file_key, content in EDGE_CASE_FILES.items()
        if len(content) < 2000 * split_bytes
    }
    result = read_delivery_folders(spark, write_files(tmp_path, files), split_bytes)
    assert sorted(map(tuple, result.lines.collect())) == numbered_lines(files)
    assert result.skipped.collect() == []


def test_ingestion_reports_skipped_files_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    valid_files = {(1, "train.csv"): b"a\nb\n"}
    output_dir = tmp_path / "out"
    original_read = delivery_folders._up_to_last_byte
    skipped_files = {
        (1, "empty.csv"): b"",
        (3, "broken.csv"): b"c\n",
        ("misc", "x.csv"): b"d\n",
        (1, ".train.csv.crc"): b"e",
    }
    input_dir = write_files(tmp_path / "in", valid_files | skipped_files)

    def read_or_fail(file, split):
        if split["file_name"] == "broken.csv":
            raise OSError("bad disk")
        return original_read(file, split)

    monkeypatch.setattr(delivery_folders, "_up_to_last_byte", read_or_fail)
    for _ in range(2):
        deliveries.ingest_delivery_folders(spark, input_dir, str(output_dir))

    ingested_df = Inputs(spark, str(output_dir / "ingested")).read(CSV_LINES)
    assert sorted(map(tuple, ingested_df.collect())) == numbered_lines(valid_files)
    report = (
        read_csv_parts(output_dir / "reports" / "skipped_files")
        .fillna("")
        .sort_values("problem")
    )
    assert report[["folder", "file_name", "problem"]].astype(
        str
    ).to_numpy().tolist() == [
        ["1", "empty.csv", "empty"],
        ["misc", "", "outside_bundles"],
        ["3", "broken.csv", "unreadable"],
    ]


def test_empty_directory_yields_no_lines_and_duplicate_bundle_folders_raise(
    spark, tmp_path
):
    assert read_delivery_folders(spark, str(tmp_path)).lines.collect() == []
    with pytest.raises(FileNotFoundError, match="csv_lines"):
        deliveries.ingest_sales_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match=r"several folders for the bundle\(s\) \[7\]"):
        read_delivery_folders(
            spark, write_files(tmp_path, {(7, "a"): b"1", ("007", "a"): b"1"})
        )


def test_job_results_match_for_folder_and_table_inputs(spark, sample_dir, tmp_path):
    lines_by_file = (
        read_table(sample_dir, CSV_LINES.name)
        .sort_values("line_no")
        .groupby(["bundle_id", "file_name"])
        .line_text
    )
    input_dir = write_files(
        tmp_path / "in",
        {file_key: "".join(lines + "\n").encode() for file_key, lines in lines_by_file},
    )
    deliveries.ingest_delivery_folders(spark, input_dir, str(tmp_path / "out"))
    sources = [input_dir, str(tmp_path / "out" / "ingested"), sample_dir]

    for job in (deliveries.delivery_to_submission, deliveries.ingest_sales_csv):
        from_folders, from_ingested, from_sample = map_concurrently(
            spark, lambda source, job=job: job(spark, source).toArrow(), sources
        )
        assert_same_rows(from_folders, from_ingested)
        sorted_results = (
            table.sort_by("line_id").drop_columns("line_id").to_pandas()
            for table in (from_folders, from_sample)
        )
        pd.testing.assert_frame_equal(*sorted_results)
        assert len(from_folders) > 0
