"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tillcast.runtime import new_temp_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20
_SCAN_BLOCK_SIZE = 128
# The decoder strips one leading byte-order mark, so an extra one is prepended to every slice.
_UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")

TextSlicer = Callable[[Column, Column], Column]


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory.

    Rows are large, so this caps the session's Arrow batch size at a few megabytes unless a limit is already set.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_temp_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def sample_texts(
    df: DataFrame, column: str, max_texts: int, max_bytes: int
) -> list[str]:
    """Collect up to `max_texts` distinct, untruncated texts for model fitting, totalling at most `max_bytes`.

    Texts are selected in hash order, so the sample does not depend on partitioning or row order.
    """
    texts_df = df.select(text_or_empty(column).alias("text")).withColumn(
        "rank", xxhash64("text")
    )
    sizes_df = (
        texts_df.select("rank", octet_length("text"))
        .distinct()
        .orderBy("rank")
        .limit(max_texts)
    )
    ranks, remaining_bytes = [], max_bytes
    for rank, size in sizes_df.collect():
        if size <= remaining_bytes:
            ranks.append(rank)
            remaining_bytes -= size
    if not ranks:
        return []
    sample_df = texts_df.filter(f"rank IN ({', '.join(map(str, ranks))})").distinct()
    return [text for _, text in sorted(sample_df.select("rank", "text").collect())]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]


def with_text_slicer(
    text: Column | str, func: Callable[[TextSlicer], Column]
) -> Column:
    """Return `func(slice_text)`, where `slice_text(start, end)` slices the text by zero-based code point offsets.

    `substring` scans from the first character, so taking many slices of a long text would take quadratic time.
    Slicing a fixed-width UTF-32 copy avoids the scan.
    """

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), byte_slice), "UTF-32")

        return func(slice_text)

    return evaluate_once(encode(text, "UTF-32"), apply_with_slicer)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array of non-negative integers, with a leading 0.

    Appending to an array copies it, so the scan works in blocks to stay fast on very long arrays.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        return aggregate(items, array(initial), accumulate)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), F.size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        scans = zip_with(blocks, F.slice(scan(totals, lit(0)), 1, F.size(blocks)), scan)
        return flatten(
            transform(scans, lambda block: F.slice(block, 1, _SCAN_BLOCK_SIZE))
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
