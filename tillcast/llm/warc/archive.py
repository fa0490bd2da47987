"""Archive web pages as WARC records with payload deduplication."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)

from tillcast.llm.frames import materialise
from tillcast.llm.warc.source import read_warc, write_warc
from tillcast.operators.joins import join_lookup

MIN_REVISIT_BYTES = 1000
# The WARC 1.1 profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_HEADERS = (
    "page_id long, warc_type string, warc_target_uri string, warc_record_id string, warc_refers_to string, "
    "warc_payload_digest string, payload_length long, refers_to_page_id long"
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to the archives in `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: every row with the largest page id becomes a
    response record, and the rest become revisit records that reference it and omit the payload. Null html is an empty
    payload, a null url or id omits its header, and a page with a null id is always a response. Other columns are
    ignored, and empty input produces a folder with no archives. A task holds a few copies of its longest page in
    memory. `options` are passed to the data source.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    payload_length = octet_length("payload")
    by_digest = hashed_pages.filter(payload_length >= min_revisit_bytes).groupBy(
        "digest"
    )
    id_ranges = by_digest.agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("lowest")
    )
    originals = materialise(
        id_ranges.filter("lowest < original").drop("lowest"), "originals"
    )

    is_revisit = col("page_id") < col("original")
    warc_date = lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = join_lookup(hashed_pages, originals, ["digest"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id("page_id", "digest", warc_date).alias("warc_record_id"),
        warc_date.alias("warc_date"),
        col("url").alias("warc_target_uri"),
        concat(lit("sha1:"), "digest").alias("warc_payload_digest"),
        when(is_revisit, REVISIT_PROFILE).alias("warc_profile"),
        when(is_revisit, _record_id("original", "digest", warc_date)).alias(
            "warc_refers_to"
        ),
        lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        when(is_revisit, col("original")).alias("refers_to_page_id"),
        payload_length.alias("payload_length"),
        format_string(_HTTP_HEADER, payload_length).cast("binary").alias("http_header"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, folder, **options)


def read_archived_pages(
    spark: SparkSession, folder: str, payloads: bool = True, **options: object
) -> DataFrame:
    """Read the records written by `archive_pages`. If `payloads` is false, only headers are decoded."""
    return read_warc(
        spark,
        folder,
        _PAGE_HEADERS + (", payload binary" if payloads else ""),
        **options,
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID, so revisits can derive their original's id and task retries produce the same ids."""
    digest = md5(concat_ws(" ", *key_cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
