"""Parsing and validation of untrusted raw CSV deliveries, represented as one row per line.

Unlike `tables.read_delivered_csv`, parsing does not fail on an invalid line: each line gets a status, and invalid
lines keep their raw text so they can be returned to the sender.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillcast.functions.text import (
    MISSING_MARKERS,
    parse_date,
    parse_flag,
    parse_key,
    parse_number,
    split_fields,
)
from tillcast.panel import ROW_KEY
from tillcast.runtime import checkpoint
from tillcast.sources.tables import BUNDLE, TEMPLATE, Table

EXPECTED_FILES = tuple(table.csv_file for table in BUNDLE.values())

BLANKS = " \r"
FIELD_PADDING = BLANKS + '"'
HEADER_PADDING = FIELD_PADDING + "\N{BYTE ORDER MARK}"

_PARSERS = {
    "bigint": parse_key,
    "date": parse_date,
    "double": parse_number,
    "boolean": parse_flag,
}


class InvalidDeliveryError(ValueError):
    """Raised when a delivery fails validation because of malformed lines or duplicate keys."""


def build_bundle_inventory(lines: DataFrame) -> DataFrame:
    """Report the presence, data row count and header columns of each of the `EXPECTED_FILES` in every bundle."""
    file_name = when(
        col("file_name").isin(*EXPECTED_FILES), col("file_name")
    ).otherwise("unexpected")
    file_stats = lines.groupBy("bundle_id", file_name.alias("file_name")).agg(
        struct(
            count_if(_is_data_line()).alias("row_count"),
            F.max(when(col("line_no") == 1, col("line_text"))).alias("header"),
        ).alias("file")
    )
    bundles = file_stats.groupBy("bundle_id").agg(
        map_from_entries(collect_list(struct("file_name", "file"))).alias("files"),
        (count_if(col("file_name").isin(*EXPECTED_FILES)) == len(EXPECTED_FILES)).alias(
            "bundle_complete"
        ),
    )
    file_info = col("files")[col("file_name")]
    column_names = split_fields(file_info["header"], HEADER_PADDING)
    return bundles.withColumn("file_name", explode(lit(list(EXPECTED_FILES)))).select(
        "bundle_id",
        "file_name",
        file_info.isNotNull().alias("present"),
        coalesce(file_info["row_count"], lit(0)).alias("row_count"),
        array_size(column_names).alias("column_count"),
        array_join(column_names, ", ").alias("column_names"),
        "bundle_complete",
    )


def incomplete_bundles(inventory: DataFrame) -> DataFrame:
    """Return one row per incomplete bundle, listing its missing files."""
    missing = array_join(sort_array(collect_list("file_name")), ", ")
    return (
        inventory.filter(~col("present"))
        .groupBy("bundle_id")
        .agg(missing.alias("missing_files"))
    )


def classify_lines(
    lines: DataFrame, table: Table, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse the data lines of `table`'s CSV file across all bundles into typed columns with a `status`.

    Lines that do not match the table's schema are 'malformed' and have null values. Among valid lines with the same
    row key and `extra_keys`, the first by `line_id` is 'ok' and the rest are 'duplicate'.
    """
    fields = StructType.fromDDL(table.schema).fields
    raw_values = [get("fields", position) for position in range(len(fields))]
    parsed_cols = {
        field.name: _parse(raw_value, field)
        for raw_value, field in zip(raw_values, fields, strict=True)
    }
    is_valid = size("fields") == len(fields)
    for raw_value, field in zip(raw_values, fields, strict=True):
        is_valid &= isnotnull(field.name) | (
            lit(_is_optional(field)) & raw_value.isin(*MISSING_MARKERS)
        )

    parsed = checkpoint(
        lines.filter((col("file_name") == table.csv_file) & _is_data_line())
        .withColumn("fields", split_fields(col("line_text"), FIELD_PADDING))
        .withColumns(parsed_cols)
        .withColumn("good", is_valid)
        .select(
            *lines.columns,
            "good",
            *(when(col("good"), col(name)).alias(name) for name in parsed_cols),
        )
    )
    # Join back on the unique line_id to avoid data skew from heavily duplicated keys.
    key_cols = [name for name in parsed_cols if name in ROW_KEY]
    first_line_ids = (
        parsed.filter("good")
        .groupBy(*extra_keys, *key_cols)
        .agg(F.min("line_id").alias("line_id"))
    )
    flagged = parsed.join(
        first_line_ids.select("line_id", lit("ok").alias("status")).hint("merge"),
        "line_id",
        "left",
    )
    status = coalesce("status", when(col("good"), "duplicate").otherwise("malformed"))
    return flagged.select(*lines.columns, status.alias("status"), *parsed_cols)


def extract_template_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of every bundle's template, including malformed ones, with the first field as `id`."""
    template_lines = lines.filter(
        (col("file_name") == TEMPLATE.csv_file) & _is_data_line()
    )
    first_field = btrim(substring_index("line_text", ",", 1), lit(FIELD_PADDING))
    return template_lines.select(
        "line_id", "bundle_id", "line_no", first_field.alias("id")
    )


def require_valid_lines(classified: DataFrame) -> None:
    """Raise `InvalidDeliveryError` if any line is not 'ok', reporting the count and first `line_id` per status."""
    counts = (
        classified.filter(col("status") != "ok")
        .groupBy("status")
        .agg(F.count("*"), F.min("line_id"))
    )
    errors = [
        f"{count} {status} line(s), first at line_id {line_id}"
        for status, count, line_id in sorted(counts.collect())
    ]
    if errors:
        raise InvalidDeliveryError("; ".join(errors))


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (btrim("line_text", lit(BLANKS)) != "")


def _is_optional(field: StructField) -> bool:
    return field.name not in (*ROW_KEY, "is_holiday")


def _parse(raw_value: Column, field: StructField) -> Column:
    parser = _PARSERS.get(field.dataType.simpleString())
    return (
        parser(raw_value)
        if parser
        else when(~raw_value.isin(*MISSING_MARKERS), raw_value)
    )
