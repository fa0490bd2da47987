"""String ID builders, and strict parsers that return null for malformed input instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    split,
    transform,
    when,
)

from tillcast.panel import SERIES

DATE_FORMAT = "yyyy-MM-dd"
ID_SEPARATOR = "_"

# Accepted value formats in raw text input.
KEY_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
FLAG_PATTERN = "(?i:true|false)"
MISSING_MARKERS = ("", "NA", "NaN")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TYPES = {"string": "STRING", "double": r"BIGINT|DOUBLE|DECIMAL\(.*\)"}


def series_id() -> Column:
    """Build the `store_dept` ID that identifies a series in long-format tables."""
    return concat_ws(ID_SEPARATOR, *SERIES)


def request_id() -> Column:
    """Build the `store_dept_yyyy-MM-dd` ID that identifies a row in a forecast file."""
    return concat_ws(ID_SEPARATOR, *SERIES, col("ds").cast("string"))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_key(text: Column) -> Column:
    """Parse a store or department number."""
    return when(full_match(text, KEY_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return when(full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with no exponent, plus sign or thousands separator."""
    return when(full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Parse a case-insensitive `true` or `false` as a boolean."""
    return when(full_match(text, FLAG_PATTERN), text.try_cast("boolean"))


def split_fields(line: Column, trim_chars: str) -> Column:
    """Split a line on commas and strip `trim_chars` from both ends of each field."""
    return transform(split(line, ","), lambda field: btrim(field, lit(trim_chars)))


def get_json_field(text: Column, field_name: str, data_type: str) -> Column:
    """Extract a top-level `string` or `double` field from a JSON object.

    Return null if the field is missing or has another JSON type, or if the text is not exactly one valid object.
    """
    # Spark's parser stops after the first value and ignores trailing content. To detect it, wrap the text in an array
    # with a second, sentinel element holding the text's hash. The parser only reaches it after a well-formed object.
    sentinel = md5(text)
    parsed = from_json(
        concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]')),
        f"array<struct<`{field_name}` variant, _seal string>>",
        _STRICT_JSON,
    )
    value = get(parsed, 0)[field_name]
    is_valid = (get(parsed, 1)["_seal"] == sentinel) & full_match(
        schema_of_variant(value), _JSON_TYPES[data_type]
    )
    return when(is_valid, value.try_cast(data_type))
