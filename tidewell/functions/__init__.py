"""Column-level functions: decoding, number reading, tokenizing and record parsing."""

from tidewell.functions.records import (
    csv_field_count,
    parse_birth_date,
    parse_crime_line,
    parse_json,
    parse_person,
    parse_timestamp,
)
from tidewell.functions.text import (
    decode_utf8,
    is_decimal_number,
    is_utf8,
    split_on_space,
    split_text,
    to_double,
    whitespace_words,
)

__all__ = [
    "csv_field_count",
    "decode_utf8",
    "is_decimal_number",
    "is_utf8",
    "parse_birth_date",
    "parse_crime_line",
    "parse_json",
    "parse_person",
    "parse_timestamp",
    "split_on_space",
    "split_text",
    "to_double",
    "whitespace_words",
]
