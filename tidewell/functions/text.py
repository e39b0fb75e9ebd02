"""Column functions for payload bytes, numbers written as text, and tokens.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never send a row to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or exponent notation with optional surrounding white space.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The special floating point words a conviction count may also hold.
SPECIAL_NUMBER_PATTERN = r"^\s*(NaN|[+-]?Infinity)\s*$"

# Characters that separate words in normalized counting: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE_RUN_PATTERN = "[ \\t\\n\\r\\f\\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Read bytes as UTF-8 text.

    NULL stays NULL. Invalid byte sequences never fail the row: each maximal invalid
    subpart becomes U+FFFD, the Unicode substitution character.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (NULL for NULL input).

    Truncated sequences, overlong forms, surrogates and code points above U+10FFFF
    are all rejected. The empty value is valid.
    """
    return F.is_valid_utf8(_col(c).cast("string"))


def is_decimal_number(c: Column | str) -> Column:
    """True when the text is a number in decimal or exponent notation."""
    return F.coalesce(_col(c).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def to_double(c: Column | str) -> Column:
    """Read text as a double; anything that is not a number gives NULL.

    Accepts signed decimal or exponent notation, NaN and Infinity, with surrounding
    white space. Never raises, whatever the session's ANSI setting.
    """
    text = _col(c)
    numeric = text.rlike(DECIMAL_NUMBER_PATTERN) | text.rlike(SPECIAL_NUMBER_PATTERN)
    return F.when(numeric, text.try_cast("double"))


def split_text(c: Column | str, pattern: str = " ") -> Column:
    """Split text at every match of the regular expression ``pattern``.

    Empty pieces are kept (two adjacent separators give an empty token, as does a
    leading or trailing one); NULL gives NULL.
    """
    return F.split(_col(c), pattern, -1)


def split_on_space(c: Column | str) -> Column:
    """Split text at every single space, keeping empty tokens; NULL gives NULL.

    Tab, newline and carriage return do not split.
    """
    return split_text(c, " ")


def whitespace_words(c: Column | str) -> Column:
    """Split text at runs of white space and drop the empty pieces."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN_PATTERN, -1), lambda w: w != F.lit(""))
