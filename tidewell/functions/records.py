"""Parsing of crime extract lines and person payloads into typed columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import _col, decode_utf8
from tidewell.schemas import BIRTH_DATE_FORMAT, CRIME_DDL, CSV_OPTIONS, PERSON_DDL

# A double-quoted CSV field; quotes never occur inside a field's text.
QUOTED_FIELD_PATTERN = '"[^"]*"'

_CORRUPT = "_corrupt_record"

# Only standard JSON is well-formed: no single quotes, no NaN.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON number outside strings, with everything since the number before it.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# What stands before a number inside an object or array.
_BEFORE_NUMBER = r"[:,\[]\s*[-0-9]"

# A private-use character that marks numbers while a text is parsed.
_MARK = "\uf8a9"

# The one accepted form of a birth date, as written.
BIRTH_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def parse_crime_line(line: Column | str) -> Column:
    """Parse one extract line into the seven declared string fields.

    Uses the same CSV parser and options as the drop-directory stream, so a line read
    here and the same line read from a landed file give the same record: commas inside
    double quotes do not separate, quotes are removed, an empty field or ``""`` is
    NULL, missing trailing fields are NULL and fields after the seventh are dropped.
    Nothing is trimmed.
    """
    return F.from_csv(_col(line), CRIME_DDL, CSV_OPTIONS)


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields of a line, commas inside quotes excluded."""
    unquoted = F.regexp_replace(_col(line), QUOTED_FIELD_PATTERN, "")
    return F.size(F.split(unquoted, ",", -1))


def parse_json(
    text: Column | str, schema: str, corrupt_column: str | None = None
) -> Column:
    """Parse JSON text into a struct with a declared schema of string fields.

    Missing keys give NULL, other keys are ignored and keys match exactly. A number,
    boolean, object or array in a field gives its compact JSON text, numbers as they are
    written. Malformed text never fails the row: its fields are NULL, and
    ``corrupt_column`` (when given, as an extra string field) holds a text, which tells
    it apart from a valid object with missing keys. NULL or empty text gives a NULL
    struct.
    """
    original = _col(text)
    # Spark's parser rewrites numbers but leaves strings alone, so numbers are parsed as marked
    # strings. A text that holds the mark itself is parsed as it is.
    marked = original.rlike(_BEFORE_NUMBER) & ~original.contains(_MARK)
    read = F.when(marked, F.regexp_replace(original, _NUMBER, f'$1"{_MARK}$2{_MARK}"')).otherwise(original)
    options = dict(_STRICT_JSON)
    if corrupt_column is not None:
        schema = f"{schema}, {corrupt_column} string"
        options |= {"columnNameOfCorruptRecord": corrupt_column, "mode": "PERMISSIVE"}
    names = [field.split()[0] for field in schema.split(",")]

    def as_written(parsed: Column) -> Column:
        fields = (F.regexp_replace(parsed["of"][name], f'"?{_MARK}"?', "").alias(name) for name in names)
        return F.when(parsed["marked"] & parsed["of"].isNotNull(), F.struct(*fields)).otherwise(parsed["of"])

    return once(F.struct(F.from_json(read, schema, options).alias("of"), marked.alias("marked")), as_written)


def is_one_json_value(text: Column | str) -> Column:
    """True when the text is a single well-formed JSON value with nothing after it.

    The parser stops after the first value, so the text is read as the first of two
    array elements: anything more than one value breaks the array or adds an element. The
    second element is a hash of the text, which the text can't hold itself.
    """
    value = _col(text)
    end = F.hex(F.xxhash64(value))
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == end), F.lit(False))


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Parse text to an instant with a datetime pattern; text that does not fit gives
    NULL instead of an error, whatever the session's ANSI setting."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_person(value: Column | str) -> Column:
    """Parse a person payload (bytes) into a struct.

    Fields: ``firstName``, ``lastName``, ``birthDate`` (an instant) and ``is_object``,
    which is true only for text holding one well-formed JSON object. When it is false
    the three person fields are NULL. Invalid bytes are read as U+FFFD and alone make no
    field NULL. Keys match exactly; a number, object or array in a field gives its
    compact JSON text.
    """
    text = decode_utf8(value)

    def person(p: Column) -> Column:
        is_object = F.coalesce(p["of"].isNotNull() & p["of"][_CORRUPT].isNull() & p["whole"], F.lit(False))
        return F.struct(
            F.when(is_object, p["of"]["firstName"]).alias("firstName"),
            F.when(is_object, p["of"]["lastName"]).alias("lastName"),
            parse_birth_date(F.when(is_object, p["of"]["birthDate"])).alias("birthDate"),
            is_object.alias("is_object"),
        )

    parsed = parse_json(text, PERSON_DDL, _CORRUPT).alias("of")
    return once(F.struct(parsed, is_one_json_value(text).alias("whole")), person)


def parse_birth_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss.SSS`` plus a ``+hhmm`` offset to an instant.

    Any other form (``Z``, ``+hh:mm``, no or six fraction digits, surrounding spaces,
    impossible dates) gives NULL instead of an error.
    """
    text = _col(c)
    return parse_timestamp(F.when(text.rlike(BIRTH_DATE_PATTERN), text), BIRTH_DATE_FORMAT)
