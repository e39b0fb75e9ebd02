"""Declared record schemas. Nothing is inferred: every source is read with one of these."""

from pyspark.sql import types as T

# The seven positional fields of a crime extract line, in file order.
CRIME_FIELDS = (
    "city_code",
    "city",
    "major_category",
    "minor_category",
    "value",
    "year",
    "month",
)

CRIME_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CRIME_FIELDS])

CRIME_DDL = ", ".join(f"{name} string" for name in CRIME_FIELDS)

# Columns of a topic record, as a Kafka source delivers them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# JSON payload of the person topic; every field is read as a string first.
PERSON_FIELDS = ("firstName", "lastName", "birthDate")
PERSON_DDL = ", ".join(f"{name} string" for name in PERSON_FIELDS)

# How a birth instant is written: milliseconds and a +hhmm / -hhmm offset.
BIRTH_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# How extracts are written: a backslash is an ordinary character, also inside quotes.
CSV_OPTIONS = {"escape": '"'}
