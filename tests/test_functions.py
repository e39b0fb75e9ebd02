import datetime as dt
import math

from pyspark.sql import functions as F

from tidewell.functions import (
    csv_field_count,
    decode_utf8,
    is_decimal_number,
    is_utf8,
    parse_birth_date,
    parse_crime_line,
    parse_person,
    split_on_space,
    to_double,
    whitespace_words,
)
from tidewell.schemas import CRIME_FIELDS


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_decode_utf8_substitutes_each_maximal_invalid_subpart(spark):
    # Deliberately corrupted byte strings, made up for the test.
    cases = [b"a\xff\xfe", b"caf\xc3\xa9", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"ab\xe2\x82", b"", None]
    df = one_col(spark, cases, "v binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    want = [None if c is None else c.decode("utf-8", "replace") for c in cases]
    assert got == want


def test_is_utf8_rejects_overlong_surrogate_and_out_of_range(spark):
    # Made-up byte strings: valid text, overlong, surrogate, out-of-range and cut-off forms.
    cases = [b"ok", b"", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"ab\xe2\x82", "é".encode(), None]
    got = [r[0] for r in one_col(spark, cases, "v binary").select(is_utf8("v")).collect()]
    assert got == [True, True, False, False, False, False, True, None]


def test_to_double_reads_numbers_and_nulls_junk(spark):
    cases = ["2.5", " 3 ", "1e2", "NaN", "-Infinity", "1.0", "x", "", "n/a", "-", None, "0x10", "1d", ".5", "7."]
    got = [r[0] for r in one_col(spark, cases, "v string").select(to_double("v")).collect()]
    assert got[:3] == [2.5, 3.0, 100.0]
    assert math.isnan(got[3])
    assert got[4] == float("-inf")
    assert got[5:] == [1.0, None, None, None, None, None, None, None, 0.5, 7.0]


def test_to_double_does_not_depend_on_ansi_mode(spark):
    df = one_col(spark, ["x", "2"], "v string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert [r[0] for r in df.select(to_double("v")).collect()] == [None, 2.0]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_is_decimal_number_excludes_special_words(spark):
    cases = [" 2", "1e5", "NaN", "Infinity", "x", None]
    got = [r[0] for r in one_col(spark, cases, "v string").select(is_decimal_number("v")).collect()]
    assert got == [True, True, False, False, False, False]


def test_split_on_space_keeps_empty_tokens(spark):
    cases = ["a  b ", "", None, "a\nb", "x\ty z"]
    got = [r[0] for r in one_col(spark, cases, "v string").select(split_on_space("v")).collect()]
    assert got == [["a", "", "b", ""], [""], None, ["a\nb"], ["x\ty", "z"]]


def test_whitespace_words_drops_empty_pieces(spark):
    cases = ["  Hello\tWORLD\r\n x ", "", "\x0b\x0c"]
    got = [r[0] for r in one_col(spark, cases, "v string").select(whitespace_words("v")).collect()]
    assert got == [["Hello", "WORLD", "x"], [], []]


def test_parse_crime_line_matches_declared_rules(spark):
    lines = [
        'K1,Ashmere,"Deception, Forgery",Card,0,2008,12',
        'a,,"",d, 2,2016 ,03',
        "a,b",
        "a,b,c,d,e,f,g,x",
        '"Sankt Øreby",B ,c,d,e,f,g',
    ]
    df = one_col(spark, lines, "line string").select(parse_crime_line("line").alias("r")).select("r.*")
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(CRIME_FIELDS)
    assert got == [
        ("K1", "Ashmere", "Deception, Forgery", "Card", "0", "2008", "12"),
        ("a", None, None, "d", " 2", "2016 ", "03"),
        ("a", "b", None, None, None, None, None),
        ("a", "b", "c", "d", "e", "f", "g"),
        ("Sankt Øreby", "B ", "c", "d", "e", "f", "g"),
    ]


def test_csv_field_count_ignores_quoted_commas(spark):
    lines = ['a,"b, c",d', "a,b,c,d,e,f,g,", "", "x"]
    got = [r[0] for r in one_col(spark, lines, "line string").select(csv_field_count("line")).collect()]
    assert got == [3, 8, 1, 1]


def test_parse_birth_date_accepts_only_the_declared_form(spark):
    good = "2001-02-03T04:05:06.789+0530"
    bad = ["2001-02-03T04:05:06.789Z", "2001-02-03T04:05:06.789+05:30", "2001-02-03T04:05:06+0000",
           "2001-02-03T04:05:06.789123+0000", "2001-02-30T04:05:06.789+0000", " " + good, "unknown", "", None]
    got = [r[0] for r in one_col(spark, [good, *bad], "v string").select(
        F.unix_millis(parse_birth_date("v"))).collect()]
    want = int(dt.datetime(2001, 2, 2, 22, 35, 6, 789000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [want] + [None] * len(bad)


def test_parse_person_handles_dirty_payloads(spark):
    # Made-up payloads for the test.
    payloads = [
        b'{"firstName": "Ana", "lastName": "Lee", "birthDate": "1984-10-26T03:52:14.449+0000"}',
        b'{"firstName": {"given" : "Arlo"}, "lastName": 12, "birthDate": 19840101, "x": 1}',
        b'{"FirstName": "A", "lastname": "B", "birthDate": null}',
        b"{bad",
        b'[{"firstName": "A"}]',
        b"null",
        b"",
        None,
        b'{"firstName": "\\u00e9 x ", "lastName": "Z"}',
        b'{"firstName": "caf\xff", "lastName": "Z"}',
    ]
    df = one_col(spark, payloads, "v binary").select(parse_person("v").alias("p")).select("p.*")
    got = [(r.firstName, r.lastName, r.birthDate is not None, r.is_object) for r in df.collect()]
    assert got == [
        ("Ana", "Lee", True, True),
        ('{"given":"Arlo"}', "12", False, True),
        (None, None, False, True),
        (None, None, False, False),
        (None, None, False, False),
        (None, None, False, False),
        (None, None, False, False),
        (None, None, False, False),
        ("é x ", "Z", False, True),
        ("caf\ufffd", "Z", False, True),
    ]


def test_split_text_and_general_parsers(spark):
    from tidewell.functions import parse_json, parse_timestamp, split_text

    # Made-up JSON texts for the test, one deliberately malformed.
    df = one_col(spark, ['{"a": "x", "b": [1, 2]}', "{bad", ""], "v string")
    got = [tuple(r) for r in df.select(parse_json("v", "a string, b string", "bad").alias("p")).select("p.*").collect()[:2]]
    assert got == [("x", "[1,2]", None), (None, None, "{bad")]
    assert df.select(parse_json("v", "a string").alias("p")).collect()[2].p is None
    assert one_col(spark, ["a-b--c"], "v string").select(split_text("v", "-")).first()[0] == ["a", "b", "", "c"]
    ts = one_col(spark, ["2020-01-02 03:04", "junk"], "v string").select(
        F.unix_millis(parse_timestamp("v", "yyyy-MM-dd HH:mm"))).collect()
    assert [r[0] for r in ts] == [1577934240000, None]


def test_parse_crime_line_agrees_with_a_plain_csv_reader(spark):
    import csv

    from hypothesis import given, settings
    from hypothesis import strategies as st

    plain = st.text(alphabet=st.sampled_from(list("ab Z9.-'éØ")), max_size=6)
    field = st.one_of(plain, plain.map(lambda t: f'"{t}"'), plain.map(lambda t: f'"{t}, x"'))
    lines = st.lists(field, min_size=1, max_size=9).map(",".join).filter(lambda line: line != "")

    cases = []

    @settings(max_examples=150, deadline=None)
    @given(lines)
    def collect(line):
        cases.append(line)

    collect()
    df = one_col(spark, cases, "line string")
    got = [tuple(r.r) for r in df.select(parse_crime_line("line").alias("r")).collect()]
    counts = [r[0] for r in df.select(csv_field_count("line")).collect()]
    for line, parsed, count in zip(cases, got, counts):
        fields = next(csv.reader([line]))
        assert count == len(fields), line
        want = [f if f != "" else None for f in (fields + [""] * 7)[:7]]
        assert list(parsed) == want, line


def test_only_one_whole_json_object_is_a_person(spark):
    from tidewell.functions import parse_person

    # Payloads made up for this test; all but the first two are malformed.
    good = ['{"firstName":"A"}', ' {"firstName":"A", "x":[1,"~"]} ']
    bad = ['{"firstName":"A"} trailing', '{"firstName":"A"}{"firstName":"B"}', '{"firstName":"A"},"~"',
           "{'firstName':'A'}", '{"firstName":NaN}', '{"firstName":"A"}]', '[{"firstName":"A"}]', "null"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, v string")
    got = df.select("i", parse_person(df.v.cast("binary")).alias("p")).orderBy("i").select("p.firstName", "p.is_object")
    assert [tuple(r) for r in got.collect()] == [("A", True)] * 2 + [(None, False)] * len(bad)


def test_birth_dates_have_one_form(spark):
    from tidewell.functions.records import parse_birth_date

    df = spark.createDataFrame([("2001-02-03T04:05:06.789+0000",), ("+12001-02-03T04:05:06.789+0000",)], "v string")
    assert [r[0] is None for r in df.select(parse_birth_date("v")).collect()] == [False, True]


def test_parse_person_keeps_numbers_as_written(spark):
    # Made-up payloads.
    long = "9" * 30
    cases = {
        '{"firstName": 1.50, "lastName": -1e2}': ("1.50", "-1e2"),
        '{"firstName": %s, "lastName": {"a": 1.50, "b": ["2", 3E+5, true, null]}}' % long: (
            long, '{"a":1.50,"b":["2",3E+5,true,null]}'),
        '{"firstName": "1.50", "lastName": "a \\"7\\" b"}': ("1.50", 'a "7" b'),
        '{"firstName": "\uf8a9", "lastName": "x"}': ("\uf8a9", "x"),
        '{"firstName": "A", "lastName": "%s", "n": [%s]}' % ("\\n" * 50_000, '"a", 1, ' * 50_000 + "2"): ("A", "\n" * 50_000),
        '{"firstName": 1.2.3}': (None, None),
        '{"firstName": 012}': (None, None),
        '{"firstName":"A"},"~"] junk': (None, None),
        '{"firstName":"A"} junk': (None, None),
    }
    df = one_col(spark, [c.encode() for c in cases], "v binary")
    got = [(r[0]["firstName"], r[0]["lastName"]) for r in df.select(parse_person("v")).collect()]
    assert got == list(cases.values())
