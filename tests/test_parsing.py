"""Tests for parsing delimited lines. Input lines are synthetic, and many are intentionally malformed."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.functions.delimited import FEED_DIALECT, Dialect
from feedmill.operators.parsing import (
    apply_header,
    classify_lines,
    malformed_lines,
    parse_delimited,
    split_fields,
)
from feedmill.sources.text import stream_lines
from tests.odd_tables import join_fields

NAMES = ["ID", "orgs_bvid", "signal"]


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "no int, line string")


def collect_in_order(df):
    return [tuple(row)[1:] for row in df.orderBy("no").collect()]


def scan(line):
    """Parse a line with a reference state machine.

    Return its fields, 'open' for an unterminated quote, or 'stray' for unexpected text after a closing quote.
    """
    fields, text, state = [], "", "start"
    for char in line:
        if state == "quoted":
            text, state = (text, "closed") if char == '"' else (text + char, state)
        elif char == ";":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif state == "closed" and char != '"':
            return "stray"
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            text = text + char
            state = "quoted" if state == "closed" else "bare"
    return (
        "open" if state == "quoted" else [*fields, None if state == "start" else text]
    )


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product('a;"', repeat=length)
    ]
    line = F.col("line")
    values = F.expr(f"transform(raw_fields, raw -> {FEED_DIALECT.value_sql('raw')})")
    actual_df = split_fields(make_lines_df(spark, lines)).select(
        "no",
        F.when(F.col("n_fields").isNotNull(), values),
        FEED_DIALECT.has_width(line, 3),
        FEED_DIALECT.ends_inside_quotes(line),
    )
    expected = [
        (
            (None, False, fields == "open")
            if isinstance(fields, str)
            else (fields, len(fields) == 3, False)
        )
        for fields in map(scan, lines)
    ]
    assert collect_in_order(actual_df) == expected


FIELD = st.none() | st.text(st.sampled_from('a;" \\\t \u0085\U0001f600N'), max_size=6)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=40), st.booleans())
def test_fields_round_trip(spark, rows, quote_all):
    lines_df = make_lines_df(spark, [join_fields(row, quote_all) for row in rows])
    assert collect_in_order(parse_delimited(lines_df, 3)) == [
        (*row, None) for row in rows
    ]


def test_malformed_lines_are_preserved_verbatim(spark):
    lines = ["7;a", "8;a;b;c", '9;"open;x', "", " ", "10; last ;x"]
    assert collect_in_order(parse_delimited(make_lines_df(spark, lines), 3)) == [
        *[(None, None, None, line) for line in lines[:3]],
        (None, None, None, " "),
        ("10", " last ", "x", None),
    ]
    assert collect_in_order(
        malformed_lines(make_lines_df(spark, lines), 3).select(
            "no", "n_fields", "reason"
        )
    ) == [
        (2, "too_few_fields"),
        (4, "too_many_fields"),
        (None, "bad_quote"),
        (1, "too_few_fields"),
    ]


def test_parses_very_large_field_with_escaped_quotes(spark):
    text = 'x";' * 1_000_000
    lines_df = make_lines_df(spark, [join_fields(["1", text, None])])
    assert collect_in_order(parse_delimited(lines_df, 3)) == [("1", text, None, None)]
    assert malformed_lines(lines_df, 3).isEmpty()


def test_width_defaults_to_most_common_field_count_including_one(spark):
    parsed_df = parse_delimited(make_lines_df(spark, ["a", '"b;c"', "d;e", "f;g", '"']))
    assert collect_in_order(parsed_df) == [
        ("a", None),
        ("b;c", None),
        (None, "d;e"),
        (None, "f;g"),
        (None, '"'),
    ]


def test_streaming_input_requires_explicit_width(spark, tmp_path):
    with pytest.raises(ValueError, match="width"):
        parse_delimited(stream_lines(spark, str(tmp_path)))


@pytest.mark.parametrize("sep", ["|", "\t", "]", "^", "\\"])
def test_supports_custom_dialects(spark, sep):
    lines_df = make_lines_df(spark, [f"'a{sep}''b'{sep}\"c;", f"x{sep}'y'"])
    classified_df = classify_lines(lines_df, ["x", "y"], Dialect(sep, "'")).select(
        "no", "kind", "col0", "col1"
    )
    assert collect_in_order(classified_df) == [
        ("record", f"a{sep}'b", '"c;'),
        ("header", "x", "y"),
    ]


def test_drops_header_rows_at_any_position(spark):
    lines = ["1;a;x", '"ID";orgs_bvid;"signal"', "ID;orgs_bvid;", "id;orgs_bvid;signal"]
    parsed_df = parse_delimited(make_lines_df(spark, lines), 3).drop("corrupt_line")
    renamed_df = apply_header(parsed_df, NAMES)
    assert renamed_df.columns == ["no", *NAMES]
    assert collect_in_order(renamed_df) == [
        ("1", "a", "x"),
        ("ID", "orgs_bvid", None),
        ("id", "orgs_bvid", "signal"),
    ]
    assert apply_header(parsed_df, NAMES, "absent").count() == 4
    assert apply_header(parsed_df, NAMES, rename=False).columns == parsed_df.columns
    assert apply_header(parsed_df, None).count() == 4
    with pytest.raises(ValueError, match="names"):
        apply_header(parsed_df, None, "present")


def test_drops_header_rows_from_table_with_numeric_columns(spark):
    rows = [(None, "orgs_bvid", "signal"), (None, "a", "x"), (1, "orgs_bvid", "signal")]
    df = spark.createDataFrame(rows, "col0 long, col1 string, col2 string")
    assert set(map(tuple, apply_header(df, NAMES).collect())) == set(rows[1:])


@pytest.mark.parametrize(
    ("sep", "quote"), [("\\", "'"), ("'", "\\"), ("$", "{"), ("\t", "`"), ("§", "😀")]
)
def test_supports_sql_special_characters_as_delimiter_and_quote(spark, sep, quote):
    lines = [
        f"a{sep}{quote}b{sep}{quote * 2}c{quote}{sep}",
        f"{quote * 2}{sep} {sep}z",
        f"a{sep}{quote}open{sep}",
    ]
    parsed_df = parse_delimited(
        spark.createDataFrame(zip(lines), "line string"), 3, Dialect(sep, quote)
    )
    expected = [
        ("a", f"b{sep}{quote}c", None, None),
        ("", " ", "z", None),
        (None, None, None, lines[2]),
    ]
    assert list(map(tuple, parsed_df.collect())) == expected
