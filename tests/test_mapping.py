"""Tests for type inference, column mappings, and mixed-type and all-null columns. Edge-case tokens are synthetic."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedmill.functions.tokens import infer_token_type
from feedmill.operators.counting import count_distinct_by
from feedmill.operators.inference import infer_types
from feedmill.operators.mapping import (
    SAMPLE_ROWS,
    apply_mapping,
    drop_null_fields,
    filter_non_empty,
    project,
    resolve_choice,
)
from tests.comparing import to_sorted_rows

VALUES_BY_TYPE = {
    "long": ["0", "-0", "+5", "9223372036854775807", "-9223372036854775808"],
    "double": ["1.", ".5", "-.5", "1e3", "1.5E-2", "1e999", "92233720368547758080.0"],
    "string": [
        "007",
        " 1",
        "1 ",
        "1\n",
        "NaN",
        "0,5",
        "1d",
        ".",
        "-",
        "1e",
        "00.5",
        "9223372036854775808",
    ],
    None: [None, ""],
}


def texts(spark, **columns):
    schema = ", ".join(f"{name} string" for name in columns)
    return spark.createDataFrame(list(zip(*columns.values())), schema)


def test_infers_token_types(spark):
    expected = {
        token: type_name
        for type_name, tokens in VALUES_BY_TYPE.items()
        for token in tokens
    }
    actual_df = texts(spark, token=list(expected)).select(
        "token", infer_token_type(F.col("token"))
    )
    assert dict(actual_df.collect()) == expected


def test_infers_column_types(spark):
    columns = {
        "long": ["1", "-2", None],
        "double": ["1", "2.5", "1e3"],
        "choice<long,string>": ["1", "n/a", None],
        "choice<double,string>": ["1", "2.5", "1d"],
        "string": ["007", " 1 ", ""],
        "void": ["", "", None],
    }
    df = texts(spark, **{f"c{i}": tokens for i, tokens in enumerate(columns.values())})
    assert [
        row.inferred_type for row in infer_types(df).orderBy("position").collect()
    ] == list(columns)


def test_mapping_selects_renames_and_casts(spark):
    df = texts(spark, a=["1", "1.5", ""], b=["", None, " x"], unmapped=["u"] * 3)
    mappings = [
        ("b", "string", "with-hyphen.dot", "string"),
        ("a", "long", "as_long", "long"),
        ("a", "double", "as_double", "double"),
        ("a", "long", "long_text", "string"),
        ("absent", "long", "filled", "double"),
    ]
    mapped_df = apply_mapping(df, mappings)
    assert mapped_df.columns == [target for _, _, target, _ in mappings]
    assert [dtype for _, dtype in mapped_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert set(to_sorted_rows(mapped_df)) == {
        ("", 1, 1.0, "1", None),
        (None, None, 1.5, None, None),
        (" x", None, None, None, None),
    }


def test_type_mismatch_error_and_keep_modes(spark):
    mapping = [("a", "long", "id", "long")]
    assert to_sorted_rows(
        apply_mapping(texts(spark, a=["1", ""]), mapping, "error")
    ) == [(1,), (None,)]
    with pytest.raises(PySparkException, match="a is not a long: n/a"):
        apply_mapping(texts(spark, a=["1", "n/a"]), mapping, "error").collect()
    mapped_df = apply_mapping(texts(spark, a=["1", "n/a"]), mapping, "keep")
    assert mapped_df.dtypes == [("id", "struct<long:bigint,string:string>")]


@pytest.mark.parametrize(
    ("mappings", "problem"),
    [
        ([("a", "long", "x", "long"), ("a", "string", "X", "string")], "repeats"),
        ([("b", "long", "x", "long")], "none of"),
        ([("a", "date", "x", "long")], "unknown types"),
    ],
)
def test_invalid_mappings_raise(spark, mappings, problem):
    with pytest.raises(ValueError, match=problem):
        apply_mapping(texts(spark, a=["1"]), mappings)


def test_only_mixed_type_columns_become_structs(spark):
    df = texts(
        spark,
        mixed=["1", "1d", ""],
        numbers=["1", "2.5", None],
        words=["a", "", None],
        none=[None] * 3,
    )
    resolved_df = resolve_choice(df, dict.fromkeys(df.columns, "double"))
    dtypes = [dtype for _, dtype in resolved_df.dtypes]
    assert dtypes == [
        "struct<double:double,string:string>",
        "double",
        "string",
        "double",
    ]
    assert [row.mixed and tuple(row.mixed) for row in resolved_df.collect()] == [
        (1.0, None),
        (None, "1d"),
        None,
    ]


def test_drops_all_null_fields_and_preserves_rows(spark):
    schema = "blank string, nan double, none long, kept long, part struct<a:int, b:int>, gone struct<a:int>"
    rows = [("", math.nan, None, None, (1, None), (None,)), (None,) * 6]
    pruned_df = drop_null_fields(spark.createDataFrame(rows, schema), keep=["kept"])
    assert (
        pruned_df.schema.simpleString()
        == "struct<blank:string,nan:double,kept:bigint,part:struct<a:int>>"
    )
    assert [row.part and tuple(row.part) for row in pruned_df.collect()] == [(1,), None]


def test_retains_column_with_non_null_value_outside_sample(spark):
    n_rows = 3 * SAMPLE_ROWS
    df = spark.range(n_rows).select(
        "id",
        F.when(F.col("id") == n_rows - 1, 1).alias("late"),
        F.lit(None).alias("void"),
    )
    assert drop_null_fields(df).columns == ["id", "late"]
    assert drop_null_fields(df.filter("id < 0")).columns == df.columns


def test_project_filter_and_count(spark):
    df = texts(
        spark,
        key=["a", "a", "a", " ", "A", "", None],
        org=["x", "x", "", None, "x,y", "x", "x"],
    )
    filtered_df = filter_non_empty(project(df, {"org": "id", "key": "key"}), "key")
    assert filtered_df.columns == ["id", "key"]
    assert to_sorted_rows(count_distinct_by(filtered_df, ["key"], "id", "n")) == [
        (" ", 0),
        ("A", 1),
        ("a", 2),
    ]
