"""Tests for parsing numbers, dates, CSV and JSON from untrusted text. All malformed input is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import csv_text, dates, numbers, text
from salesmart.operators.json_objects import (
    flatten_entries,
    flatten_records,
    quote_numbers,
    with_parsed_json,
)
from tests.support import create_df, collect_sorted_rows


def evaluate(spark, expression, inputs):
    df = create_df(spark, {"text": "string"}, [(value,) for value in inputs])
    return dict(collect_sorted_rows(df.select("text", expression)))


def test_parse_integer_truncates_fractions_and_rejects_overflow(spark):
    expected = {" 3 ": 3, "3.7": 3, "-3.7": -3, "+007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["x", "", None, "3000000000", "1e2", ".5", "\t3", "3\n", "٣"]
    )
    assert evaluate(spark, numbers.parse_integer("text", "int"), expected) == expected


def test_parse_whole_number_rejects_fractions(spark):
    expected = {"-12": -12, "12.00": 12, "12.5": None, "None": None, str(2**63): None}
    assert evaluate(spark, numbers.parse_whole_number("text"), expected) == expected


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    expected = {" 1.5 ": 1.5, "1.2E+02": 120.0, ".5": 0.5, "-7.": -7.0}
    expected |= dict.fromkeys(
        ["", None, "1,200.5", "10%", "NaN", "inf", "1e999", "1f", "0x1p3", "1\n"]
    )
    assert evaluate(spark, numbers.parse_double("text"), expected) == expected


def test_parse_decimal_rounds_exact_value_half_away_from_zero(spark):
    expected = {
        "2.675": Decimal("2.68"),
        "-2.675": Decimal("-2.68"),
        " 1e2 ": Decimal(100),
        "1e-999999999": Decimal(0),
    }
    expected |= {
        "999.994": Decimal("999.99"),
        "999.995": None,
        "1e999999999": None,
        "NaN": None,
    }
    assert (
        evaluate(spark, numbers.parse_decimal("text", "decimal(5,2)"), expected)
        == expected
    )


def test_parse_date_requires_exact_pattern_match(spark):
    expected = {
        "03-01-2011": date(2011, 1, 3),
        "29-2-2024": date(2024, 2, 29),
        "2011-01-13": date(2011, 1, 13),
    }
    expected |= dict.fromkeys(
        [
            "13/1/2011",
            "31-2-2011",
            "1-1-11",
            "001-1-2011",
            "1-1-0000",
            " 1-1-2011",
            "2011-1-13",
        ]
    )
    assert (
        evaluate(spark, dates.parse_date("text", ["d-M-yyyy", "yyyy-MM-dd"]), expected)
        == expected
    )


def test_parse_date_supports_month_names(spark):
    expected = {"3 Jan 2011": date(2011, 1, 3), "3 Foo 2011": None}
    assert (
        evaluate(spark, dates.parse_date("text", ["d MMM yyyy"]), expected) == expected
    )


def test_parse_local_time_rejects_invalid_timestamps(spark):
    expected = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    expected |= dict.fromkeys(
        [
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "2024-03-10T02:30:00",
            "2024-03-10",
        ]
    )
    assert evaluate(spark, dates.parse_local_time("text"), expected) == expected


def test_fill_blank_treats_spaces_but_not_tabs_as_blank(spark):
    expected = {None: "NULL", "": "NULL", "   ": "NULL", " a ": " a ", "\t": "\t"}
    assert evaluate(spark, text.fill_blank("text"), expected) == expected


def test_normalise_name_preserves_accents_and_tabs(spark):
    expected = {"  Zoé   DE  Vos ": "zoé de vos", "a\t\tb": "a\t\tb", "  ": None}
    assert evaluate(spark, text.normalise_name("text"), expected) == expected


def test_split_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a ,"\\\n\r😀', k=rng.randint(0, 4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    expected['"' + 'a""' * 50_000 + '",'] = ['a"' * 50_000, ""]
    assert evaluate(spark, csv_text.split_csv_fields("text"), expected) == expected


def is_json_object(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(document, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "type_name",
    [
        "struct<a string, b string>",
        "struct<a int, b double, c struct<>>",
        "map<string,variant>",
    ],
)
@pytest.mark.parametrize("prepare", [F.col, quote_numbers])
def test_json_object_validation_matches_strict_parser(spark, type_name, prepare):
    rng = random.Random(2)
    documents = {
        "",
        "null",
        "[]",
        "{}",
        "{}{}",
        "{},{}",
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1},"b":{}',
    }
    documents |= {
        '{"a":"y"}],"z":[',
        '{"a":"x"}],"closed":true}',
        '],"body":[{}',
        '{}],"z":[{}',
        "{1:2}",
        '{"a":01}',
    }
    for _ in range(5000):
        characters = list(
            '{"a": "x\\n", "b": 1.5, "c": {"d": [true, null]}, "e": [{"a": 2}]}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ 1x\t']
            )
        documents.add("".join(characters))
    df = create_df(spark, {"text": "string"}, [(value,) for value in documents])
    parsed_df = with_parsed_json(df, "value", prepare("text"), type_name)
    results = collect_sorted_rows(parsed_df.select("text", F.isnotnull("value")))
    assert [
        document
        for document, is_parsed in results
        if is_parsed != is_json_object(document)
    ] == []


def test_flattening_follows_nested_path_and_tolerates_non_object_elements(spark):
    body = json.dumps(
        {
            "data": {
                "list": [{"x": 1}, None, "odd", {"x": "two"}],
                "by.key": {"k": {"x": 3}, "odd": []},
            }
        }
    )
    df = create_df(
        spark,
        {"id": "int", "body": "string"},
        [(1, body), (2, '{"data": 5}'), (3, body[:-1])],
    )
    records_df = flatten_records(
        df, "body", ["data", "list"], "position", {"value": "x"}
    )
    assert collect_sorted_rows(records_df) == [
        (1, 1, "1"),
        (1, 2, None),
        (1, 3, None),
        (1, 4, "two"),
    ]
    entries_df = flatten_entries(df, "body", ["data", "by.key"], "key", {"value": "x"})
    assert collect_sorted_rows(entries_df) == [(1, "k", "3"), (1, "odd", None)]


def test_quote_numbers_changes_only_unquoted_numbers(spark):
    expected = {
        '{"a": 1.50, "b": [-2e+7,0], "c": "3, \\" 4,"}': '{"a": "1.50", "b": ["-2e+7","0"], "c": "3, \\" 4,"}',
        '{"n": 1, "\\u006E" : 2, "nn": 3}': '{"n": 1, "\\u006E" : 2, "nn": "3"}',
    }
    assert (
        evaluate(spark, quote_numbers("text", except_under=["n"]), expected) == expected
    )


def test_quote_numbers_skips_documents_without_candidate_numbers(spark, monkeypatch):
    monkeypatch.setattr(F, "regexp_replace", lambda *_: F.lit("rewritten"))
    unchanged = [
        None,
        "",
        "{}",
        '{"a":"1,200.50","b":"09:30:00"}',
        '{"n":1,"a":"x","m m":-2.5e3}',
    ]
    rewritten = [
        '{"n":1,"a":2}',
        '{"n":[1]}',
        '{"n":["x",1]}',
        '{"a":\n1\n}',
        '{"nn":1}',
        '{"a\\"n":1}',
    ]
    expected = {document: document for document in unchanged} | dict.fromkeys(
        rewritten, "rewritten"
    )
    assert (
        evaluate(spark, quote_numbers("text", except_under=["n", "m m"]), expected)
        == expected
    )


@pytest.mark.parametrize("last", [b'"1.50"', b"1.50"])
def test_json_edge_cases_parse_identically_with_quoted_and_unquoted_numbers(
    spark, last
):
    valid_values = {b'"x"': "x", b'"\xff"': "\ufffd", b'":1,"': ":1,", b"null": None}
    malformed_values = [b"+5", b".5", b"05", b"true5", b'"x" 5', b'"x']
    documents = [
        b'{"a":%s,"b":%s}' % (value, last)
        for value in [*valid_values, *malformed_values]
    ] + [b"", None]
    df = create_df(
        spark, {"id": "int", "raw": "binary"}, list(enumerate(documents * 2))
    )
    parsed_df = with_parsed_json(
        df,
        "value",
        quote_numbers(F.col("raw").cast("string")),
        "struct<a string, b string>",
    )
    expected = [{"a": value, "b": "1.50"} for value in valid_values.values()] + [
        None
    ] * (len(malformed_values) + 2)
    assert [
        value for _, value in collect_sorted_rows(parsed_df.select("id", "value"))
    ] == expected * 2


def test_exact_sum_handles_any_finite_amount(spark):
    rows = [
        ("cents", 0.1),
        ("cents", 0.2),
        ("huge", 1e35),
        ("huge", 1.0),
        ("net", 1e40),
        ("net", -1e40),
        ("net", 2.5),
    ]
    amounts_df = create_df(spark, {"key": "string", "amount": "double"}, rows)
    totals_df = amounts_df.groupBy("key").agg(numbers.exact_sum("amount").amount)
    assert collect_sorted_rows(totals_df) == [
        ("cents", 0.3),
        ("huge", 1e35),
        ("net", 2.5),
    ]
