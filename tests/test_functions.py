"""Test column expressions against expected values and Python's standard library parsers."""

import csv
import io
import json
import math
import random
import sys
from datetime import datetime
from urllib.parse import parse_qs

import pytest
from pyspark.sql.functions import col, map_entries, map_keys, transform

from reelmill.functions.csv_text import parse_csv_fields, split_csv_records
from reelmill.functions.genres import genre_tokens, known_genres
from reelmill.functions.http import extract_form_field, is_form_type, is_json_type
from reelmill.functions.json_text import (
    is_string_member,
    parse_json_fields,
    json_keys,
    json_members,
)
from reelmill.functions.numbers import decade_of, round_half_up
from reelmill.functions.text import match_title, non_empty_lines, words
from reelmill.functions.times import interval_start, milliseconds_between
from reelmill.functions.values import is_blank, parse_rating, parse_votes, parse_year
from tests.support import evaluate, make_df, collect_tuples

CASES = {
    parse_rating: {
        **dict.fromkeys(
            ["7.5", " 7.5\t\n", "+7.5", "7.5f", "7.5D", "75e-1", "0.75E+01f", "007.50"],
            7.5,
        ),
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "e1",
                "7,5",
                "7.5/10",
                "7. 5",
                "７.５",
                "\u30007.5",
                "\x007.5",
            ]
        ),
        **dict.fromkeys(
            ["inf", "-Infinity", "1e999", "9" * 400, "0x1p3", "+NaN", "7.5ff", "1_0"]
        ),
        **{".5": 0.5, "5.": 5.0, "-1": -1.0, "1e-999": 0.0},
    },
    parse_year: {
        "12019": 2019,
        "1905-2010": 1905,
        "10/09/1994": 1994,
        "1895": None,
        "２０２３": None,
        "": None,
    },
    parse_votes: {
        **{
            "1,234": 1234,
            "-5": 5,
            "1234.0": 12340,
            "1.2万": 12,
            "0" * 30 + "7": 7,
            str(2**63 - 1): 2**63 - 1,
        },
        **dict.fromkeys([None, "", "few", "１２", str(2**63)]),
    },
    is_blank: {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\u3000": False,
        "n/a": False,
    },
    genre_tokens: {
        "Drama / Crime": ["Drama", "Crime"],
        "a|b,c，d、e;f；g": list("abcdefg"),
        "a/ /b": ["a", "b"],
        "a/a": ["a", "a"],
        "/a": ["Unknown", "a"],
        "/": ["Unknown", "Unknown"],
        " ": ["Unknown"],
        "Sci\vFi/a\u3000": ["SciFi", "a\u3000"],
    },
    known_genres: {"b/a/b/": ["a", "b"], "Unknown": []},
    match_title: {
        " Night\tTRAIN\v": "nighttrain",
        "É\u3000😀A": "É\u3000😀a",
        "a\x00B": "a\x00b",
    },
    non_empty_lines: {"a\r\n\r\n \nb\rc\r": ["a", " ", "b\rc\r"], "": []},
    is_json_type: {
        " Application/JSON ;x": True,
        "application/a+json": True,
        "application/jsonp": False,
    },
    is_form_type: {
        "application/x-www-form-urlencoded; charset=UTF-8": True,
        "multipart/form-data": False,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, function):
    assert (
        dict(zip(CASES[function], evaluate(spark, function, CASES[function])))
        == CASES[function]
    )


def test_nan_parsing_is_case_insensitive(spark):
    assert all(map(math.isnan, evaluate(spark, parse_rating, ["NaN", "nan", "NAN"])))


def test_word_tokenization_matches_python_split(spark):
    text = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate(spark, words, [text]) == [text.split()]


def test_rounding_tolerates_floating_point_error(spark):
    means = make_df(
        spark,
        "mean double",
        [(6.012499999999999,), (6.0125,), (6.01249,), (-6.012499999999999,)],
    )
    assert collect_tuples(means.select(round_half_up(col("mean")))) == [
        (6.013,),
        (6.013,),
        (6.012,),
        (-6.013,),
    ]


def test_decade_of_preserves_missing_year_sentinel(spark):
    years = make_df(spark, "year int", [(1999,), (2000,), (-1,)])
    assert collect_tuples(years.select(decade_of(col("year")))) == [
        (1990,),
        (2000,),
        (-1,),
    ]


def test_time_arithmetic_ignores_session_dst_transition(spark):
    start = datetime(2025, 3, 30, 1, 59, 59, 999999)
    end = datetime(2025, 3, 30, 2, 34)
    times = make_df(spark, "start timestamp_ntz, end timestamp_ntz", [(start, end)])
    result = times.select(
        milliseconds_between(times.start, times.end), interval_start(times.end, 300)
    )
    assert collect_tuples(result) == [
        (34 * 60_000 + 0.001, datetime(2025, 3, 30, 2, 30))
    ]


def parsed_csv(text):
    return transform(split_csv_records(text), lambda record: parse_csv_fields(record))


def test_csv_parsing_round_trips_python_writer_output(spark):
    rng = random.Random(1)

    def make_field():
        return "".join(rng.choices('a ,"\n\r\\天😀', k=rng.randrange(4))) or None

    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(table)
        return buffer.getvalue()

    tables = [
        [
            [make_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    assert evaluate(spark, parsed_csv, map(to_csv, tables)) == tables


def test_csv_parsing_handles_unbalanced_quotes_and_large_fields(spark):
    large_field = 'say "hi",\n' * 100_000
    texts = [
        '5" disc,a\nb,c',
        '"never closed\nb',
        '"' + large_field.replace('"', '""') + '",',
    ]
    assert evaluate(spark, parsed_csv, texts) == [
        [['5" disc', "a"], ["b", "c"]],
        [['"never closed'], ["b"]],
        [[large_field, None]],
    ]


def test_json_members_preserves_raw_text_of_non_string_values(spark):
    rng = random.Random(1)

    def pad(text):
        return rng.choice(["", " ", "\n\t"]) + text + rng.choice(["", " ", "\r"])

    def make_string():
        return json.dumps(
            "".join(rng.choices('a,:"\\{}[]\n天😀\u2028', k=3)),
            ensure_ascii=rng.random() < 0.5,
        )

    def make_value(depth):
        kind = rng.randrange(4 if depth else 2)
        if kind < 2:
            return (
                make_string()
                if kind
                else rng.choice(
                    ["7.50", "-0", "1E+3", "12345678.0", "9" * 30, "true", "null"]
                )
            )
        if kind == 2:
            return (
                "["
                + ",".join(pad(make_value(depth - 1)) for _ in range(rng.randrange(3)))
                + "]"
            )
        return to_json_object(make_members(depth - 1))

    def make_members(depth):
        return [(make_string(), make_value(depth)) for _ in range(rng.randrange(4))]

    def to_json_object(pairs):
        return (
            "{"
            + pad(",".join(f"{pad(name)}:{pad(text)}" for name, text in pairs))
            + "}"
        )

    def expected_entry(name, text):
        return json.loads(name), json.loads(text) if text[0] in '"n' else text

    objects = [make_members(depth) for depth in (0, 3) for _ in range(500)]
    texts = [pad(to_json_object(pairs)) for pairs in objects]
    actual = evaluate(spark, lambda text: map_entries(json_members(text)), texts)
    assert actual == [[expected_entry(*pair) for pair in pairs] for pairs in objects]

    values = [make_value(depth=2) for _ in range(200)]
    texts = [to_json_object([('"other"', '"a"'), ('"value"', text)]) for text in values]
    assert evaluate(spark, lambda text: is_string_member(text, "value"), texts) == [
        text[0] == '"' for text in values
    ]


def test_json_parsing_preserves_number_formatting(spark):
    rng = random.Random(1)
    integers = [
        str(rng.randrange(10**digits)) for digits in range(25) for _ in range(20)
    ]
    suffixes = ["", ".0", ".1", ".3", ".7", ".50", ".0001", "e0"]
    numbers = [
        sign + integer + suffix
        for sign in ("", "-")
        for integer in integers
        for suffix in suffixes
    ]
    texts = [f'{{"n":{number}}}' for number in numbers]
    assert (
        evaluate(spark, lambda text: parse_json_fields(text, ["n"])["n"], texts)
        == numbers
    )


def test_json_fields_match_top_level_keys_exactly(spark):
    texts = ['{"a":1,"A":2}', '{"A":1,"b":{"a":2}}', '{"a":1,"\\u0061":2.50}', "[]"]
    assert evaluate(spark, lambda text: parse_json_fields(text, ["a"]), texts) == [
        ("1",),
        (None,),
        ("2.50",),
        None,
    ]


def test_json_parsing_handles_large_and_deeply_nested_values(spark):
    values = [
        "[" * 500 + "1, 2" + "]" * 500,
        str(list(range(50_000))),
        json.dumps('"\\' * 100_000),
    ]
    texts = [f'{{"before":1,"value":{value},"after":2}}' for value in values]
    actual = evaluate(
        spark, lambda text: parse_json_fields(text, ["value"])["value"], texts
    )
    assert actual == [*values[:2], json.loads(values[2])]


@pytest.mark.parametrize("function", [json_keys, json_members])
def test_json_parsing_requires_a_single_valid_object(spark, function):
    # Synthetic inputs, intentionally invalid.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += [
        '{"a":"\t"}',
        '{"a":"\\x"}',
        "{} x",
        "{}{}",
        "{}]",
        "{}}",
        "{},{}",
        '{},"a":{}',
    ]
    invalid += [
        "{}]}",
        '{"a":"\t}}"}',
        '{"a":[1,]}',
        '{"a":{"b":\'c\'}}',
        "{1:2}",
        '{"a":1.}',
        '{"a":"\\u12"}',
    ]
    assert evaluate(spark, function, invalid) == [None] * len(invalid)


def test_json_validation_matches_python_on_fuzzed_input(spark):
    rng = random.Random(1)
    # Synthetic valid JSON, randomly mutated below.
    valid_texts = [
        '{"a":"x\\n\\u4e2d", "b":-1.5,"c":null}',
        ' {"a":[1,{"b":"]"}],"c":2e3} ',
        '{"a":0}',
        "{ }",
    ]

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\"',:\\ \t\n\f0-.e/"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    def parse_keys(text):
        try:
            parsed = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            return None
        return [name for name, _ in parsed] if isinstance(parsed, tuple) else None

    texts = [mutate(rng.choice(valid_texts)) for _ in range(30_000)]
    expected = list(map(parse_keys, texts))
    for function in (json_keys, lambda text: map_keys(json_members(text))):
        actual = evaluate(spark, function, texts)
        assert [
            text for text, got, want in zip(texts, actual, expected) if got != want
        ] == []


def test_form_field_decoding_matches_parse_qs(spark):
    rng = random.Random(1)
    fragments = [
        "value",
        "value=",
        "%76alue=",
        "%2",
        "%25",
        "%E4%B8%AD",
        "%FF",
        "%+1",
        *"&&=+%天\n",
    ]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2000)]
    expected = [
        parse_qs(body, keep_blank_values=True).get("value", [None])[0]
        for body in bodies
    ]
    assert (
        evaluate(spark, lambda body: extract_form_field(body, "value"), bodies)
        == expected
    )
