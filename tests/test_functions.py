"""Tests for column expressions using hand-picked inputs. Malformed values are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlake.functions.identity import post_id
from postlake.functions.numbers import checked_int, decimal_number, whole_seconds
from postlake.functions.text import clean_text, mentions, words
from postlake.functions.times import (
    creation_seconds,
    load_day,
    load_time,
    format_utc_timestamp,
)
from postlake.operators.json_objects import with_parsed_object
from tests.compare import collect_rows
from tests.tables import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def ansi_mode(request, set_conf):
    set_conf({"spark.sql.ansi.enabled": request.param})


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_fn(F.col("value")).alias("result"))
            )
        )
        == cases
    )


LOAD_TIME_CASES = {
    "2024-10-22": datetime(2024, 10, 22),
    "  2024-10-22 23:59:59 ": datetime(2024, 10, 22, 23, 59, 59),
    "2024-10-22T01:30:00+03:00": datetime(2024, 10, 21, 22, 30),
    "2024-10-22 21:00:00.5-05:00": datetime(2024, 10, 23, 2, 0, 0, 500000),
    "2024-10-22T23:59:59.9999999Z": datetime(2024, 10, 22, 23, 59, 59, 999999),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
    **dict.fromkeys([None, "", "n/a", "2024", "2024-1-2", "2023-02-29"]),
    **dict.fromkeys(["2024-10-22Z", "2024-10-22 10:30", "2024-10-22\n"]),
    **dict.fromkeys(
        [
            "2024-10-22 24:00:00",
            "2024-10-22 10:30:00 UTC",
            "2024-10-22 10:30:00+99:00",
            "२०२४-10-22",
        ]
    ),
}


def test_load_time_parses_only_supported_formats(spark):
    assert_function_outputs(spark, load_time, LOAD_TIME_CASES)


def test_load_day_returns_utc_date_of_load_time(spark):
    assert_function_outputs(
        spark,
        load_day,
        {
            text: ts and date(ts.year, ts.month, ts.day)
            for text, ts in LOAD_TIME_CASES.items()
        },
    )


def test_format_utc_timestamp_truncates_to_seconds_and_ignores_dst(spark):
    cases = {
        "2024-11-03T05:30:00.9Z": "2024-11-03 05:30:00",
        "2024-03-10T02:30:00Z": "2024-03-10 02:30:00",
        None: None,
    }
    assert_function_outputs(
        spark, lambda text: format_utc_timestamp(load_time(text)), cases
    )


def test_creation_seconds_requires_one_to_ten_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "12345678901", "-5", " 5", "5\n", "5.0", "५"]
    )
    assert_function_outputs(
        spark,
        creation_seconds,
        {"0": 0, "007": 7, "9999999999": 9999999999, **invalid_cases},
    )


def test_clean_text_removes_slash_r_in_one_pass(spark):
    cases = {
        "a\nb": "a b",
        "a\r\nb": "a\r b",
        "see /r/cars": "see /cars",
        "/R/x": "/R/x",
        "https://radio.example/r/x": "https:/adio.example/x",
        "//rr": "/r",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, clean_text, cases)


def test_words_extracts_alphanumeric_tokens(spark):
    cases = {
        "Café, CAFE! a_b 4x4": ["café", "cafe", "a", "b", "4x4"],
        "雲舟灯🌱Врумель\xa0x": ["雲舟灯", "врумель", "x"],
        "İzmir yolu": ["İzmir".lower(), "yolu"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
        "?!": [],
        None: [],
    }
    assert_function_outputs(spark, words, cases)


def test_mentions_requires_word_boundary_before_prefix(spark):
    cases = {
        "r/a (R/B_2) /r/c": ["a", "B_2", "c"],
        "car/bus _r/x r/ r/é": [],
        "ér/x": ["x"],
        "r/ar/b": ["ar"],
    }
    assert_function_outputs(spark, mentions, cases)


def test_decimal_number_is_stricter_than_cast(spark):
    invalid_cases = dict.fromkeys(
        ["0,5", "", "n/a", "NaN", "Infinity", "1d", "0x1p3", "1\n", None]
    )
    assert_function_outputs(
        spark,
        decimal_number,
        {" 0.25 ": 0.25, "-3": -3.0, ".5": 0.5, "1.0E-7": 1e-7, **invalid_cases},
    )


def test_whole_seconds(spark):
    assert_function_outputs(
        spark,
        whole_seconds,
        {1729555200.75: 1729555200, -0.5: -1, 1e300: None, None: None},
    )


def test_checked_int_raises_on_overflow(spark):
    assert_function_outputs(spark, checked_int, {2**31 - 1: 2**31 - 1, None: None})
    with pytest.raises(Exception, match="overflows int"):
        spark.range(2**31, 2**31 + 1).select(checked_int(F.col("id"))).collect()


def test_post_id_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    keys = [{}, {"topic": ""}, {"url": ""}, {"topic": "null"}]
    keys += [{"topic": "a", "url": "b"}, {"topic": 'a","b'}, {"topic": "ab"}]
    assert make_df(spark, "post_lake", keys).select(
        post_id()
    ).distinct().count() == len(keys)


def test_parses_only_well_formed_json_objects(spark):
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": 1, "b": "cu',
    ]
    malformed.append('{"a": 1}],"seal":0} x')
    non_standard = ["{'a': 1}", '{"a": NaN}', '{"a": 1, "c": {"x": tru}}']
    non_objects = ['[{"a": 1}]', "[]", "null", '"{}"', "7", "", None]
    cases = {
        ' {"b": "\\u00e9", "a": 1, "c": {"a": 2}}\n': {"a": 1.0, "b": "é"},
        '{"A": 1}': {"a": None, "b": None},
        '{"a": "high", "b": "kept"}': {"a": None, "b": "kept"},
        '{"a": "high", "b": "kept", "c": {"k": 1, "k": 2}}': {"a": None, "b": "kept"},
        **dict.fromkeys(malformed + non_standard + non_objects),
    }
    input_df = spark.createDataFrame(pa.table({"text": list(cases)}))
    assert (
        dict(
            collect_rows(
                with_parsed_object(input_df, "parsed", "text", "a double, b string")
            )
        )
        == cases
    )
