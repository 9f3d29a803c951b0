"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from wardline.functions.csv_text import (
    has_open_quote,
    split_fields,
    split_records,
    unquote,
)
from wardline.functions.logic import contains_any
from wardline.functions.parsing import (
    clean_text,
    narrowest_type,
    parse_date,
    parse_number,
    parse_timestamp,
    resembles_null_text,
)
from wardline.sources.inline import inline_table


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, expected):
        input_df = inline_table(spark, [(text,) for text in expected], "text string")
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return check


def test_clean_text_nullifies_only_empty_string_and_exact_sentinel(assert_maps):
    assert_maps(
        clean_text,
        {None: None, "": None, "NA": None, "na": "na", " NA": " NA", " ": " "},
    )


def test_resembles_null_text_ignores_only_case_and_spaces(assert_maps):
    assert_maps(
        resembles_null_text,
        {" nA  ": True, "NA": True, "\tNA": False, "N/A": False, "nan": False},
    )


def test_parse_date_requires_valid_date_in_exact_format(assert_maps):
    invalid = ["2021-02-29", "0000-01-01"]
    unsupported_formats = [
        "1987",
        "1999-08",
        "2004-06-11 approx",
        "2020-1-5",
        " 2020-02-29",
        "2020-02-29\n",
    ]
    assert_maps(
        parse_date,
        {
            "2020-02-29": date(2020, 2, 29),
            **dict.fromkeys(invalid + unsupported_formats),
        },
    )


def test_parse_timestamp_returns_same_value_for_all_supported_formats(assert_maps):
    """The timestamp falls in a daylight saving time gap in the session time zone."""
    timestamps = ["2017-10-15T00:30Z", "2017-10-15T00:30:00Z", "2017-10-15 00:30:00"]
    assert_maps(
        parse_timestamp, dict.fromkeys(timestamps, datetime(2017, 10, 15, 0, 30))
    )


def test_parse_timestamp_returns_null_for_invalid_or_unsupported_input(assert_maps):
    invalid = ["2020-01-10T24:00Z", "2020-01-10 23:59:60", "2020-02-30T08:00Z"]
    unsupported_formats = [
        "2020-01-10",
        "2020-01-10T08:00",
        "2020-01-10 08:00:00Z",
        "2020-01-10T08:00:00+02:00",
    ]
    assert_maps(parse_timestamp, dict.fromkeys(invalid + unsupported_formats))


def test_parse_number_enforces_format_precision_and_scale(assert_maps):
    valid = {
        "007": Decimal("7.00"),
        "-0.5": Decimal("-0.50"),
        "9" * 12 + ".99": Decimal("9" * 12 + ".99"),
    }
    assert_maps(
        parse_number,
        valid
        | dict.fromkeys(["1,240.50", "1.234", ".5", "5.", "+5", "1e3", "9" * 13, "٣"]),
    )


def test_narrowest_type(assert_maps):
    longest = {
        "-" + "9" * 12: "integer",
        "-" + "9" * 12 + ".99": "number",
        "2020-01-10T08:00:00Z": "timestamp",
    }
    shortest = {"9": "integer", "2020-01-10": "date", "2020-01-10T08:00Z": "timestamp"}
    assert_maps(
        narrowest_type,
        longest | shortest | dict.fromkeys(["2020-02-30", "9 mg", "NA", "-"], "text"),
    )


def test_contains_any_matches_literals_case_insensitively(assert_maps):
    expected = {
        "a 2% GEL": True,
        "20 gel": False,
        "zq_17": True,
        "zqx17": False,
        None: None,
    }
    assert_maps(lambda text: contains_any(text, ["2% gel", "ZQ_17"]), expected)


def test_contains_any_handles_empty_and_large_keyword_lists(assert_maps):
    assert_maps(lambda text: contains_any(text, []), {"anything": False})
    assert_maps(
        lambda text: contains_any(text, [f"<{n}>" for n in range(1500)]),
        {"<1499>": True, "<1500>": False},
    )


def test_split_fields_handles_quoted_empty_and_long_fields(assert_maps):
    long_field = 'x"",' * 20_000
    expected = {
        'a,,"b,c","say ""hi""", d ,': ["a", "", "b,c", 'say "hi"', " d ", ""],
        f'"{long_field}",end': [long_field.replace('""', '"'), "end"],
    }
    assert_maps(lambda line: transform(split_fields(line), unquote), expected)


def test_detects_unclosed_quotes(assert_maps):
    assert_maps(
        has_open_quote, {'a,"b': True, 'a,"b""': True, 'a,"b"""': False, "a,b": False}
    )


def test_split_records_supports_multiline_records(assert_maps):
    assert_maps(split_records, {'h\n"a\nb",c\nd\n': ["h", '"a\nb",c', "d"]})
