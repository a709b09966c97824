"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

import re
import unicodedata
from datetime import date, datetime
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions import dates, money, names, parsing
from riskloom.sources.scratch import create_parameter_table
from tests.support import session_options


def apply(spark, function, values, data_type="string"):
    df = create_parameter_table(spark, {"value": list(values)}, f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "01/03/2025",
        "20250105",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T00",
    ]
    invalid += ["٢٠٢٥-٠١-٠٥", "0000-01-01", "2025", "", None]
    assert apply(spark, parsing.parse_date, valid) == list(valid.values())
    assert apply(spark, parsing.parse_date, invalid) == [None] * len(invalid)


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "0": 0,
        "-12.50": -12.5,
        " +1.5e3 ": 1500,
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
        "1e308": 1e308,
    }
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,200.00",
        "EUR 3",
        "12d",
        "0x10",
        "1 2",
        "\t1",
    ]
    invalid += ["e5", ".", "", None]
    assert apply(spark, parsing.parse_amount, valid) == list(valid.values())
    assert apply(spark, parsing.parse_amount, invalid) == [None] * len(invalid)


def test_parse_id_accepts_only_digits_within_bigint_range(spark):
    raw_ids = ["007", str(2**63 - 1), str(2**63), "-1", "+1", " 1", "1.0", ""]
    assert apply(spark, parsing.parse_id, raw_ids) == [7, 2**63 - 1, *[None] * 6]


def test_csv_lines_are_split_strictly(spark):
    long_field = 'x""' * 20_000
    lines = {
        'a,"b,""c""", d ': ["a", 'b,"c"', " d "],
        ',"",': [None, None, None],
        f'"{long_field}",,': ['x"' * 20_000, None, None],
        "a,b": None,
        "a,b,c,d": None,
        'a,"b,c': None,
        'a,b"b,c': None,
        'a,"b"x,c': None,
        'a, "b",c': None,
    }
    actual = apply(
        spark,
        lambda line: F.transform(parsing.split_csv_line(line, 3), parsing.unquote),
        lines,
    )
    assert actual == list(lines.values())


def test_money_sum_is_exact(spark):
    assert apply(spark, money.money_sum, [0.1] * 10 + [0.07, None], "double") == [1.07]
    assert apply(spark, money.money_sum, [None], "double") == [0.0]


def test_exact_share_uses_decimal_arithmetic(spark):
    actual = apply(
        spark,
        partial(money.exact_share, share=Fraction(9, 10)),
        [1000.1, 0.07, 1e300],
        "double",
    )
    assert actual == [900.09, 0.063, pytest.approx(9e299)]
    assert apply(
        spark,
        lambda amount: money.exact_share(amount, Fraction(10, 9)),
        [9000.09],
        "double",
    ) == [10000.1]


def test_timestamp_conversion_is_independent_of_session_time_zone(spark):
    dst_gap_timestamp = "2025-03-30 02:30:00.000001"
    with session_options(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        micros = apply(
            spark,
            lambda text: dates.to_micros(text.cast("timestamp_ntz")),
            [dst_gap_timestamp],
        )
        assert micros == [1_743_301_800_000_001]
        assert apply(spark, dates.from_micros, micros, "bigint") == [
            datetime.fromisoformat(dst_gap_timestamp)
        ]


def test_month_ends_are_on_or_before_the_given_date():
    assert dates.get_month_ends(date(2024, 3, 31), 3) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert dates.get_month_ends(date(2024, 1, 30), 2) == [
        date(2023, 11, 30),
        date(2023, 12, 31),
    ]


def test_name_keys_ignore_case_accents_separators_and_order(spark):
    spellings = ["Zoë  d'Arfil", "ARFIL, zoë D.", "Ｚoe-d-arﬁl"]
    assert apply(spark, names.name_key, spellings) == ["arfil d zoe"] * 3
    assert apply(spark, names.name_key, ["Йор 2 йор", "?!", "", None]) == [
        "2 иор иор",
        "",
        "",
        "",
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x52F)), min_size=40, max_size=40))
def test_tokenization_matches_unicode_reference(spark, texts):
    def reference_tokenize(text):
        decomposed = unicodedata.normalize("NFKD", text)
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return re.findall(r"[^\W_]+", unaccented.lower())

    assert apply(spark, names.words, texts) == [
        reference_tokenize(text) for text in texts
    ]
