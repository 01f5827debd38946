import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from epiloom.functions import codes, dates, places
from epiloom.functions.csv_fields import infer_field_type, split_record
from epiloom.functions.fingerprint import fingerprint, fingerprint_batch
from epiloom.functions.words import word_set
from tests.comparing import guava_fingerprint
from tests.feeds import day, make_timestamp


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    """Evaluate an expression over column `v` and map each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def test_fingerprint_matches_known_values(spark):
    expected = {
        "": -7286425919675154353,
        "US": -3135242802568536781,
        "TexasUS": -7927029950822897516,
        "United States": -5451331385748171188,
        "Côte d'Ivoire": -6495187757242683953,
        None: None,
    }
    assert evaluate_expression(spark, fingerprint(col("v")), expected) == expected


def test_fingerprint_batch_matches_guava_across_string_lengths(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc\0 ,", k=length)) for length in range(300)]
    expected = list(map(guava_fingerprint(spark), texts))
    assert fingerprint_batch(pa.array(texts)).to_pylist() == expected
    assert (
        fingerprint_batch(pa.array(texts, pa.large_string())[7:]).to_pylist()
        == expected[7:]
    )


@search_settings(deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text(max_size=200)))
def test_fingerprint_batch_matches_guava_for_arbitrary_input(spark, texts):
    expected = [
        None if text is None else guava_fingerprint(spark)(text) for text in texts
    ]
    assert fingerprint_batch(pa.array(texts, pa.string())).to_pylist() == expected


def test_code_parsing_accepts_padding_and_rejects_invalid_values(spark):
    invalid = dict.fromkeys(
        ["", " ", "1.0", "1e3", "0x1A", "1 2", "7\n", "٣", "9" * 20, None]
    )
    valid = {"01001": 1001, " 48 ": 48, "0" * 30 + "7": 7}
    non_positive = {"00000": 0, "-3": -3}
    expected = invalid | valid | non_positive
    assert (
        evaluate_expression(spark, codes.parse_integer_code("v"), expected) == expected
    )
    expected |= dict.fromkeys(non_positive)
    assert (
        evaluate_expression(spark, codes.parse_positive_code("v"), expected) == expected
    )


def test_place_strings_split_only_at_comma_and_space(spark):
    expected = {
        "Travis County, TX": ("Travis County", "Texas"),
        "Texas": (None, "Texas"),
        "TX": (None, "TX"),
        "Austin,TX": (None, "Austin,TX"),
        "Austin, tx": ("Austin", None),
        "Austin, TX ": ("Austin", None),
        "Austin, TX, US": ("Austin", "Texas"),
        "Washington, D.C.": ("Washington", None),
        "Lackland, TX (ship)": ("Lackland", None),
        "Austin, ": ("Austin", None),
        "Austin, , TX": ("Austin", None),
        ", TX": ("", "Texas"),
        "": (None, ""),
        None: (None, None),
    }
    county_and_state = struct(
        places.extract_county(col("v")), places.extract_state(col("v"))
    )
    assert evaluate_expression(spark, county_and_state, expected) == expected


def test_state_name_requires_exact_postal_code(spark):
    expected = {
        "TX": "Texas",
        "NA": "National",
        **dict.fromkeys(["tx", "Texas", "ZZ", "", None]),
    }
    assert evaluate_expression(spark, places.state_name(col("v")), expected) == expected
    assert len(set(places.STATE_NAMES.values())) == 57


def test_word_sets_ignore_order_case_and_accents(spark):
    expected = {
        "Vélor, South": ["south", "velor"],
        "SOUTH south-Vélor*": ["south", "velor"],
        "Ёлка 2": ["елка"],
        "***": [],
        "": [],
        None: None,
    }
    assert evaluate_expression(spark, word_set(col("v")), expected) == expected


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    expected = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a",\\ é\n', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    expected |= dict.fromkeys(['a"b,c', '"a', '"a"b', ' "a"', 'a,"b""', "a\nb"])
    expected['"",' * 50_000] = [""] * 50_001
    assert evaluate_expression(spark, split_record(col("v")), expected) == expected


def test_infer_field_type_returns_narrowest_type(spark):
    expected = {
        **dict.fromkeys(["0", "-12", "+007", str(2**63 - 1)], "bigint"),
        **dict.fromkeys(["1.5", "-.5", "2.", "1e-3", str(2**63)], "double"),
        "2020-02-29": "date",
        **dict.fromkeys(
            ["2021-02-29", "2020-2-1", "NA", "NaN", " 1", "1d", "-", "é"], "string"
        ),
    }
    assert evaluate_expression(spark, infer_field_type(col("v")), expected) == expected


def test_weeks_run_from_monday_to_sunday(spark):
    week = struct(dates.week_start("v"), dates.week_end("v"), dates.is_sunday("v"))
    expected = {day(0): (day(-6), day(0), True), day(1): (day(1), day(7), False)}
    assert evaluate_expression(spark, week, expected, "date") == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Tokyo"])
def test_utc_dates_ignore_the_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    expected = {
        make_timestamp(0.001): day(0),
        make_timestamp(0.999): day(0),
        make_timestamp(-20000.5): day(-20001),
    }
    assert (
        evaluate_expression(spark, dates.utc_date("v"), expected, "timestamp")
        == expected
    )
