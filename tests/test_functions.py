"""Unit tests for column functions. The malformed strings are synthetic test data."""

from __future__ import annotations

import csv
import io
import math
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit, md5, transform

from podiumlake.functions.cleaning import (
    key_or_unknown,
    null_if_missing,
    safe_date,
    safe_double,
    surrogate_key,
)
from podiumlake.functions.columns import safe_ratio
from podiumlake.functions.csv import field_value, split_raw_fields
from podiumlake.functions.dates import age, age_band
from podiumlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, to_unit_vector
from podiumlake.functions.names import normalize_name
from tests.support import make_dataframe


def assert_expression_maps(spark, expression, expected, data_type="string"):
    """Assert that ``expression`` maps each key of ``expected``, passed in the ``value`` column, to that key's value."""
    input_df = make_dataframe(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert dict(input_df.select("value", expression).collect()) == expected


def test_missing_value_markers_require_exact_match(spark):
    assert_expression_maps(
        spark,
        null_if_missing("value"),
        {"NA": None, None: None, "na": "na", " NA": " NA", "": ""},
    )
    assert_expression_maps(
        spark,
        key_or_unknown("value", ["NA", ""]),
        {"NA": "N/A", None: "N/A", "": "N/A", "Q1": "Q1"},
    )


def test_null_if_missing_handles_quotes_in_markers_and_column_names(spark):
    df = make_dataframe(spark, [("it's\\",), ("kept",)], "value string").toDF(
        "odd `name`"
    )
    assert [
        value
        for (value,) in df.select(null_if_missing("odd `name`", ["it's\\"])).collect()
    ] == [None, "kept"]


def test_safe_double_parses_only_finite_decimals(spark):
    valid = {"1": 1.0, " 2 ": 2.0, "-.5": -0.5, "+3.": 3.0, "1.2e+06": 1.2e6}
    invalid = [
        "",
        "NA",
        "48,5",
        "1.5d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    assert_expression_maps(spark, safe_double("value"), valid | dict.fromkeys(invalid))


def test_safe_date_parses_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        ["2000-02-29", " 2000-02-29 ", "2000-02-29T00:00:00Z", "2000-02-29T?"],
        date(2000, 2, 29),
    )
    invalid = [
        "1999",
        "1999-02",
        "1999-02-29",
        "1999-2-3",
        "03.02.1999",
        "1999-02-03 10:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_expression_maps(spark, safe_date("value"), valid | dict.fromkeys(invalid))


def test_surrogate_key_is_md5_of_both_parts_and_propagates_null(spark):
    pairs_df = make_dataframe(
        spark, [("a", "b"), ("a", None)], "first string, second string"
    )
    rows = pairs_df.select(surrogate_key("first", "second"), md5(lit("a|b"))).collect()
    assert [key for key, _ in rows] == [rows[0][1], None]


def test_age_uses_only_birth_year_and_optionally_treats_null_as_year_zero(spark):
    assert_expression_maps(
        spark,
        age("value"),
        {date(2000, 12, 31): 24, date(2030, 1, 1): -6, None: None},
        "date",
    )
    assert_expression_maps(
        spark,
        age("value", blank_as_zero=True),
        {date(2000, 1, 1): 24, None: 2024},
        "date",
    )


def test_age_bands(spark):
    bands = {
        0: "00-04",
        9: "05-09",
        25: "25-29",
        127: "125-129",
        2024: "2020-2024",
        -1: "-05--01",
        -6: "-10--06",
    }
    assert_expression_maps(spark, age_band("value"), bands | {None: None}, "int")


def test_safe_ratio_returns_zero_for_zero_or_null_denominator(spark):
    assert_expression_maps(
        spark, safe_ratio(lit(1), "value"), {4: 0.25, 0: 0.0, None: 0.0}, "int"
    )


def test_great_circle_distance_handles_antimeridian(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.6, 12.3, 45.6),
        (90.0, 0.0, -90.0, 0.0),
    ]
    rows = (
        make_dataframe(spark, pairs, "a double, b double, c double, d double")
        .select(great_circle_km(*"abcd"))
        .collect()
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    assert [km for (km,) in rows] == [
        pytest.approx(half_circumference / 180),
        0.0,
        pytest.approx(half_circumference),
    ]


def test_equivalent_coordinates_map_to_same_unit_vector(spark):
    points_df = make_dataframe(
        spark,
        [(90.0, 10.0), (90.0, -70.0), (5.0, 180.0), (5.0, -180.0)],
        "lat double, lon double",
    )
    assert (
        points_df.select(*to_unit_vector("lat", "lon").values()).distinct().count() == 2
    )


def test_normalize_name_ignores_accents_case_and_punctuation(spark):
    spellings = ["Zoë D'Arc", "zoe\N{COMBINING DIAERESIS}  d-arc ", "ZOE D ARC"]
    assert_expression_maps(
        spark, normalize_name("value"), dict.fromkeys(spellings, "ZOE D ARC")
    )


def test_csv_fields_round_trip(spark):
    rng = Random(3)
    expected = {}
    for _ in range(200):
        fields = [
            "".join(rng.choices('a,"\\ ;𠮷', k=rng.randint(1, 6)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert_expression_maps(
        spark, transform(split_raw_fields(col("value")), field_value), expected
    )


def test_csv_parser_rejects_malformed_quoting_and_handles_long_lines(spark):
    long_field = 'x"' * 100_000
    expected = {
        ',"",': [None, "", None],
        '"a': None,
        'a"b': None,
        '"a"b': None,
        '"a" ,b': None,
    }
    expected['"' + long_field.replace('"', '""') + '"'] = [long_field]
    assert_expression_maps(
        spark, transform(split_raw_fields(col("value")), field_value), expected
    )
