"""Test column expressions against expected values computed by hand or in plain Python."""

import csv
import math
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import DecimalType

from cardlens.functions import csv_lines, times
from cardlens.functions.bands import age_band, amount_band
from cardlens.functions.exact import percentage, ratio
from cardlens.functions.geo import great_circle_km, position
from cardlens.functions.moments import Moments, moment_aggregates, with_upper_limit
from cardlens.functions.text import alphabetical_min, is_any_of, is_longer_than
from cardlens.sources.literals import create_literal_df
from tests.tables import collect_column, make_csv_line, collect_rows


def evaluate_expression(spark, data_type, inputs, expression):
    """Evaluate ``expression`` with the inputs cast to ``data_type`` as column ``x``, returning results keyed by input."""
    df = create_literal_df(spark, [(value,) for value in inputs], "x string").select(
        col("x").cast(data_type)
    )
    return dict(
        zip(inputs, collect_column(df.select(expression.alias("y")), "y"), strict=True)
    )


@pytest.mark.parametrize("places", [0, 2, 6])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, places):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-999, 999)) / 100, rng.choice([-8, 2, 3, 160, 20_001]))
        for _ in range(300)
    ]
    pairs += [
        (Decimal(100), 20_001),
        (Decimal("4999999999.99"), 10**12),
        (Decimal("999999999999999999.99"), 7),
    ]

    def compute_expected_ratio(numerator, denominator):
        scaled_ratio = Fraction(numerator) / denominator * 10**places
        return Decimal(
            math.floor(abs(scaled_ratio) + Fraction(1, 2))
            * (1 if scaled_ratio > 0 else -1)
        ).scaleb(-places)

    df = create_literal_df(spark, pairs, "top decimal(20,2), bottom bigint")
    actual = df.select(ratio("top", "bottom", DecimalType(28, places))).collect()
    assert [value for (value,) in actual] == [
        compute_expected_ratio(*pair) for pair in pairs
    ]


def test_percentage_avoids_floating_point_error(spark):
    df = create_literal_df(
        spark, [(23, 160), (1, 0), (None, 5)], "part bigint, whole bigint"
    )
    assert collect_rows(df.select(percentage("part", "whole"))) == [
        ("14.38",),
        (None,),
        (None,),
    ]


def test_parse_time_requires_valid_timestamp_in_strict_format(spark):
    valid = {
        "2019-1-5 3:4:5": "2019-01-05 03:04:05",
        "2019-03-10 02:30:00": "2019-03-10 02:30:00",
        "2020-02-29 23:59:59": "2020-02-29 23:59:59",
    }
    invalid = [
        *(
            "2019-02-29 10:00:00",
            "2019-01-05 24:00:00",
            "2019-01-05 10:00:60",
            "0000-01-01 00:00:00",
        ),
        *(
            "19-01-05 10:00:00",
            "2019-01-05",
            "2019-01-05T10:00:00",
            "2019-01-05 10:00:00.5",
        ),
        *(" 2019-01-05 10:00:00", "2019-01-05 10:00:00\n", "now", "", None),
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        evaluate_expression(spark, "string", expected, times.parse_time("x"))
        == expected
    )


def test_parse_date_requires_valid_date_in_strict_format(spark):
    expected = {
        "1980-5-7": "1980-05-07",
        "1980-02-30": None,
        "1980-05": None,
        "1980-05-07 00:00:00": None,
    }
    assert (
        evaluate_expression(spark, "string", expected, times.parse_date("x"))
        == expected
    )


def test_time_buckets_ignore_dst_and_round_down_before_epoch(spark):
    expected = {
        "2019-03-10 02:30:00": "2019-03-10 02:00:00",
        "2019-11-03 01:59:59": "2019-11-03 01:00:00",
        "1969-12-31 23:59:59.5": "1969-12-31 23:00:00",
        "9999-12-31 23:59:59": "9999-12-31 23:00:00",
    }
    hour_start = times.time_bucket_start(
        times.time_bucket(col("x"), times.HOUR), times.HOUR
    )
    assert evaluate_expression(spark, "timestamp_ntz", expected, hour_start) == expected


def test_age_increments_in_march_for_leap_day_birthday(spark):
    expected = {"2025-02-28": 24, "2025-03-01": 25, "2024-02-29": 24}
    assert (
        evaluate_expression(
            spark,
            "date",
            expected,
            times.age_in_years(lit(date(2000, 2, 29)), col("x")),
        )
        == expected
    )


def test_amount_band_boundaries(spark):
    expected = {
        "-1": 1,
        "9.99": 1,
        "10": 2,
        "50": 2,
        "50.01": 3,
        "100": 3,
        "100.01": 4,
        "500": 4,
        "500.01": 5,
        None: 5,
    }
    assert (
        evaluate_expression(spark, "decimal(10,2)", expected, amount_band(col("x")))
        == expected
    )


def test_age_band_boundaries(spark):
    expected = {
        "2030-01-01": 1,
        "1995-07-01": 1,
        "1995-06-30": 2,
        "1955-07-01": 5,
        "1955-06-30": 6,
        None: 6,
    }
    assert (
        evaluate_expression(spark, "date", expected, age_band("x", date(2020, 6, 30)))
        == expected
    )


def test_text_comparison_ignores_only_case_accents_and_trailing_spaces(spark):
    expected = {
        "José": True,
        "JOSE  ": True,
        "Jose\N{COMBINING ACUTE ACCENT}": True,
        " jose": False,
        "jo-se": False,
    }
    assert (
        evaluate_expression(spark, "string", expected, is_any_of("x", "jose"))
        == expected
    )


def test_alphabetical_min_breaks_ties_by_binary_order(spark):
    df = create_literal_df(
        spark, [("Zebra",), ("éditor",), ("editor",), (None,)], "job string"
    )
    assert df.agg(alphabetical_min("job")).first()[0] == "editor"


def test_length_counts_code_points_excluding_trailing_spaces(spark):
    expected = {
        "ab   ": False,
        "\N{CREDIT CARD}\N{CREDIT CARD}": False,
        " ab": True,
        None: False,
    }
    assert (
        evaluate_expression(spark, "string", expected, is_longer_than("x", 2))
        == expected
    )


def test_distance_for_identical_antipodal_and_date_line_points(spark):
    df = create_literal_df(
        spark,
        [(5, 5, 5, 5), (0, 0, 0, 180), (0, 179, 0, -179)],
        "a int, b int, c int, d int",
    )
    endpoints_df = df.withColumns(
        {"start": position("a", "b"), "end": position("c", "d")}
    )
    actual = collect_column(
        endpoints_df.select(great_circle_km("start", "end").alias("km")), "km"
    )
    assert actual == pytest.approx([0, 6371 * math.pi, 6371 * math.pi / 90])


def test_moments_stay_exact_for_large_and_nearly_equal_amounts(spark):
    amounts = [(Decimal("99999999.89"),)] * 9 + [(Decimal("99999999.99"),)]
    moments_df = with_upper_limit(
        create_literal_df(spark, amounts, "amount decimal(10,2)").agg(
            *moment_aggregates()
        ),
        3,
    )
    stddev, upper_limit = moments_df.select(
        Moments.from_columns().stddev(), "upper_limit"
    ).first()
    assert (stddev, upper_limit) == (
        pytest.approx(0.03, rel=1e-12),
        Decimal("99999999.99"),
    )


def test_numeric_fields_reject_invalid_formats_and_overflow(spark):
    """The malformed values are synthetic."""
    rounded_amounts = {
        "+5": "5.00",
        "-0.005": "-0.01",
        "007.004": "7.00",
        "99999999.994": "99999999.99",
        "": None,
    }
    invalid_overrides = [
        {"amt": text}
        for text in (
            "99999999.995",
            "1,204.50",
            "$1",
            "1e3",
            " 5",
            "5.",
            ".5",
            "NaN",
            "٣",
        )
    ]
    invalid_overrides += [{"zip": "1.0"}, {"zip": 2**31}, {"cc_num": 2**63}]
    expected = {
        make_csv_line(amt=text): value for text, value in rounded_amounts.items()
    }
    expected |= {
        make_csv_line(**overrides): "bad_number" for overrides in invalid_overrides
    }

    record = csv_lines.parse_line(col("x"))
    parsed_amount = when(csv_lines.is_loadable(record), record["amt"].cast("string"))
    assert (
        evaluate_expression(
            spark,
            "string",
            expected,
            parsed_amount.otherwise(csv_lines.rejection_reason(col("x"))),
        )
        == expected
    )


def test_well_formed_text_fields_load_and_malformed_fields_are_rejected(spark):
    """Compare parsing of randomly generated fields with Python's CSV reader."""
    rng = random.Random(3)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        "a",
        " ",
        "\\",
        "#",
        "\t",
        "\0",
        "é",
        "NA",
        chr(0xFFFF),
        "\r",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1500)]

    def parse_expected_value(field):
        well_formed = re.fullmatch(r'"([^"\r]|"")*"|[^",\r]*', field)
        return (
            (next(csv.reader([f"{field},end"]))[0] or None)
            if well_formed
            else "refused"
        )

    fields = texts + [f'"{text}"' for text in texts]
    expected = {
        make_csv_line(job="@").replace("@", field): parse_expected_value(field)
        for field in fields
    }
    record = csv_lines.parse_line(col("x"))
    job = struct(*csv_lines.staging_columns(record))["job"]
    actual = evaluate_expression(
        spark,
        "string",
        expected,
        when(csv_lines.is_loadable(record), job).otherwise("refused"),
    )
    assert {
        line: value for line, value in actual.items() if value != expected[line]
    } == {}
