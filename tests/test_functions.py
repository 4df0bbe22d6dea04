import math
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.frames import create_local_df
from forecourt.functions import clock, distributions, splits, text
from forecourt.functions.columns import first_match, labels, total
from forecourt.functions.numeric import deviation, finite
from tests.support import INF, NAN, collect_rows


def evaluate(spark, expression, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(expression.alias("y")))]


def as_decimal(raw_value):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", raw_value
    ):
        return Decimal(raw_value)
    return None


NUMBER_TEXTS = [
    *(
        "2019",
        "2019.0",
        " 7 ",
        "+5",
        "-0",
        "2.019e3",
        "20190e-1",
        "5.",
        ".5",
        "0e999",
        "1e-400",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1e18",
        "1e19",
    ),
    *("2019.0000000000000000001", "0" * 50 + "12", "1." + "0" * 60, "1e999"),
    *(
        "",
        " ",
        ".",
        "e5",
        "17,4",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        "٣",
    ),
]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0019.eE+- ", max_size=7), max_size=200))
def test_numbers_are_parsed_as_exact_decimals(spark, generated):
    raw_values = NUMBER_TEXTS + generated
    decimals = [as_decimal(raw_value) for raw_value in raw_values]
    longs = [
        (
            int(n)
            if n is not None and -(2**63) <= n < 2**63 and n == n.to_integral()
            else None
        )
        for n in decimals
    ]
    doubles = [
        float(n) if n is not None and math.isfinite(n) else None for n in decimals
    ]
    assert evaluate(spark, text.parse_whole("x"), raw_values, "string") == longs
    assert evaluate(spark, text.parse_double("x"), raw_values, "string") == doubles


def test_name_sanitization_is_consistent_for_values_and_schemas(spark):
    names = ["Price USD ", " Make-Year", "price (USD)", "﻿Brand", "İK", "銀色", "a__b"]
    expected = ["price_usd", "make_year", "price_usd", "brand", "k", "", "a_b"]
    assert evaluate(spark, text.safe_name("x"), names, "string") == expected
    assert text.sanitize_names(names) == [*expected[:2], "price_usd__2", *expected[3:]]


def test_truncation_uses_utc_and_handles_pre_epoch_timestamps(spark):
    times = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2025)
    ]
    assert evaluate(spark, clock.utc_date("x"), times, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 12, 31),
    ]
    hours = evaluate(spark, clock.period_start("x", clock.HOUR), times, "timestamp")
    assert hours == [time.replace(minute=0, second=0, microsecond=0) for time in times]


def test_fold_assignment_handles_negative_and_large_keys(spark):
    keys = [-(2**63), -11, -10, -1, 0, 1, 26, 2**63 - 1]
    assert evaluate(spark, splits.key_fold("x"), keys, "long") == [
        key % 5 for key in keys
    ]
    expected = [key // 5 % 5 if key % 5 else None for key in keys]
    assert evaluate(spark, splits.fixed_holdout_fold("x"), keys, "long") == expected


def test_rule_lists_ignore_null_conditions(spark):
    rules = {"small": F.col("x") < 5, "even": F.col("x") % 2 == 0}
    assert evaluate(spark, labels(rules), [2, 7, None], "int") == [
        ["small", "even"],
        [],
        [],
    ]
    assert evaluate(spark, first_match(rules, "-"), [2, 8, None], "int") == [
        "small",
        "even",
        "-",
    ]


def test_total_sums_a_thousand_columns(spark):
    assert evaluate(spark, total([F.col("x")] * 1000), [2.0], "double") == [2000.0]


def test_non_finite_values_become_null(spark):
    assert evaluate(spark, finite("x"), [1.5, NAN, INF, -INF, None], "double") == [
        1.5,
        *[None] * 4,
    ]


def test_constant_column_has_zero_stddev(spark):
    df = spark.range(0, 1003, numPartitions=7).select(F.lit(0.1).alias("x"))
    assert df.agg(deviation("x")).first()[0] == 0


def test_tail_probabilities_match_known_values(spark):
    x = F.col("x")
    chi_square = evaluate(
        spark, distributions.chi_square_tail(x, F.lit(2)), [0, 3, None], "double"
    )
    assert chi_square == [1, pytest.approx(math.exp(-1.5)), None]
    normal = evaluate(
        spark, distributions.normal_two_sided_tail(x), [-1.96, 7], "double"
    )
    assert normal == [
        pytest.approx(math.erfc(z / math.sqrt(2)), 1e-10, 0) for z in (1.96, 7)
    ]
    sample_size = F.lit(2 * 10**12)
    tail = distributions.kolmogorov_tail(x, sample_size, sample_size)
    assert evaluate(spark, tail, [0, 1.3581e-6, 1], "double") == [
        1,
        pytest.approx(0.05, 1e-3),
        0,
    ]
