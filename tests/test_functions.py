"""Tests for column functions. All names and email addresses are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import expr

from tallyhouse.functions import arrays, dates, numbers, text, user
from tallyhouse.session import settings
from tallyhouse.sources.literals import create_literal_table

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"])
def evaluate(request, spark):
    """Provide a helper that applies a column function to typed values, with ANSI mode on and off."""

    def apply_function(function, values, data_type="string") -> list:
        df = create_literal_table(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function("value")).collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_function


def test_parse_date_requires_valid_date_in_exact_format(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024",
        "0000-01-01",
        "+2024-02-09",
        "",
        None,
    ]
    assert evaluate(dates.parse_date, ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid_dates)


def test_parse_date_supports_custom_format(evaluate):
    actual = evaluate(
        lambda value: dates.parse_date(value, "dd/MM/yyyy"),
        ["31/01/2020", "31/02/2020", "1/1/2020"],
    )
    assert actual == [date(2020, 1, 31), None, None]


def test_parse_timestamp_requires_valid_timestamp_in_exact_format(evaluate):
    values = [
        "2024-02-29 23:59:59",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00:00",
        "2024-02-29",
    ]
    assert evaluate(dates.parse_timestamp, values) == [
        datetime(2024, 2, 29, 23, 59, 59),
        None,
        None,
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark, evaluate):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 5)]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(dates.hour_start, dst_gap_timestamps, "timestamp_ntz") == [
            datetime(2024, 3, 10, 2)
        ]
        assert evaluate(dates.clock_text, dst_gap_timestamps, "timestamp_ntz") == [
            "02:30:05"
        ]
        assert evaluate(dates.epoch_seconds, dst_gap_timestamps, "timestamp_ntz") == [
            1_710_037_805
        ]


def test_is_email_requires_full_match(evaluate):
    values = [
        "a.b+c@mail.example",
        "a@mail.example\n",
        " a@mail.example",
        "a@b.c",
        None,
    ]
    assert evaluate(text.is_email, values) == [True, False, False, False, None]


def test_name_normalization_splits_on_unicode_whitespace(evaluate):
    values = ["  aDA\tquill o'NEIL　", "ÉLAN жанна", " \t ", None]
    assert evaluate(text.tidy_name, values) == [
        "Ada Quill O'neil",
        "Élan Жанна",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "a b"),
        ({"case": "upper", "strip": False}, " A B "),
        ({"case": None, "squeeze": False}, "A \t b"),
    ],
)
def test_standardize_options(evaluate, options, expected):
    assert evaluate(
        lambda value: text.standardize(value, **options), ["\tA \t b "]
    ) == [expected]


def test_money_rounds_half_up_and_returns_null_for_invalid_values(evaluate):
    actual = evaluate(
        numbers.money, [1.005, -0.005, 1e16, NAN, INFINITY, None], "double"
    )
    assert actual == [Decimal("1.01"), Decimal("-0.01"), None, None, None, None]


def test_clamp_and_bucketize_preserve_nulls(evaluate):
    assert evaluate(
        lambda value: numbers.clamp(value, 0, 10), [-1, 5, 11, None], "int"
    ) == [0, 5, 10, None]
    buckets = evaluate(
        lambda value: numbers.bucketize(value, {"low": 2, "mid": 4}, "high"),
        [1, 2, 4, None],
        "int",
    )
    assert buckets == ["low", "mid", "high", None]


def test_money_total_propagates_nulls(evaluate):
    values = [[Decimal("0.10"), Decimal("0.20")], [], [None], None]
    assert evaluate(arrays.money_total, values, "array<decimal(18,2)>") == [
        Decimal("0.30"),
        0,
        None,
        None,
    ]


def test_rounded_ratio_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    pairs = [
        (Decimal(rng.randint(-(10**15), 10**15)) / 10**6, rng.randint(1, 10**4))
        for _ in range(300)
    ]
    # The first quotient, 0.00499999..., catches double rounding: rounding to six places first would give 0.01.
    pairs += [
        (Decimal("49999.999999"), 10**7),
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal(1), -200),
    ]
    df = create_literal_table(
        spark, [*pairs, (Decimal(1), 0)], "amount decimal(38,6), divisor bigint"
    )
    actual = [
        row[0]
        for row in df.select(
            numbers.rounded_ratio("amount", "divisor", "decimal(20,2)")
        ).collect()
    ]
    with localcontext() as context:
        context.prec = 60
        assert actual == [
            *(
                (amount / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
                for amount, divisor in pairs
            ),
            None,
        ]


def test_udfs_work_in_dataframe_api_and_sql(spark):
    df = create_literal_table(spark, [(2, "ab"), (3, "c")], "times int, word string")
    repeat_udf = user.value_function(lambda times, word: word * times, "string")
    describe_udf = user.value_function(
        lambda word: (word[0], len(word)), "struct<initial:string,size:int>"
    )
    user.register_sql_udf(
        spark, "doubled", user.batch_function(lambda values: values * 2, "int")
    )
    rows = df.select(
        repeat_udf("times", "word"), describe_udf("word"), expr("doubled(times)")
    ).collect()
    assert [tuple(row) for row in rows] == [("abab", ("a", 2), 4), ("ccc", ("c", 1), 6)]
