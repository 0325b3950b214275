import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, sqrt, to_date

from spendcurve.functions import dates, formatting, money, parsing
from spendcurve.functions.columns import (
    compute_once,
    deduplicate_column_names,
    exact_column,
)
from tests.support import naive
from tests.support.compare import assert_rows
from tests.support.odd_rows import (
    EDGE_CASE_CHANNELS,
    EDGE_CASE_DATES,
    EDGE_CASE_NUMBERS,
)


def _evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def _double_lit(value):
    return lit(value).cast("double")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_is_independent_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts = [
        *EDGE_CASE_NUMBERS,
        *EDGE_CASE_DATES,
        "12/31/2024",
        "13/1/2024",
        "1/1/0000",
        "001/2/2024",
    ]
    result = spark.createDataFrame([(text,) for text in texts], "text STRING").select(
        "text",
        parsing.parse_number("text"),
        parsing.parse_period("text"),
        parsing.parse_period(parsing.month_first_to_iso("text")),
    )
    expected = [
        (t, naive.number(t), naive.period(t), naive.period(t, True)) for t in texts
    ]
    assert_rows(result, expected)


def test_number_parsing_matches_decimal_on_random_strings(spark):
    rng = random.Random(0)
    characters = "0011223..++--eE  dfxpN\t\n\0,"
    texts = {
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(30_000)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    result = df.select(
        "text", parsing.parse_number("text"), parsing.parse_currency("text")
    )
    assert_rows(
        result, [(t, naive.number(t), naive.number(t.replace(",", ""))) for t in texts]
    )


@pytest.mark.parametrize(
    ("text", "expected"), [("-$1,234.50", -1234.5), (" $-12 ", -12.0), ("€5", None)]
)
def test_parse_currency(spark, text, expected):
    assert _evaluate_column(spark, parsing.parse_currency(lit(text))) == expected


@pytest.mark.parametrize(
    ("text", "date_format", "expected"),
    [
        # This time falls in a daylight saving gap in the test session's time zone.
        ("2018-11-04T00:30:00", None, datetime(2018, 11, 4, 0, 30)),
        ("4.11.2018 00:30", "d.M.yyyy HH:mm", datetime(2018, 11, 4, 0, 30)),
        ("1/2/2021", "M/d/yyyy", datetime(2021, 1, 2)),
        ("2/30/2021", "M/d/yyyy", None),
        ("2021-01-02", "M/d/yyyy", None),
    ],
)
def test_parse_period(spark, text, date_format, expected):
    assert (
        _evaluate_column(spark, parsing.parse_period(lit(text), date_format))
        == expected
    )


@pytest.mark.parametrize(
    ("function", "numbers", "options", "expected"),
    [
        (parsing.clip_roi, [-1.5], {}, -1.0),
        (parsing.clip_roi, [None], {}, None),
        (parsing.clip_roi, [-0.7], {"floor": -0.5}, -0.5),
        (parsing.derive_revenue, [10, 2.5], {}, 35.0),
        (money.round_cents, [0.125], {}, 0.12),
        (money.round_cents, [1.015], {}, 1.01),
        (money.net_roi, [15, 10], {}, 0.5),
        (money.net_roi, [15, -10], {}, None),
        (money.gross_roi, [15, 0], {}, None),
        (formatting.money_text, [2.675], {}, "$2.67"),
        (formatting.money_text, [-1234.5], {}, "$-1,234.50"),
        (formatting.money_text, [-0.001], {}, "$0.00"),
        (formatting.gain_text, [0.523], {}, "+$0.52"),
        (formatting.fixed_text, [1234.56789], {"decimals": 3}, "1234.568"),
        (formatting.fixed_text, [None], {"decimals": 3}, None),
        (formatting.percent_text, [6.25], {}, "6.2%"),
    ],
)
def test_numeric_column_functions(spark, function, numbers, options, expected):
    assert (
        _evaluate_column(spark, function(*map(_double_lit, numbers), **options))
        == expected
    )


def test_date_truncation_and_month_index(spark):
    sunday_night = lit("2023-01-01 23:00:00").cast("timestamp_ntz")
    assert _evaluate_column(spark, dates.truncate_date("week", sunday_night)) == date(
        2022, 12, 26
    )
    assert _evaluate_column(spark, dates.truncate_date("day", sunday_night)) == date(
        2023, 1, 1
    )
    december = dates.month_index(to_date(lit("0001-12-31")))
    assert _evaluate_column(spark, dates.month_index_to_date(december)) == date(
        1, 12, 1
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([0.7, 0.2, -1.9], -1.0),
        ([100 * 1.1], 110.0),
        ([0.01] * 1000, 10.0),
        ([1e300, 1e300], 2e300),
        ([1e-12, 1e-12], 2e-12),
        ([1e15, 0.01, -1e15], 0.01),
        ([None], 0.0),
    ],
)
def test_money_sum_is_exact_at_any_magnitude(spark, amounts, expected):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount DOUBLE")
    assert df.agg(money.money_sum("amount")).first()[0] == expected


def test_deduplicate_column_names_avoids_collisions():
    assert deduplicate_column_names(["a", "A_3", "A", "b"], reserved=["B"]) == [
        "a",
        "A_3",
        "A_3_3",
        "b_4",
    ]


def test_edge_case_channels_work_as_column_names(spark):
    names = deduplicate_column_names(EDGE_CASE_CHANNELS)
    df = spark.range(1).select(*map(lit, EDGE_CASE_CHANNELS)).toDF(*names)
    assert_rows(df.select(*map(exact_column, names)), [EDGE_CASE_CHANNELS])


def test_compute_once_expression_is_not_duplicated_by_filter(spark):
    df = compute_once(spark.range(9), root=sqrt("id")).filter("root > 1 AND root < 2")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("SQRT") == 1
    assert_rows(df.select("id"), [(2,), (3,)])
