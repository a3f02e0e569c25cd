from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col

from comove.functions.calendars import Calendar, parse_frequency
from comove.functions.money import rounded_ratio
from comove.functions.parsing import parse_horizon, parse_number, parse_timestamp
from comove.functions.statistics import mean_absolute_error, r_squared
from comove.functions.units import gallons_per_unit
from tests.support.frames import create_df, time, collect_sorted_tuples


def apply_parser(spark, parser, texts) -> dict:
    return dict(
        collect_sorted_tuples(
            create_df(spark, "text string", [(text,) for text in texts]).select(
                "text", parser(col("text"))
            )
        )
    )


def test_parse_timestamp_preserves_local_time_and_rejects_malformed_input(spark):
    valid = {
        " 2016-01-04 ": time("2016-01-04"),
        "2016-01-04T23:30:00-05:00": time("2016-01-04 23:30"),
        "2016-01-04 07:05Z": time("2016-01-04 07:05"),
        "2016-02-29T00:00:01.25+09:00": time("2016-02-29 00:00:01.25"),
        "2018-03-11 02:30": time("2018-03-11 02:30"),
    }
    invalid = [
        "2016",
        "2016-1-4",
        "2015-02-29",
        "2016-01-04Z",
        "2016-01-04T24:00",
        "2016-01-04T07",
        "\t2016-01-04",
        "",
        None,
    ]
    assert apply_parser(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {" 1.5 ": 1.5, "-2e-1": -0.2, "+.5": 0.5, "7.": 7.0}
    invalid = ["1,204.50", "NaN", "inf", "1d", "0x1p3", "$4", "", None]
    assert apply_parser(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_horizon_ignores_case_and_spaces(spark):
    valid = {
        "1D": 86_400,
        " 48 H": 172_800,
        "+1w": 604_800,
        "90min": 5_400,
        "-1d": -86_400,
        "999999W": 604_799_395_200,
    }
    invalid = ["1", "D", "1.5D", "1m", "1234567D", "soon", "", None]
    assert apply_parser(
        spark, parse_horizon, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "name",
    ["B", "D", "W", "W-FRI", "ME", "MS", "QE", "QS", "YE", "YS", "h", "6h", "15min"],
)
def test_grid_points_match_pandas_before_and_after_epoch(spark, name):
    rng = random.Random(name)
    grid = parse_frequency(name)
    points = pd.date_range("1967-01-01", "1974-01-01", freq=name)
    offsets = [dt.timedelta(microseconds=micros) for micros in (-1, 0, 1)]
    timestamps = [
        point.to_pydatetime() + offset
        for point in rng.choices(points[1:-1], k=30)
        for offset in offsets
    ]
    timestamps += [
        time("1969-01-01") + dt.timedelta(minutes=rng.randrange(1_500_000))
        for _ in range(100)
    ]
    ts_col = col("ts")
    actual_df = create_df(spark, "ts timestamp_ntz", zip(timestamps)).select(
        ts_col, grid.point(grid.floor(ts_col)), grid.point(grid.ceil(ts_col))
    )
    for ts, floor, ceil in collect_sorted_tuples(actual_df):
        assert (pd.Timestamp(floor), pd.Timestamp(ceil)) == (
            points[points <= ts][-1],
            points[points >= ts][0],
        )


def test_rejects_unknown_frequency():
    with pytest.raises(ValueError, match="unknown frequency"):
        parse_frequency("fortnight")


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [(0, 9, 1), (4, 5, 3), (3, 5, 2), (4, 4, None), (5, 4, None)],
)
def test_base_step_is_median_interval(spark, first, last, days):
    assert Calendar(parse_frequency("B"), first, last).base_step_seconds(spark) == (
        days and days * 86_400
    )


def test_rounded_ratio_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    quantum = Decimal("0.000001")

    def sample_amount() -> Decimal:
        return rng.randrange(1, 10 ** rng.randrange(1, 19)) * quantum

    cases = [
        (
            sample_amount() * rng.choice([1, -1]),
            sample_amount(),
            rng.choice([Decimal(1), Decimal(55), sample_amount()]),
        )
        for _ in range(3000)
    ]
    ties = [
        (rng.randrange(-(10**9), 10**9) * 2 + 1, rng.randrange(1, 10**7))
        for _ in range(500)
    ]
    cases += [
        ((odd * divisor + delta) * quantum, Decimal(divisor), Decimal(2))
        for odd, divisor in ties
        for delta in (-1, 0, 1)
    ]

    def compute_expected(a: Decimal, b: Decimal, c: Decimal) -> Decimal | None:
        unscaled = int(
            abs(Fraction(a) / Fraction(b) / Fraction(c)) * 10**6 + Fraction(1, 2)
        )
        return (unscaled * quantum).copy_sign(a) if unscaled < 10**18 else None

    null_cases = [
        (Decimal(1), Decimal(0), Decimal(1)),
        (None, Decimal(1), Decimal(1)),
        (Decimal(1), Decimal(1), None),
    ]
    df = create_df(
        spark, "a decimal(18,6), b decimal(18,6), c decimal(18,6)", cases + null_cases
    )
    for *inputs, ratio in collect_sorted_tuples(
        df.withColumn("ratio", rounded_ratio(col("a"), col("b"), col("c")))
    ):
        assert ratio == (
            None if tuple(inputs) in null_cases else compute_expected(*inputs)
        ), inputs


def test_gallons_per_unit_uses_first_matching_rule(spark):
    cases = [
        ("TOTE250", "A", 250),
        ("DRUM55", "A", 55),
        ("TANK1800", "A", 180),
        ("JUG2.5", "A", 5),
        ("PAIL5", "C02", 5),
        ("EACH", "C02", 180),
        (None, "D250", 250),
        ("EACH", "C02 ", None),
    ]
    df = create_df(spark, "uom string, item string, gallons int", cases)
    assert collect_sorted_tuples(
        df.withColumn("gallons", gallons_per_unit(col("uom"), col("item")))
    ) == collect_sorted_tuples(df)


def test_regression_metrics_handle_constant_labels_and_single_row(spark):
    rows = [
        *(
            ("ordinary", y, forecast)
            for y, forecast in ((1.0, 1.0), (2.0, 2.0), (3.0, 4.0))
        ),
        *(("constant, exact", 0.1, 0.1),) * 3,
        *(("constant, off", 0.5, forecast) for forecast in (0.5, 1.0)),
        ("single", 1.0, 3.0),
    ]
    y, forecast = col("y"), col("forecast")
    grouped = create_df(spark, "kind string, y double, forecast double", rows).groupBy(
        "kind"
    )
    assert collect_sorted_tuples(
        grouped.agg(r_squared(y, forecast), mean_absolute_error(y, forecast))
    ) == [
        ("constant, exact", 1.0, 0.0),
        ("constant, off", 0.0, 0.25),
        ("ordinary", pytest.approx(0.5), pytest.approx(1 / 3)),
        ("single", None, 2.0),
    ]
