"""Tests for the date, money and text helper functions."""

import math
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteyield import AlertRule, Period
from siteyield.functions import dates, numbers, text
from siteyield.session import create_small_df
from siteyield.settings import yesterday
from tests.comparing import collect_rows


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column_fn, values, data_type):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in collect_rows(df.select(column_fn(F.col("x"))))]

    return evaluate_column


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Kathmandu", "UTC"])
def test_local_time_conversion_matches_zoneinfo(evaluate, zone):
    # DST transitions in the reporting and session time zones, plus a date before the Unix epoch.
    days = [(2018, 11, 4), (2019, 2, 17), (2024, 3, 10), (2024, 11, 3), (1969, 12, 31)]
    timestamps = [
        datetime(*day, tzinfo=UTC) + timedelta(minutes=30 * step, microseconds=offset)
        for day in days
        for step in range(20)
        for offset in (-1, 0)
    ]
    local_times = [timestamp.astimezone(ZoneInfo(zone)) for timestamp in timestamps]
    actual_times = evaluate(
        lambda x: dates.format_local_time(x, zone), timestamps, "timestamp"
    )
    actual_dates = evaluate(
        lambda x: dates.to_local_date(x, zone), timestamps, "timestamp"
    )
    assert actual_times == [
        f"{local_time:%Y-%m-%d %H:%M:%S}" for local_time in local_times
    ]
    assert actual_dates == [local_time.date() for local_time in local_times]


def test_day_with_dst_gap_at_midnight_is_23_hours_long(evaluate):
    start, end = evaluate(
        dates.local_instant, [date(2018, 11, 4), date(2018, 11, 5)], "date"
    )
    assert (start, end - start) == (datetime(2018, 11, 4, 3), timedelta(hours=23))


def test_run_at_local_midnight_reports_on_previous_day(evaluate):
    midnight = datetime(2024, 1, 19, 3, tzinfo=UTC)
    run_times = [midnight - timedelta(seconds=1), midnight]
    assert evaluate(
        lambda x: dates.report_window(x, lookback_days=7), run_times, "timestamp"
    ) == [
        {"report_date": date(2024, 1, 17), "lookback_start": date(2024, 1, 11)},
        {"report_date": date(2024, 1, 18), "lookback_start": date(2024, 1, 12)},
    ]


def test_parse_day_accepts_only_strict_iso_dates(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
        None,
    ]
    parsed = evaluate(dates.parse_day, ["2024-02-29", *invalid_dates], "string")
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_round_money_matches_numpy(evaluate):
    amounts = [1.015, 1.025, 0.125, 0.375, 0.004, 2.675, -0.001, 1e15 + 0.5]
    rounded = evaluate(lambda x: numbers.round_money(x, 2), amounts, "double")
    assert rounded == list(np.round(amounts, 2))
    assert "-0.0" not in map(str, rounded)


def test_non_finite_amounts_become_null(evaluate):
    amounts = [math.nan, math.inf, -math.inf, None, -1e308]
    assert evaluate(numbers.finite, amounts, "double") == [None] * 4 + [-1e308]


def test_domain_normalization_applies_each_rule_once(evaluate):
    expected_by_input = {
        " WWW.Cafe\u0301.Example.\r\n": "caf\u00e9.example",
        "www.www.a..": "www.a.",
        "www.": "",
        "a.\u2028": "a.\u2028",
        "\u00a0a": "\u00a0a",
        None: None,
    }
    assert evaluate(text.fold_domain, expected_by_input, "string") == list(
        expected_by_input.values()
    )


def test_preview_cells_are_truncated_by_code_points(evaluate):
    emoji = "\U0001f600"
    expected_by_input = {
        None: "NULL",
        "": "",
        emoji * 20: emoji * 20,
        emoji * 21: emoji * 17 + "...",
    }
    actual = evaluate(
        lambda x: text.preview_cell(x, StringType()), expected_by_input, "string"
    )
    assert actual == list(expected_by_input.values())


def test_period_defaults_keys_lookback_and_validation():
    january = Period(date(2024, 1, 1), date(2024, 1, 31))
    assert Period.of() == Period(yesterday(), yesterday())
    assert (january.key, Period.of(january.end).key) == (
        "20240101_20240131",
        "20240131",
    )
    assert january.with_lookback(0) == january.with_lookback(1) == january
    assert Period.of(january.end).with_lookback(31).days() == january.days()
    with pytest.raises(ValueError, match="after its end"):
        Period(january.end, january.start)


@pytest.mark.parametrize(
    "setting",
    [
        {"max_revenue": None},
        {"max_revenue": math.nan},
        {"lookback_days": -1},
        {"revenue_divisor": 0},
        {"zone": "Nowhere/Town"},
    ],
)
def test_alert_rule_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        AlertRule(**setting)
