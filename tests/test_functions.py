"""Test boundary cases of the scalar functions."""

from datetime import datetime
from decimal import Decimal

import pytest

from rollbook.functions import conversions, dates, text
from rollbook.functions.dates import MonthDay
from rollbook.functions.literals import literal
from rollbook.functions.ranking import best_entry
from rollbook.functions.unknowns import as_word
from rollbook.settings import parse_toggle_responses
from tests.staged import day


@pytest.fixture
def evaluate(spark):
    """Return a helper that builds a SQL expression from Python values and evaluates it."""

    def evaluate_expr(build_expr, *args):
        return spark.sql(f"SELECT {build_expr(*map(literal, args))}").first()[0]

    return evaluate_expr


@pytest.mark.parametrize(
    "value", ["it's", "a\\", "${env:HOME}", "%_\n", "", 7, True, None]
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(str, value) == value


@pytest.mark.parametrize(
    ("born", "on", "age"),
    [
        ("1990-01-01", "2020-01-01", 30),
        ("1990-01-02", "2020-01-01", 29),
        ("2000-02-29", "2021-02-28", 20),
        ("2000-02-29", "2021-03-01", 21),
        ("2019-07-01", "2020-01-01", -1),
        ("2031-01-01", "2020-01-01", -1),
        (None, "2020-01-01", -1),
    ],
)
def test_age_is_in_completed_years(evaluate, born, on, age):
    assert evaluate(dates.age_on, day(on), born and day(born)) == age


def test_school_year_starts_on_july_first(evaluate):
    assert evaluate(dates.school_year_of, day("2023-06-30")) == 2023
    assert evaluate(dates.school_year_of, day("2023-07-01")) == 2024
    assert evaluate(dates.school_year_start, 2023) == day("2022-07-01")
    assert evaluate(dates.school_year_end, 2023) == day("2023-06-30")


@pytest.mark.parametrize(
    ("given", "moved"),
    [
        ("2022-10-01", "2022-09-30"),
        ("2017-10-01", "2017-10-02"),
        ("2021-10-01", "2021-10-01"),
    ],
)
def test_weekend_dates_shift_to_nearest_weekday(evaluate, given, moved):
    assert evaluate(dates.nearest_weekday, day(given)) == day(moved)


@pytest.mark.parametrize(
    ("rule", "given", "expected"),
    [
        (dates.month_start, "2025-06", day("2025-06-01")),
        (dates.month_start, "2025-13", None),
        (dates.month_start, "1999-12", None),
        (dates.date_key, day("2000-01-01"), 1),
        (dates.date_key, day("2051-01-01"), -1),
        (text.clean_id, " åb\t ", " ÅB\t"),
        (text.clean_id, "  ", None),
        (text.clean_code, "  ", ""),
        (as_word, False, "No"),
        (conversions.to_year, "2024\n", None),
        (conversions.to_text, "  Elm Hill ", "Elm Hill"),
        (conversions.to_text, "NULL", None),
        (conversions.to_text, " NULL", "NULL"),
        (conversions.to_bit, "1", True),
        (conversions.to_bit, "False", False),
        (conversions.to_bit, "true", None),
        (
            conversions.to_timestamp,
            "2023-01-15 10:30:00.000",
            datetime(2023, 1, 15, 10, 30),
        ),
        (conversions.to_timestamp, "2023-02-29", None),
        (conversions.to_timestamp, "2023-01-15T10:30:00", None),
        (conversions.to_timestamp, "2023-01-15 24:00:00", None),
        (conversions.to_days, None, Decimal(0)),
        (conversions.to_days, " 2.25 ", Decimal("2.25")),
        (conversions.to_days, "3 days", None),
    ],
)
def test_conversions(evaluate, rule, given, expected):
    assert evaluate(rule, given) == expected


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ("-0.125", Decimal("-0.13")),
        ("0" * 50 + "1." + "4" * 50, Decimal("1.44")),
        ("999.995", None),
        ("1e2", None),
        (".5", None),
    ],
)
def test_to_decimal_rounds_half_away_from_zero_or_returns_null(
    evaluate, given, expected
):
    assert evaluate(lambda expr: conversions.to_decimal(expr, 5, 2), given) == expected


def test_match_key_preserves_field_boundaries(evaluate):
    assert evaluate(text.match_key, "ax", "b") != evaluate(text.match_key, "a", "xb")
    assert evaluate(text.match_key, "a ", None) == evaluate(text.match_key, "A", "")


def test_best_entry_picks_latest_start_and_breaks_ties_by_position(spark):
    start_dates = [
        "NULL",
        *(f"DATE'{year}-01-01'" for year in (2020, 2021, 2021, 2022)),
    ]
    entries = ", ".join(
        f"({start} AS start_date, {n} AS n)" for n, start in enumerate(start_dates)
    )
    best_expr = best_entry(f"array({entries})", "entry.n < 4")
    assert spark.sql(f"SELECT {best_expr}.n").first()[0] == 2


def test_toggle_responses_are_parsed_into_settings():
    responses = {"MEMBERDTE": "9/30/2019", "CHDCTDTE": "", "CCDGRADE13": "False"}
    expected = {"membership_day": MonthDay(9, 30), "count_grade_13": False}
    assert parse_toggle_responses(responses) == expected


def test_custom_exit_period_applies_only_when_enabled():
    responses = {"DEFEXREFDTESTART": "2020-09-01"}
    assert parse_toggle_responses(responses) == {}
    settings = parse_toggle_responses({**responses, "DEFEXREFPER": "false"})
    assert settings == {"exit_period_start": MonthDay(9, 1)}


def test_month_day_rejects_leap_day():
    with pytest.raises(ValueError):
        MonthDay(2, 29)
