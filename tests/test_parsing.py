"""Tests for parsing dates, numbers and flags from strings. The malformed values are synthetic."""

from datetime import date

import pytest

from cohortline.functions import parsing
from tests.support import evaluate

MISSING_VALUE_CASES = dict.fromkeys([None, "", "-", "NS/NC"])


@pytest.fixture(autouse=True, params=["true", "false"])
def either_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})
    settings({"spark.sql.session.timeZone": "Europe/Madrid"})


def test_missing_value_markers_require_exact_match(spark):
    unchanged_cases = {text: text for text in ("ns/nc", " -", "--", " ", "x")}
    assert (
        evaluate(spark, parsing.answer, [*MISSING_VALUE_CASES, *unchanged_cases])
        == MISSING_VALUE_CASES | unchanged_cases
    )
    assert evaluate(
        spark, parsing.without_markers, MISSING_VALUE_CASES
    ) == MISSING_VALUE_CASES | {"": ""}


def test_date_parsing_is_lenient_and_does_not_infer_century(spark):
    cases = {
        "07-03-2021": date(2021, 3, 7),
        "3-2-2021": date(2021, 2, 3),
        "  3-  2- 2021": date(2021, 2, 3),
        "07-03-2021 (aprox.)": date(2021, 3, 7),
        "7-3-2021\nmañana": date(2021, 3, 7),
        "23-10-20020": date(2002, 10, 23),
        "20-07-3018": date(3018, 7, 20),
        "22-11-202": date(202, 11, 22),
        "1-1-1": date(1, 1, 1),
        "01-01-0021": date(21, 1, 1),
        "10-10-1582": date(1582, 10, 10),
        "29-02-2016": date(2016, 2, 29),
    }
    assert evaluate(spark, parsing.read_date, cases) == cases


def test_invalid_dates_parse_to_null(spark):
    invalid_dates = [
        *MISSING_VALUE_CASES,
        *(
            "99-99-9999",
            "29-02-2015",
            "29-02-1500",
            "31-04-2020",
            "00-01-2020",
            "01-13-2020",
        ),
        *(
            "1-1-0",
            "01-01-0000",
            "01-01-00001",
            "14",
            "2021-03-07",
            "07/03/2021",
            "007-03-2021",
        ),
        *("7 -03-2021", "7T-03-2021", "\t07-03-2021", "x\n07-03-2021", "٠٧-٠٣-٢٠٢١"),
    ]
    assert evaluate(spark, parsing.read_date, invalid_dates) == dict.fromkeys(
        invalid_dates
    )


def test_integer_parsing_is_strict(spark):
    valid_cases = {
        "4": 4,
        "44": 44,
        "-1": -1,
        "+3": 3,
        "007": 7,
        " \t2\t ": 2,
        "0" * 40 + "5": 5,
    }
    valid_cases |= {"2147483647": 2147483647, "-2147483647": -2147483647}
    invalid_cases = dict.fromkeys(
        [
            "3.0",
            "3.5",
            "1e2",
            "2-3",
            "+",
            "?",
            "4\n",
            "1 2",
            "٤",
            "2147483648",
            "-02147483648",
        ]
    )
    cases = valid_cases | invalid_cases | MISSING_VALUE_CASES
    assert evaluate(spark, parsing.read_integer, cases) == cases


def test_double_parsing_accepts_only_finite_dot_decimal_values(spark):
    valid_cases = {
        "70": 70.0,
        "70.": 70.0,
        ".5": 0.5,
        " -7.25\t": -7.25,
        "+1.5E+2": 150.0,
    }
    valid_cases |= {"1e-999": 0.0, "1.7976931348623157e308": 1.7976931348623157e308}
    invalid_cases = dict.fromkeys(
        [
            "70,5",
            "70 kg",
            "1f",
            "1d",
            ".",
            "1.2.",
            "1e",
            "0x10",
            "NaN",
            "Infinity",
            "-1e999",
            "7\n",
        ]
    )
    cases = valid_cases | invalid_cases | MISSING_VALUE_CASES | {"9" * 400: None}
    assert evaluate(spark, parsing.read_double, cases) == cases


def test_boolean_flags_require_exact_match(spark):
    yes_no_cases = {
        "Sí": True,
        "No": False,
        "Si": None,
        "NO": None,
        "TRUE": None,
    } | MISSING_VALUE_CASES
    checkbox_cases = {
        "TRUE": True,
        "FALSE": False,
        "true": None,
        "1": None,
        "Sí": None,
    } | MISSING_VALUE_CASES
    assert evaluate(spark, parsing.read_yes_no, yes_no_cases) == yes_no_cases
    assert evaluate(spark, parsing.read_checkbox, checkbox_cases) == checkbox_cases


def test_timestamp_date_parsing_is_strict_and_ignores_time_zone(spark):
    cases = MISSING_VALUE_CASES | {
        "2022-01-10 23:59:59": date(2022, 1, 10),
        "2022-03-27 02:30:00": date(2022, 3, 27),
        "2022-02-30 10:00:00": None,
        "2022-01-10 24:00:00": None,
        "2022-01-10 10:00": None,
        "2022-01-10T10:00:00": None,
        "2022-01-10 10:00:00\n": None,
    }
    assert evaluate(spark, parsing.read_timestamp_day, cases) == cases
