"""Tests for column functions against hand-computed values, pandas and pytz."""

from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pyarrow as pa
import pytest
import pytz
from pyspark.sql.functions import col, lit, transform

from closebook.functions import dates, html, numbers, text, zones
from tests.build import day, utc_timestamp
from tests.compare import collect_records

TWO_WEEKS = [date(1969, 12, 25) + timedelta(days=n) for n in range(14)]


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return [
            row["result"]
            for row in collect_records(
                df.select(column_fn(col("value")).alias("result"))
            )
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, cases):
        assert dict(zip(cases, apply(column_fn, cases), strict=True)) == cases

    return assert_cases


def test_fixed_point_is_exact_and_truncates_toward_zero(check):
    valid = {
        "1.13": 11300,
        "1.99999": 19999,
        "-1.99999": -19999,
        "1." + "9" * 30: 19999,
        "2.5e2": 2_500_000,
    }
    limits = {
        "922337203685477.5807": 2**63 - 1,
        "922337203685477.5808": None,
        "1e400": None,
    }
    check(
        numbers.to_fixed_point,
        {**valid, **limits, "None": None, "": None, "NaN": None, None: None},
    )
    check(numbers.from_fixed_point, {11300: 1.13, -5: -0.0005, None: None})


def test_parse_double_accepts_only_finite_decimal_strings(check):
    invalid = dict.fromkeys(
        [
            "n/a",
            "-",
            "",
            "NaN",
            "inf",
            "Infinity",
            "5d",
            "0x1p3",
            "1,000",
            "1e999",
            None,
        ]
    )
    check(numbers.parse_double, {"1.5": 1.5, " -2e3 ": -2000.0, ".5": 0.5, **invalid})


def test_missing_or_invalid_volume_is_null_not_zero(check, apply):
    check(
        numbers.parse_volume,
        {
            "12.9": 12,
            "-12.9": -12,
            "9007199254740993.5": 2**53 + 1,
            "1e19": None,
            "": None,
        },
    )
    doubles = [
        12.9,
        -12.9,
        0.0,
        float("nan"),
        float("inf"),
        float("-inf"),
        float(2**63),
        None,
    ]
    assert apply(numbers.whole_volume, doubles) == [
        12,
        -12,
        0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_integer_accepts_only_integer_strings(check):
    check(
        numbers.parse_integer,
        {"12": 12, "-007": -7, "12.0": None, " 12": None, str(2**63): None, "": None},
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024-02-03 16:00:00",
        "2024-02-03\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.parse_date, {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)})


def test_period_start_accepts_only_monthly_periods(check):
    cases = {
        "M07": day("2019-07-01"),
        **dict.fromkeys(["M13", "M00", "M7", "m07", "S01", None]),
    }
    check(lambda period: dates.period_start(lit("2019"), period), cases)


@pytest.mark.parametrize("n", [-12, -5, -1, 0, 1, 4, 5, 7])
def test_business_day_shift_matches_pandas(check, n):
    cases = {start: (start + pd.offsets.BDay(n)).date() for start in TWO_WEEKS}
    check(lambda start: dates.shift_date(start, n, "busday"), {**cases, None: None})


def test_business_days_between_matches_pandas(check):
    end = day("1970-01-10")
    cases = {
        start: len(pd.bdate_range(start + timedelta(days=1), end))
        for start in TWO_WEEKS
    }
    check(lambda start: dates.business_days_between(start, lit(end)), cases)


def test_holidays_are_business_days(check):
    check(dates.is_business_day, {day("2019-07-04"): True, day("2019-07-06"): False})


def test_calendar_units_have_fixed_lengths(check):
    check(
        lambda start: dates.shift_date(start, -50, "year"),
        {day("2019-07-08"): day("1969-07-20")},
    )
    check(
        lambda start: dates.shift_date(start, -36, "hour"),
        {day("2019-07-08"): day("2019-07-07")},
    )
    check(
        lambda start: dates.shift_date(start, 2, "week"),
        {day("2019-07-08"): day("2019-07-22")},
    )


def test_shift_instant_uses_elapsed_time_across_session_dst_transition(check):
    friday = utc_timestamp("2024-10-04T23:30:00.5")
    check(
        lambda start: dates.shift_instant(start, 1, "month"),
        {friday: friday + timedelta(days=30)},
    )
    check(
        lambda start: dates.shift_instant(start, 1, "busday"),
        {friday: friday + timedelta(days=3)},
    )


@pytest.mark.parametrize("shift", [dates.shift_date, dates.shift_instant])
def test_shift_rejects_unknown_unit(spark, shift):
    with pytest.raises(ValueError, match="fortnight"):
        shift(col("value"), 1, "fortnight")


def test_parse_quote_time_matches_pytz_eastern_for_full_year(check):
    eastern = pytz.timezone("US/Eastern")
    local_times = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * n) for n in range(366 * 48)
    ]
    check(
        zones.parse_quote_time,
        {
            f"{ts.isoformat()}-06:00": eastern.localize(ts).astimezone(UTC)
            for ts in local_times
        },
    )


def test_invalid_quote_times_are_null(check):
    invalid = [
        "0000-00-00T00:00:00-05:00",
        "2024-02-30T10:00:00",
        "2024-02-03T24:00:00",
        "2024-02-03T23:59:60",
    ]
    check(
        zones.parse_quote_time,
        dict.fromkeys([*invalid, "2024-11-04", "2024-11-04 10:00:00", "", None]),
    )


def test_local_time_and_date(check):
    check(
        zones.local_time,
        {
            utc_timestamp("2024-10-06T06:30:00.25"): datetime(
                2024, 10, 6, 2, 30, 0, 250_000
            )
        },
    )
    check(
        zones.local_date,
        {utc_timestamp("2024-11-05T04:59:59.999999"): day("2024-11-04")},
    )
    check(
        lambda ts: zones.local_date(ts, zones.UTC),
        {utc_timestamp("1969-12-31T23:59:59.5"): day("1969-12-31")},
    )
    check(
        dates.last_business_day,
        {utc_timestamp("2024-11-05T01:30:00"): day("2024-11-01")},
    )
    check(
        zones.utc_hour,
        {utc_timestamp("2024-11-05T01:59:59.9"): utc_timestamp("2024-11-05T01:00:00")},
    )


def test_is_after_hours_boundaries(check):
    friday = {
        "16:59:59.999": False,
        "17:00:00": True,
        "23:59:58.999": True,
        "23:59:59": False,
    }
    friday |= {
        "00:00:00.999": False,
        "00:00:01": True,
        "04:59:59.999": True,
        "05:00:00": False,
    }
    cases = {f"2024-11-08T{time}": expected for time, expected in friday.items()}
    cases |= {"2024-11-09T01:00:00": False, "2024-11-11T01:00:00": True}
    check(
        dates.is_after_hours,
        {
            datetime.fromisoformat(f"{ts}-05:00"): expected
            for ts, expected in cases.items()
        },
    )


def test_run_date_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        zones.run_date(datetime(2024, 11, 5))


def test_clean_name_trims_unicode_whitespace(check):
    check(
        text.clean_name,
        {"\tBob&#39;s  Bank\r\n": "Bob’s  Bank", " NA ": "NA", " \t": None, None: None},
    )


def test_csv_fields(check):
    cases = {
        '"a,b","say ""hi""",c': ["a,b", 'say "hi"', "c"],
        ",x,": ["", "x", ""],
        '"",5" disk': ["", '5" disk'],
    }
    check(lambda line: transform(text.csv_fields(line), text.unquote), cases)


def test_html_cells(check):
    cells = {
        '<a title="a>b">A&amp;B</a>\n': "A&B",
        "&lt;b&gt;&#x41;&apos;&eacute;&amp;lt;": "<b>A'é&lt;",
    }
    check(
        html.cell_text,
        {
            **cells,
            " a < b ": " a < b ",
            "<br>\n": None,
            "": None,
            "\n\n": "",
            None: None,
        },
    )
    check(
        html.header_text,
        {"Security<sup>[3]</sup>": "Security", "Security[12]": "Security[12]"},
    )
