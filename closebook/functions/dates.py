"""Business calendar (Monday to Friday, no holidays) and date arithmetic with fixed-length units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    floor,
    get,
    least,
    lit,
    regexp_extract,
    unix_date,
    when,
)

from closebook.functions.zones import (
    EASTERN,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    UTC,
    add_seconds,
    local_date,
    second_of_day,
)

BUSINESS_DAY = "busday"

# Length of each calendar unit in seconds. Leap days and actual month lengths are ignored.
UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
    "month": 30 * SECONDS_PER_DAY,
    "quarter": 90 * SECONDS_PER_DAY,
    "year": 365 * SECONDS_PER_DAY,
}

# Allowed load start windows, as half-open ranges of seconds of the day: 00:00:01-05:00:00 and 17:00:00-23:59:59.
LOAD_HOURS = ((1, 5 * SECONDS_PER_HOUR), (17 * SECONDS_PER_HOUR, SECONDS_PER_DAY - 1))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format, returning null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def period_start(year: Column, period: Column) -> Column:
    """Return the first day of a monthly period: `2019` and `M07` give 2019-07-01. `M13` or `S01` give null."""
    month = regexp_extract(period, r"\AM(\d\d)\z", 1)
    return parse_date(concat(year, lit("-"), month, lit("-01")))


def is_business_day(day: Column) -> Column:
    """Check whether the date falls on Monday through Friday."""
    return F.weekday(day) < 5


def shift_date(day: Column, n: int = 1, unit: str = "day") -> Column:
    """Shift a date forward by `n` units, or backward if `n` is negative. The offset is truncated to whole days.

    With the unit `busday` the result is the nth business day strictly after or before the date,
    and `n = 0` rolls a weekend date forward to Monday.
    """
    if unit == BUSINESS_DAY:
        return date_add(day, _days_to_business_day(day, n))
    return date_add(day, int(n * _unit_seconds(unit) / SECONDS_PER_DAY))


def shift_instant(instant: Column, n: int = 1, unit: str = "day") -> Column:
    """Shift a timestamp by `n` units, like `shift_date`. Business-day shifts use the UTC date and preserve the time."""
    if unit == BUSINESS_DAY:
        days = _days_to_business_day(local_date(instant, UTC), n)
        return add_seconds(instant, days.cast("long") * SECONDS_PER_DAY)
    return add_seconds(instant, n * _unit_seconds(unit))


def business_days_between(start_date: Column, end_date: Column) -> Column:
    """Count the business days from `start_date` (exclusive) to `end_date` (inclusive)."""
    return (_business_day_number(end_date) - _business_day_number(start_date)).cast(
        "int"
    )


def last_business_day(instant: Column, zone: str = EASTERN) -> Column:
    """Return the latest business day strictly before the timestamp's date in `zone`."""
    return shift_date(local_date(instant, zone), -1, BUSINESS_DAY)


def is_after_hours(instant: Column, zone: str = EASTERN) -> Column:
    """Check whether the timestamp is in a load start window: on a business day in `zone`, within `LOAD_HOURS`."""
    second = second_of_day(instant, zone)
    is_night, is_evening = (
        (second >= start) & (second < end) for start, end in LOAD_HOURS
    )
    return is_business_day(local_date(instant, zone)) & (is_night | is_evening)


def _unit_seconds(unit: str) -> int:
    if unit not in UNIT_SECONDS:
        raise ValueError(
            f"unknown unit {unit!r}; expected one of {[*UNIT_SECONDS, BUSINESS_DAY]}"
        )
    return UNIT_SECONDS[unit]


def _days_to_business_day(day: Column, n: int) -> Column:
    """Look up the calendar-day offset to the nth business day, precomputed because it depends only on the weekday."""
    max_weekday = 4 if n > 0 else 5
    offsets = []
    for weekday in range(7):
        weeks, target_weekday = divmod(min(weekday, max_weekday) + n, 5)
        offsets.append(7 * weeks + target_weekday - weekday)
    return get(lit(offsets), F.weekday(day))


def _business_day_number(day: Column) -> Column:
    days_since_epoch_monday = unix_date(day) + 3  # 1970-01-01 was a Thursday.
    return floor(days_since_epoch_monday / 7) * 5 + least(F.weekday(day), lit(4))
