"""Convert between timestamps and local time in a named time zone."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

UTC = "UTC"
EASTERN = "America/New_York"
PACIFIC = "America/Los_Angeles"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. Adding an interval would follow the session time zone's DST transitions."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("long") * 1_000_000
    )


def parse_instant(text: Column, zone: str = UTC, separator: str = "T") -> Column:
    """Parse exactly `yyyy-MM-dd<separator>HH:mm:ss` as local time in `zone`, returning null for anything else.

    Ambiguous or nonexistent times during a one-hour DST transition are interpreted as standard time.
    """
    is_well_formed = text.rlike(
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    )
    since_epoch = when(is_well_formed, text.try_cast("timestamp_ntz")) - expr(_EPOCH)
    local_ts = timestamp_seconds(since_epoch.cast("long"))
    if zone == UTC:
        return local_ts
    # Spark resolves an ambiguous time to daylight time; one hour later, the standard offset applies.
    one_hour_later = to_utc_timestamp(add_seconds(local_ts, SECONDS_PER_HOUR), zone)
    return greatest(
        to_utc_timestamp(local_ts, zone), add_seconds(one_hour_later, -SECONDS_PER_HOUR)
    )


def parse_quote_time(text: Column, zone: str = EASTERN) -> Column:
    """Parse a quote service timestamp. Its trailing UTC offset is unreliable, so `zone` is used instead."""
    return parse_instant(substring(text, 1, len("yyyy-MM-ddTHH:mm:ss")), zone)


def local_time(instant: Column, zone: str = EASTERN) -> Column:
    """Convert a timestamp to local time in `zone`, as a `timestamp_ntz`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(_to_local_time(instant, zone)), expr(_EPOCH)
    )


def local_date(instant: Column, zone: str = EASTERN) -> Column:
    """Return the timestamp's local date in `zone`."""
    epoch_days = floor(unix_seconds(_to_local_time(instant, zone)) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def second_of_day(instant: Column, zone: str = EASTERN) -> Column:
    """Return the time of day in `zone`, in whole seconds from 0 to 86,399."""
    return pmod(unix_seconds(_to_local_time(instant, zone)), lit(SECONDS_PER_DAY))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def run_date(run_at: datetime, zone: str = EASTERN) -> date:
    """Return a job's logical run date: the date of `run_at` in `zone`."""
    if run_at.tzinfo is None:
        raise ValueError(f"the run instant {run_at} needs a time zone")
    return run_at.astimezone(ZoneInfo(zone)).date()


def _to_local_time(instant: Column, zone: str) -> Column:
    return instant if zone == UTC else from_utc_timestamp(instant, zone)
