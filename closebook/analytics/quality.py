"""Data quality checks for issues that table constraints and incremental loads cannot detect."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from closebook.analytics.securities import get_active_tickers
from closebook.functions.dates import (
    BUSINESS_DAY,
    business_days_between,
    is_business_day,
    last_business_day,
    shift_date,
)
from closebook.functions.logic import any_of, matching_condition_names
from closebook.functions.numbers import FIXED_POINT_FACTOR
from closebook.operators.constraints import conform_to_schema, is_valid_row
from closebook.operators.keys import keep_last, count_orphans
from closebook.operators.series import (
    series_window,
    filter_completed_bars,
    get_price_date_ranges,
    union_by_name,
)
from closebook.operators.spans import filter_overlapping
from closebook.schemas import BAR_KEY, RAW_PRICES, SECURITY_PRICES

# Maximum number of bars the vendor returns per page.
PAGE_SIZE = 1_000
# Split threshold: no dividend changes the adjustment factor as much as the smallest common split (6-for-5).
SPLIT_STEP = 1.19
# A step that reverses within this many bars is treated as a run of bad prints.
BAD_PRINT_BARS = 3


def find_orphaned_references(
    securities: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows that reference a nonexistent security, per table and `secid`."""
    return union_by_name(
        *(
            count_orphans(df, securities, ["secid"]).select(
                lit(name).alias("table_name"), "*"
            )
            for name, df in tables.items()
        )
    )


def find_watermark_drift(watermarks: DataFrame, prices: DataFrame) -> DataFrame:
    """Find watermarks that disagree with the stored bars. An `ahead` watermark makes loads skip dates permanently."""
    logged = watermarks.select(
        "secid", col("min_date").alias("log_min"), col("max_date").alias("log_max")
    )
    stored = get_price_date_ranges(prices).withColumnsRenamed(
        {"min_date": "stored_min", "max_date": "stored_max"}
    )
    finding = (
        when(isnull("log_max"), "no_mark")
        .when(isnull("stored_max"), "no_bars")
        .when(col("log_max") > col("stored_max"), "ahead")
        .when(col("log_max") < col("stored_max"), "behind")
        .when(col("log_min") != col("stored_min"), "wrong_start")
    )
    mismatches = logged.join(stored, "secid", "full").filter(finding.isNotNull())
    return mismatches.select(
        "secid",
        finding.alias("finding"),
        "log_min",
        "log_max",
        "stored_min",
        "stored_max",
    )


def find_stale_securities(
    securities: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Find active securities that have no daily bars or whose latest bar predates the last business day."""
    cutoff = last_business_day(lit(as_of))
    last_date = col("last_date")
    latest = (
        filter_completed_bars(prices)
        .groupBy("secid")
        .agg(F.max("date").alias("last_date"))
    )
    stale = (
        securities.filter("active")
        .join(latest, "secid", "left")
        .filter(last_date.isNull() | (last_date < cutoff))
    )
    return stale.select(
        "secid",
        "ticker",
        last_date,
        business_days_between(last_date, cutoff).alias("weekdays_behind"),
    )


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of missing business days between each security's daily bars. Holidays count as gaps."""
    return _find_date_gaps(filter_completed_bars(prices))


def find_watermark_gaps(watermarks: DataFrame, prices: DataFrame) -> DataFrame:
    """Find gaps in the daily bars within each security's watermark range, reported as in `find_price_gaps`."""
    bounds = (
        shift_date(col("min_date"), -1, BUSINESS_DAY),
        shift_date(col("max_date"), 1, BUSINESS_DAY),
    )
    ranges = watermarks.filter("min_date <= max_date")
    in_range = (
        filter_completed_bars(prices)
        .join(ranges, "secid")
        .filter("date BETWEEN min_date AND max_date")
    )
    return _find_date_gaps(
        in_range.select("secid", "date").union(
            ranges.select("secid", explode(array(*bounds)))
        )
    )


def repair_fetches(
    watermarks: DataFrame, prices: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Plan date-range fetches to backfill every gap reported by `find_watermark_gaps`.

    This includes gaps before a security's first bar and watermark ranges with no bars. Requests are billed per page
    of `page_size` bars, so each gap, in date order, is merged into the previous fetch if that reduces the page count.
    """

    def count_pages(first: Column, last: Column) -> Column:
        return ceil(
            (business_days_between(first.start_date, last.end_date) + 1) / page_size
        )

    def merge_or_append_gap(fetches: Column, gap: Column) -> Column:
        last = try_element_at(fetches, lit(-1))
        totals = (
            (last[name] + gap[name]).alias(name) for name in ("n_holes", "n_missing")
        )
        extended_fetch = struct(
            last.start_date.alias("start_date"), gap.end_date.alias("end_date"), *totals
        )
        should_merge = count_pages(last, gap) < count_pages(last, last) + count_pages(
            gap, gap
        )
        merged = array_append(F.slice(fetches, 1, size(fetches) - 1), extended_fetch)
        return when(should_merge, merged).otherwise(array_append(fetches, gap))

    schema = "struct<start_date: date, end_date: date, n_holes: long, n_missing: long>"
    gap_fetch = struct("gap_start", "gap_end", lit(1), "n_weekdays").cast(schema)
    gaps = (
        find_watermark_gaps(watermarks, prices)
        .groupBy("secid")
        .agg(sort_array(collect_list(gap_fetch)).alias("holes"))
    )
    return gaps.select(
        "secid",
        inline(
            aggregate("holes", array().cast(f"array<{schema}>"), merge_or_append_gap)
        ),
    )


def find_adjustment_changes(prices: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find days on which the adjustment factor (adjusted close / raw close) changes by more than `tolerance`.

    `step` is the ratio of the new factor to the previous one. `kind` is the first matching category:

    - `bad_print`: the step reverses, or is reversed by, another within a few bars. A 100x step at either end of a
      series also counts, since the offsetting step cannot be observed there.
    - `split`: the step is large, and the raw close jumps more than the adjusted close (see `adjusted_return`).
    - `dividend`: the factor increases slightly.
    - `seam`: bars loaded later were adjusted for a corporate action, but previously stored bars were not.
    """
    bars = filter_completed_bars(prices).filter("close > 0 AND adj_close > 0")
    closes = bars.select(
        "secid", "date", *(col(name).cast("double") for name in ("close", "adj_close"))
    )
    raw, adjusted = (
        col(name) / lag(name).over(series_window()) for name in ("close", "adj_close")
    )
    row_num = row_number().over(series_window())
    is_edge = (row_num == 2) | lead("date").over(series_window()).isNull()
    steps = closes.withColumns(
        {
            "step": adjusted / raw,
            "adjusted_return": adjusted,
            "place": row_num,
            "end": is_edge,
        }
    )

    step = col("step")
    adjusted_jump = F.abs(log("adjusted_return"))
    is_reversed = any_of(
        (F.abs(step * offset_fn("step").over(series_window()) - 1) <= tolerance)
        & (
            F.abs(col("place") - offset_fn("place").over(series_window()))
            <= BAD_PRINT_BARS
        )
        for offset_fn in (lag, lead)
    )
    magnitude = greatest(step, 1 / step)
    raw_jump = F.abs(log(col("adjusted_return") / step))
    kind = (
        when(is_reversed | (col("end") & magnitude.between(99, 101)), "bad_print")
        .when((magnitude >= SPLIT_STEP) & (adjusted_jump < raw_jump), "split")
        .when(step.between(1, SPLIT_STEP), "dividend")
        .otherwise("seam")
    )
    changes = steps.filter(F.abs(step - 1) > tolerance)
    return changes.select(
        "secid", "date", "step", "adjusted_return", kind.alias("kind")
    )


def bar_rule_violations() -> Column:
    """Return the names of the validation rules a bar violates. Comparisons with null are not violations."""
    low, high = col("low"), col("high")
    return matching_condition_names(
        {
            "weekend": ~is_business_day(col("date")),
            "no_close": isnull("close"),
            "not_positive": least(*RAW_PRICES) <= 0,
            "low_above_high": low > high,
            "outside_range": (least("open", "close") < low)
            | (greatest("open", "close") > high),
            "negative_volume": col("volume") < 0,
        }
    )


def find_invalid_bars(prices: DataFrame) -> DataFrame:
    """Find bars that fail validation, listing the violated rules in `problems`."""
    return prices.select(*BAR_KEY, bar_rule_violations().alias("problems")).filter(
        size("problems") > 0
    )


def find_restatements(
    incoming: DataFrame, securities: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find stored bars that differ from their latest valid incoming record, listing the columns in `changed`."""
    value_cols = (*RAW_PRICES, "volume")
    valid = conform_to_schema(incoming, SECURITY_PRICES, keep=["bar_id"]).filter(
        is_valid_row()
    )
    latest = keep_last(
        valid.select(*BAR_KEY, "bar_id", *value_cols), BAR_KEY, ["bar_id"]
    )
    stored = filter_overlapping(prices, incoming, "secid", "date")
    joined = latest.join(
        stored.select(*BAR_KEY, struct(*value_cols).alias("stored")), list(BAR_KEY)
    )
    changed = matching_condition_names(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in value_cols}
    )
    return (
        joined.filter(size(changed) > 0)
        .join(securities, "secid", "left_semi")
        .select(
            *BAR_KEY,
            "bar_id",
            changed.alias("changed"),
            col("stored.close").alias("stored_close"),
            col("close").alias("new_close"),
        )
    )


def reconcile_closes(
    history: DataFrame, securities: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compare fixed-point history with stored closes, counting matching, mismatched and missing days per symbol."""
    daily_closes = (
        history.groupBy("symbol", "date")
        .agg(F.min("close").alias("lowest"), F.max("close").alias("highest"))
        .filter(isnotnull("lowest"))
    )
    stored = filter_completed_bars(prices).select(
        "secid", "date", (col("close") * FIXED_POINT_FACTOR).alias("stored")
    )
    is_equal = (col("lowest") == col("stored")) & (col("highest") == col("stored"))
    return (
        daily_closes.join(get_active_tickers(securities), "symbol", "left")
        .join(stored, ["secid", "date"], "left")
        .groupBy("symbol", "secid")
        .agg(
            count("*").alias("n_days"),
            count_if(is_equal).alias("n_equal"),
            count_if(~is_equal).alias("n_different"),
            count_if(isnull("stored")).alias("n_unstored"),
        )
    )


def _find_date_gaps(dates: DataFrame) -> DataFrame:
    day, previous = col("date"), col("previous")
    bars = dates.filter(is_business_day(day)).withColumn(
        "previous", lag(day).over(series_window())
    )
    return bars.select(
        "secid",
        shift_date(previous, 1, BUSINESS_DAY).alias("gap_start"),
        shift_date(day, -1, BUSINESS_DAY).alias("gap_end"),
        (business_days_between(previous, day) - 1).alias("n_weekdays"),
    ).filter(col("n_weekdays") > 0)
