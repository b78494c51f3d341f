"""Latest published price index values and inflation-adjusted prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    max_by,
    sequence,
    struct,
    trunc,
    when,
)

from closebook.functions.dates import period_start
from closebook.functions.numbers import parse_double
from closebook.operators.filters import apply_optional_filters
from closebook.operators.series import between, filter_completed_bars


def get_latest_values(
    points: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest value and release count for each series and period within a range of years."""
    filtered = apply_optional_filters(points, series_id=series_ids)
    dated = filtered.filter(
        isnotnull("period") & col("year").rlike(r"\A\d{4}\z")
    ).withColumns(
        {
            "month": period_start(col("year"), col("period")),
            "year": col("year").try_cast("int"),
        }
    )
    return (
        between(dated, "year", first_year, last_year)
        .groupBy("series_id", "year", "period", "month")
        .agg(
            max_by(parse_double(col("value")), "point_id").alias("value"),
            count("*").alias("n_releases"),
        )
    )


def get_inflation_adjusted_closes(
    prices: DataFrame, points: DataFrame, series_id: str
) -> DataFrame:
    """Return each security's last adjusted close per month in real terms, with the latest index month as the base.

    Missing index levels are forward-filled. `cpi_month` is the month whose level was used.
    """
    month = col("month")
    closes = (
        filter_completed_bars(prices)
        .filter(isnotnull("adj_close"))
        .groupBy("secid", trunc("date", "month").alias("month"))
        .agg(
            F.max("date").alias("date"), max_by("adj_close", "date").alias("adj_close")
        )
    )
    levels = _get_monthly_index_levels(points, series_id)
    base = levels.agg(F.max("index")).scalar()
    end_month = add_months(
        lead(month).over(Window.partitionBy("series_id").orderBy(month)), -1
    )
    ranges = levels.select(
        "index", sequence(month, end_month, expr("INTERVAL 1 MONTH")).alias("months")
    )
    filled_levels = ranges.select(explode("months").alias("month"), "index")
    joined = closes.join(filled_levels, "month", "left").withColumn("base", base)
    index = when(month >= col("base.month"), col("base")).otherwise(col("index"))
    real_close = col("adj_close").cast("double") * col("base.level") / index["level"]
    return joined.select(
        "secid",
        month,
        "date",
        "adj_close",
        index["month"].alias("cpi_month"),
        real_close.alias("real_close"),
    )


def _get_monthly_index_levels(points: DataFrame, series_id: str) -> DataFrame:
    """Return each month's latest positive level as an `index` struct of `month` and `level`."""
    observations = points.filter(col("series_id") == series_id).withColumns(
        {
            "month": period_start(col("year"), col("period")),
            "level": parse_double(col("value")),
        }
    )
    return (
        observations.filter(isnotnull("month") & (col("level") > 0))
        .groupBy("series_id", "month")
        .agg(struct("month", max_by("level", "point_id").alias("level")).alias("index"))
    )
