"""Recompute adjusted prices from raw prices and the vendor's split and dividend notices.

The nightly load is insert-only, so its adjusted values become stale with each subsequent corporate action.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, last, lit, product, when

from closebook.functions.logic import any_null
from closebook.operators.columns import drop_null_rows
from closebook.operators.keys import keep_last
from closebook.operators.series import filter_completed_bars, union_by_name
from closebook.schemas import RAW_PRICES, SECURITY_PRICES
from closebook.storage.warehouse import Warehouse

_KEY = ("secid", "date")


def get_effective_actions(notices: DataFrame) -> DataFrame:
    """Return the split and dividend from the latest notice per security and ex-date, unless it cancels both."""
    latest_notices = keep_last(
        drop_null_rows(notices, *_KEY).drop("announced_at"), _KEY, ["action_id"]
    )
    actions = latest_notices.selectExpr(
        *_KEY,
        "double(IF(split_ratio > 0, split_ratio, 1)) AS split_ratio",
        "double(greatest(ex_dividend, 0)) AS dividend",
    )
    return actions.filter("split_ratio != 1 OR dividend != 0")


def compute_adjusted_prices(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Back-adjust each daily bar for the corporate actions dated after it.

    An action's weight is `split_ratio * (1 + dividend / close)`, using the first positive close on or after its
    ex-date; actions without one are ignored. Prices are divided by later weights, and volumes multiplied by later split
    ratios. Bars and actions are processed in one reverse pass per series, with at most one of each per calendar day.
    """
    bars = filter_completed_bars(prices).select(*_KEY, *RAW_PRICES, "volume")
    is_action = col("split_ratio").isNotNull()
    descending_window = Window.partitionBy("secid").orderBy(desc("date"), is_action)
    window = descending_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_close = last(
        when(col("close") > 0, col("close").cast("double")), ignorenulls=True
    ).over(window)
    weight = col("split_ratio") * (1 + col("dividend") / next_close)
    weighted_df = union_by_name(bars, get_effective_actions(notices)).withColumn(
        "weight", weight
    )

    action_factors = [
        col("weight"),
        when(col("weight").isNotNull(), col("split_ratio")),
    ]
    cum_weight, cum_split = (
        coalesce(product(factor).over(window), lit(1.0)) for factor in action_factors
    )
    factors = weighted_df.withColumns(
        {"adj_factor": F.pow(cum_weight, -1), "splits": cum_split}
    ).filter(~is_action)
    adjusted_cols = [
        (col(name) * col("adj_factor")).alias(f"adj_{name}") for name in RAW_PRICES
    ]
    return factors.select(
        *_KEY,
        "adj_factor",
        *adjusted_cols,
        (col("volume") * col("splits")).alias("adj_volume"),
    )


def rebuild_adjusted_prices(warehouse: Warehouse, notices: DataFrame) -> DataFrame:
    """Rebuild and return the `adjusted_prices` table. Notices missing a security or date are quarantined."""
    warehouse.set_aside_once(
        "keyless_corporate_actions", notices.filter(any_null(_KEY)), ["action_id"]
    )
    adjusted_df = compute_adjusted_prices(
        warehouse.stored(SECURITY_PRICES).read(), notices
    )
    return warehouse.table("adjusted_prices", _KEY).replace(adjusted_df)
