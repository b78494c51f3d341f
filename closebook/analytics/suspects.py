"""Anomaly scoring of stored bars to detect likely vendor errors.

Three signals are computed for every bar, all on a log scale:

- `close`: the deviation of the close from the median of the previous close, the bar's open and the next close.
  A bad print differs from all three. A split or a real jump does not, since the new price level persists.
- `range`: the difference between the bar's highest and lowest prices, excluding the close.
- `volume`: the traded volume.

Each signal's baseline is estimated per series from its median and interquartile range, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    size,
    struct,
    when,
)

from closebook.analytics.quality import bar_rule_violations
from closebook.operators.series import series_window
from closebook.schemas import BAR_KEY
from closebook.storage.scratch import staged
from closebook.storage.warehouse import Warehouse

SERIES_KEY = ("secid", "frequency", "intraperiod")

# Minimum deviation for each signal, so that noise in a short or flat series does not inflate z-scores.
MIN_DEVIATIONS = {"close": 0.01, "range": 0.01, "volume": 0.5}

# The absolute z-score that maps to a score of 0.5. Real markets have fat tails, so it is well above 3.
SCORE_MIDPOINT = 8.0

# Minimum score for a bar that violates a validation rule.
RULE_VIOLATION_SCORE = 0.9

_NORMAL_IQR = 1.349


def score_bars(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Fit `models/bar_profiles` and write each bar's anomaly `score`, from 0 to 1, to `models/bar_scores`.

    `close_z`, `range_z` and `volume_z` are the robust z-scores of the signals, and
    `problems` lists the validation rules the bar violates.
    """
    with staged(_compute_signals(prices)) as signals:
        stats = signals.groupBy(*SERIES_KEY).agg(
            count("*").alias("n_bars"), *map(_robust_stats, MIN_DEVIATIONS)
        )
        profiles = warehouse.table("models/bar_profiles", SERIES_KEY).replace(stats)
        z_scores = {
            f"{name}_z": (col(name) - col(f"usual_{name}.median"))
            / col(f"usual_{name}.deviation")
            for name in MIN_DEVIATIONS
        }
        odds = F.pow(greatest(*map(F.abs, z_scores), lit(0.0)) / SCORE_MIDPOINT, 2)
        score = greatest(
            odds / (1 + odds), when(size("problems") > 0, RULE_VIOLATION_SCORE)
        )
        scored = signals.join(profiles, list(SERIES_KEY)).withColumns(z_scores)
        scores = scored.select(*BAR_KEY, score.alias("score"), *z_scores, "problems")
        return warehouse.table("models/bar_scores").replace(scores)


def _compute_signals(prices: DataFrame) -> DataFrame:
    range_cols = ("open", "low", "high")
    log_bars = prices.select(
        *BAR_KEY,
        bar_rule_violations().alias("problems"),
        log("open").alias("open"),
        log("close").alias("close"),
        (log(greatest(*range_cols)) - log(least(*range_cols))).alias("range"),
        log1p("volume").alias("volume"),
    )
    neighbours = [
        lag("close").over(series_window(*SERIES_KEY)),
        col("open"),
        lead("close").over(series_window(*SERIES_KEY)),
    ]
    prev_close, open_price, next_close = (
        coalesce(price, "open", *neighbours) for price in neighbours
    )
    median = greatest(
        least(prev_close, next_close),
        least(greatest(prev_close, next_close), open_price),
    )
    return log_bars.withColumn("close", col("close") - median).drop("open")


def _robust_stats(signal: str) -> Column:
    q1, median, q3 = (
        get(percentile_approx(signal, [0.25, 0.5, 0.75], 200), i) for i in range(3)
    )
    deviation = greatest((q3 - q1) / _NORMAL_IQR, lit(MIN_DEVIATIONS[signal]))
    return struct(median.alias("median"), deviation.alias("deviation")).alias(
        f"usual_{signal}"
    )
