"""Cluster securities into peer groups with k-means on volatility, price level and liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    stddev_samp,
    when,
)

from closebook.analytics.returns import MIN_RETURNS, compute_gross_returns
from closebook.storage.scratch import materialize
from closebook.storage.warehouse import Warehouse

FEATURES = ("volatility", "log_price", "log_volume")

# Maximum number of seeds to try. K-means restarts if a cluster is empty or the unexplained variance is too high.
_MAX_STARTS = 8
_MAX_UNEXPLAINED_VARIANCE = 0.55
_MAX_ITERATIONS = 50


def compute_security_features(
    prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute `FEATURES` for each security with at least `min_returns` returns."""
    return (
        compute_gross_returns(prices)
        .groupBy("secid")
        .agg(
            count("gross_return").alias("n_returns"),
            stddev_samp(col("gross_return") - 1).alias("volatility"),
            log(avg("price")).alias("log_price"),
            log1p(avg(greatest("volume", lit(0)))).alias("log_volume"),
        )
        .filter(col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def fit_peer_groups(
    warehouse: Warehouse, prices: DataFrame, k: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each security a `cluster` from its standardised features and write `models/peer_groups`.

    Also writes the cluster centres to `models/peer_centres`, with the means and standard deviations used for scaling.
    """
    features = materialize(compute_security_features(prices))
    stats = features.agg(
        count("*").alias("n"),
        array(*(coalesce(avg(name), lit(0.0)) for name in FEATURES)).alias("means"),
        array(
            *(
                when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0)
                for name in FEATURES
            )
        ),
    )
    n, means, stddevs = stats.first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    ]
    points = features.withColumn("point", array_to_vector(array(*scaled)))
    total_ss = n * sum(1 for stddev in stddevs if stddev)
    assigned = (
        _fit_best_kmeans(points, k, seed, total_ss).transform(points)
        if total_ss
        else points.withColumn("cluster", lit(0))
    )
    groups = warehouse.table("models/peer_groups", ["secid"]).replace(
        assigned.drop("point")
    )
    centres = groups.groupBy("cluster").agg(
        count("*").alias("n_securities"),
        lit(list(FEATURES)).alias("features"),
        array(*map(avg, scaled)).alias("centre"),
        lit(means).alias("means"),
        lit(stddevs).alias("deviations"),
    )
    warehouse.table("models/peer_centres", ["cluster"]).replace(centres)
    return groups


def _fit_best_kmeans(
    points: DataFrame, k: int, seed: int, total_ss: float
) -> KMeansModel:
    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        summary = model.summary
        return (
            k - sum(1 for size in summary.clusterSizes if size),
            summary.trainingCost / total_ss,
        )

    models = []
    for attempt in range(_MAX_STARTS):
        estimator = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=k,
            seed=seed + attempt,
            solver="row",
        )
        models.append(estimator.setMaxIter(_MAX_ITERATIONS).setTol(1e-3).fit(points))
        if evaluate_model(models[-1]) <= (0, _MAX_UNEXPLAINED_VARIANCE):
            break
    return min(models, key=evaluate_model)
