"""Queries that fit models to the stored prices."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.peers import fit_peer_groups
from closebook.analytics.returns import fit_betas
from closebook.analytics.suspects import score_bars
from closebook.sources.tables import read_table
from closebook.storage.warehouse import Warehouse


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each security's beta relative to the overall market."""
    return fit_betas(
        Warehouse.scratch(spark), read_table(spark, data_dir, "security_prices")
    )


def cluster_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into four peer groups by volatility, price level and liquidity."""
    return fit_peer_groups(
        Warehouse.scratch(spark), read_table(spark, data_dir, "security_prices")
    )


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each stored bar is to be a vendor error, given its security's typical behavior."""
    return score_bars(
        Warehouse.scratch(spark), read_table(spark, data_dir, "security_prices")
    )
