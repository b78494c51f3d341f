"""Security and exchange lookups, and symbol resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from closebook.functions.logic import any_of
from closebook.functions.text import strip
from closebook.functions.zones import UTC, local_date
from closebook.operators.components import connected_components
from closebook.operators.filters import apply_optional_filters
from closebook.operators.joins import join_skewed

# Symbol match types, highest priority first.
_MATCH_TYPES = ("ticker", "alternate", "previous")


def select_exchanges(
    exchanges: DataFrame,
    city: str | None = None,
    country: str | None = None,
    country_code: str | None = None,
) -> DataFrame:
    """Filter exchanges by location. Filters set to `None` are ignored."""
    return apply_optional_filters(
        exchanges, city=city, country=country, country_code=country_code
    )


def select_securities(
    securities: DataFrame,
    exchanges: DataFrame,
    *,
    city: str | None = None,
    country: str | None = None,
    country_code: str | None = None,
    exchange_mic: str | Sequence[str] | None = None,
    currency: str | Sequence[str] | None = "USD",
    active: bool | None = True,
    delisted: bool | None = False,
) -> DataFrame:
    """Filter securities by location, exchange, currency and status. Filters set to `None` are ignored."""
    filtered = apply_optional_filters(
        securities,
        listing_exchange_mic=exchange_mic,
        currency=currency,
        active=active,
        delisted=delisted,
    )
    if (city, country, country_code) == (None, None, None):
        return filtered
    mics = select_exchanges(exchanges, city, country, country_code).select("mic")
    return filtered.join(mics, col("listing_exchange_mic") == col("mic"), "left_semi")


def search(
    securities: DataFrame,
    exchanges: DataFrame,
    identifiers: Sequence[str] = (),
    query: str | None = None,
) -> DataFrame:
    """Find securities and exchanges that match one of `identifiers` or whose name or code contains `query`.

    Identifiers match exactly. The query is matched as a case-insensitive literal substring.
    """

    def find_matches(
        df: DataFrame, kind: str, id_col: str, code_col: str, alternate_id_col: str
    ) -> DataFrame:
        matches_identifier = any_of(
            col(name).isin(list(identifiers))
            for name in (id_col, code_col, alternate_id_col)
        )
        matches_query = any_of(
            contains(lower(name), lower(lit(query))) for name in ("name", code_col)
        )
        return df.filter(matches_identifier | matches_query).select(
            lit(kind).alias("kind"),
            col(id_col).alias("id"),
            col(code_col).alias("code"),
            "name",
            when(matches_identifier, "identifier")
            .otherwise("query")
            .alias("matched_by"),
        )

    return find_matches(securities, "security", "secid", "ticker", "figi").unionByName(
        find_matches(exchanges, "exchange", "excid", "mic", "acronym")
    )


def get_active_tickers(securities: DataFrame) -> DataFrame:
    """Map each ticker, as `symbol`, to its active security, breaking ties by lowest `secid`."""
    active = securities.filter(col("active") & isnotnull("ticker"))
    return active.groupBy(col("ticker").alias("symbol")).agg(
        F.min("secid").alias("secid")
    )


def resolve_symbols(quotes: DataFrame, securities: DataFrame) -> DataFrame:
    """Resolve quoted symbols by current, then alternate, then previous ticker, preferring active securities on ties."""
    counts = (
        quotes.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(count_distinct("quote_id").alias("n_quotes"))
    )
    priority = struct("way", ~col("active").eqNullSafe(True), "secid")
    best_matches = (
        _explode_symbols(securities).groupBy("borne").agg(F.min(priority).alias("best"))
    )
    return counts.join(
        best_matches, strip(col("symbol")) == col("borne"), "left"
    ).select(
        "symbol",
        "best.secid",
        coalesce(get(lit(list(_MATCH_TYPES)), col("best.way")), lit("none")).alias(
            "matched_by"
        ),
        "n_quotes",
    )


def group_by_shared_symbols(securities: DataFrame) -> DataFrame:
    """Group securities that ever shared a symbol, directly or transitively, under their lowest `secid`.

    Securities that share a symbol are linked to a single hub rather than pairwise, so the edge count stays linear.
    """
    symbols = _explode_symbols(securities).filter(col("borne") != "")
    hubs = symbols.groupBy("borne").agg(F.min("secid").alias("b"))
    edges = join_skewed(symbols, hubs, ["borne"]).select(col("secid").alias("a"), "b")
    members = connected_components(edges).withColumnRenamed("node", "secid")
    families = members.groupBy("component").agg(
        F.min("secid").alias("family_id"), count("*").alias("family_size")
    )
    return securities.join(
        join_skewed(members, families, ["component"]), "secid", "left"
    ).select(
        "secid",
        coalesce("family_id", "secid").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def find_listing_changes(directory: DataFrame) -> DataFrame:
    """Find symbols added, removed or renamed between each listing's first and last UTC download date.

    `directory` is scanned twice, so it should be a materialized table.
    """
    day = col("day")
    snapshots = directory.filter(isnotnull("symbol")).withColumn(
        "day", local_date(col("update_dt"), UTC)
    )
    date_ranges = snapshots.groupBy("listing").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    is_old = day == col("first_day")
    is_new = day == col("last_day")
    symbols = (
        join_skewed(snapshots, date_ranges, ["listing"])
        .filter(is_old | is_new)
        .groupBy("listing", "symbol")
        .agg(
            when(~bool_or(is_old), "added")
            .when(~bool_or(is_new), "removed")
            .alias("change"),
            F.min(when(is_old, col("name"))).alias("old_name"),
            F.min(when(is_new, col("name"))).alias("new_name"),
        )
    )
    has_changed = isnotnull("change") | ~col("old_name").eqNullSafe(col("new_name"))
    return symbols.filter(has_changed).fillna("renamed", subset="change")


def _explode_symbols(securities: DataFrame) -> DataFrame:
    """Explode each security's current, alternate and previous tickers, with `way` indexing into `_MATCH_TYPES`."""
    tickers_by_type = array(array("ticker"), "alternate_tickers", "previous_tickers")
    symbol_lists = securities.select(
        "secid", "active", posexplode(tickers_by_type).alias("way", "symbols")
    )
    return symbol_lists.select(
        "secid", "active", "way", explode("symbols").alias("borne")
    )
