"""Test reports on edge-case rows, and validate estimates and models against exact or held-out results."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from closebook.analytics import inflation, quality, quotes, summaries
from closebook.analytics.peers import FEATURES, fit_peer_groups
from closebook.analytics.returns import fit_betas
from closebook.analytics.suspects import score_bars
from closebook.queries.markets import approx_symbols_per_day, approx_volume_quantiles
from closebook.sources.tables import read_table
from tests.build import RUN_AT, make_bar, day, with_sequential_ids, table
from tests.compare import assert_same_rows, collect_records, rows, run_sql

WEEKDAYS = [timestamp.date() for timestamp in pd.bdate_range("2023-01-02", periods=250)]


def make_quote(symbol, day_and_time, price=1.0, **overrides):
    return {
        "symbol": symbol,
        "trade_timestamp": f"2024-11-{day_and_time}:00-05:00",
        "last_price": price,
        **overrides,
    }


def test_daily_bars_group_by_eastern_date_and_break_ties_by_id(spark):
    records = [
        make_quote("A", "04T23:30", 4.0),
        make_quote("A", "04T09:30", 2.0, volume=9),
        make_quote("A", "04T09:30", 1.0, volume=3),
    ]
    records += [
        make_quote("A", "04T23:45", math.inf),
        make_quote("A", "04T08:00", math.nan),
        make_quote(None, "04T10:00"),
    ]
    bars = quotes.aggregate_daily_bars(
        table(spark, "quotes", with_sequential_ids("quote_id", records) * 2)
    )
    assert rows(bars) == [("A", day("2024-11-04"), 2.0, 1.0, 4.0, 4.0, 9, 3)]


def test_daily_bars_drop_only_exact_duplicates_and_keep_edge_case_ids(spark):
    records = [
        make_quote("A", "04T10:00", 2.0, quote_id=quote_id)
        for quote_id in (None, -(2**63), 1, 2**63 - 1)
    ]
    records += [
        make_quote("A", "04T09:00", 3.0, quote_id=2**40),
        make_quote("A", "04T11:00", 1.0, quote_id=1, volume=5),
    ]
    records += [make_quote("", "04T10:00", zero, quote_id=2) for zero in (-0.0, 0.0)]
    records += [
        make_quote("A", "05T10:00", None, quote_id=3),
        make_quote("A", "31T10:00", quote_id=4),
    ]
    bars = rows(
        quotes.aggregate_daily_bars(table(spark, "quotes", records * 2).repartition(5))
    )
    monday = day("2024-11-04")
    assert bars == [
        ("", monday, 0.0, 0.0, 0.0, 0.0, None, 1),
        ("A", monday, 3.0, 1.0, 3.0, 1.0, 5, 6),
    ]
    assert str(bars[0][2:6]) == "(0.0, 0.0, 0.0, 0.0)"
    assert rows(quotes.aggregate_daily_bars(table(spark, "quotes", []))) == []


def test_prior_close_is_positive_and_from_earlier_date(spark):
    securities = table(
        spark,
        "securities",
        [{"secid": secid, "ticker": "A", "active": True} for secid in "ab"],
    )
    closes = {"2024-11-01": 2, "2024-11-03": 0, "2024-11-04": 8}
    prices = table(
        spark,
        "security_prices",
        [make_bar("a", bar_date, close=close) for bar_date, close in closes.items()],
    )
    raw_quotes = [
        make_quote("A", "01T10:00"),
        make_quote("A", "04T10:00", 3.0),
        make_quote("A", "05T10:00", math.inf),
    ]
    raw_quotes = table(
        spark,
        "quotes",
        with_sequential_ids("quote_id", [*raw_quotes, make_quote("a", "05T10:00")]),
    )
    assert rows(quotes.join_prior_close(raw_quotes, securities, prices)) == [
        (1, "a", None, None, None),
        (2, "a", day("2024-11-01"), 2, 1.5),
        (3, "a", day("2024-11-04"), 8, None),
    ]


def test_prior_close_join_drops_only_exact_duplicates_and_keeps_edge_case_ids(spark):
    tickers = {"a": "A", "b": "", "c": None, None: "N"}
    security_records = [
        {"secid": secid, "ticker": ticker, "active": True}
        for secid, ticker in tickers.items()
    ]
    securities = table(spark, "securities", security_records)
    prices = table(
        spark,
        "security_prices",
        [make_bar(secid, "2024-11-01", close=2) for secid in tickers],
    )
    raw_quotes = [
        make_quote("A", "04T10:00", quote_id=None),
        make_quote("A", "04T10:00", None, quote_id=2**63 - 1),
    ]
    raw_quotes += [
        make_quote("A", day_and_time, price, quote_id=1)
        for day_and_time, price in (("04T10:00", 4.0), ("04T11:00", 4.0))
    ]
    raw_quotes += [
        make_quote("A", "04T10:00", 6.0, quote_id=1),
        make_quote("A", "01T10:00", quote_id=1),
    ]
    raw_quotes += [
        make_quote("", "04T10:00", quote_id=2),
        make_quote("N", "04T10:00", quote_id=3),
    ]
    raw_quotes += [
        make_quote(None, "04T10:00", quote_id=4),
        make_quote("A", "31T10:00", quote_id=5),
    ]
    friday = day("2024-11-01")
    assert rows(
        quotes.join_prior_close(
            table(spark, "quotes", raw_quotes * 2).repartition(5), securities, prices
        )
    ) == [
        (None, "a", friday, 2, 0.5),
        (1, "a", None, None, None),
        (1, "a", friday, 2, 2.0),
        (1, "a", friday, 2, 3.0),
        (2, "b", friday, 2, 0.5),
        (3, None, None, None, None),
        (2**63 - 1, "a", friday, 2, None),
    ]
    assert (
        rows(quotes.join_prior_close(table(spark, "quotes", []), securities, prices))
        == []
    )


def test_inflation_adjusted_closes_forward_fill_cpi(spark):
    levels = [
        ("M02", "90"),
        ("M02", "100"),
        ("M02", "-"),
        ("M03", "0"),
        ("M05", "200"),
        ("M13", "999"),
    ]
    points = [
        {"series_id": "S", "year": "2024", "period": period, "value": value}
        for period, value in levels
    ]
    prices = table(
        spark,
        "security_prices",
        [make_bar("a", f"2024-0{month}-15", adj_close=10) for month in (1, 2, 4, 5, 7)],
    )
    adjusted = inflation.get_inflation_adjusted_closes(
        prices, table(spark, "cpi_points", with_sequential_ids("point_id", points)), "S"
    )
    february = day("2024-02-01")
    may = day("2024-05-01")
    assert rows(adjusted, "cpi_month", "real_close") == [
        (None, None),
        *[(february, 20.0)] * 2,
        *[(may, 10.0)] * 2,
    ]


def test_gaps_and_staleness_count_weekdays_only(spark):
    dates = ["2024-10-17", "2024-10-19", "2024-10-22", "2024-10-23", "2024-10-26"]
    prices = table(
        spark, "security_prices", [make_bar("a", bar_date) for bar_date in dates]
    )
    securities = table(
        spark,
        "securities",
        [{"secid": secid, "active": secid != "c"} for secid in "abc"],
    )
    assert rows(quality.find_price_gaps(prices)) == [
        ("a", day("2024-10-18"), day("2024-10-21"), 2)
    ]
    assert rows(
        quality.find_stale_securities(securities, prices, RUN_AT),
        "secid",
        "weekdays_behind",
    ) == [("a", 5), ("b", None)]


def test_bar_validation_skips_only_comparisons_involving_nulls(spark):
    prices = table(
        spark,
        "security_prices",
        [
            make_bar("a", "2024-10-19", open=3, high=2),
            make_bar("b", "2024-10-18", close=1),
        ],
    )
    assert rows(quality.find_invalid_bars(prices), "secid", "problems") == [
        ("a", ["weekend", "no_close", "outside_range"])
    ]


def test_approx_symbol_counts_are_within_tolerance_for_small_and_large_groups(
    spark, data_dir
):
    sql = """SELECT exchange, try_strptime(trade_timestamp[:19], '%Y-%m-%dT%H:%M:%S')::DATE AS date,
        count(*), count(DISTINCT symbol) FROM quotes WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
    synthetic_quotes = table(
        spark,
        "quotes",
        [
            make_quote("", "04T10:00"),
            *(make_quote(f"S{n}", "05T10:00") for n in range(60_000)),
        ],
    )
    estimated = rows(approx_symbols_per_day(spark, data_dir)) + rows(
        quotes.count_symbols_per_day(synthetic_quotes)
    )
    exact = rows(run_sql(data_dir, sql))
    exact += [
        (None, day("2024-11-04"), 1, 1),
        (None, day("2024-11-05"), 60_000, 60_000),
    ]
    for (*group, estimate), (*expected_group, count) in zip(
        estimated, exact, strict=True
    ):
        assert (
            group == expected_group
            and estimate >= 1
            and abs(estimate - count) <= max(2, 0.05 * count)
        )


def test_approx_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT listing_exchange_mic AS mic, list(volume ORDER BY volume)
        FROM security_prices JOIN securities USING (secid)
        WHERE frequency = 'daily' AND NOT intraperiod AND volume IS NOT NULL AND mic IS NOT NULL GROUP BY mic"""
    rng = random.Random(6)
    synthetic_volumes = {
        "huge": [-1, 0, 2**62 + 1, 2**62 + 3],
        "many": sorted(rng.randrange(10**9) for _ in range(120_000)),
    }
    bars = [
        make_bar(secid, day("1700-01-01") + timedelta(days=n), volume=volume)
        for secid, volumes in synthetic_volumes.items()
        for n, volume in enumerate([None, *volumes])
    ]
    securities = table(
        spark,
        "securities",
        [
            {"secid": secid, "listing_exchange_mic": secid}
            for secid in synthetic_volumes
        ],
    )
    estimated = rows(approx_volume_quantiles(spark, data_dir))
    estimated += rows(
        summaries.estimate_volume_quantiles(
            table(spark, "security_prices", bars), securities
        )
    )
    exact = [*rows(run_sql(data_dir, sql)), *synthetic_volumes.items()]
    for (mic, n, *estimates), (expected_mic, volumes) in zip(
        estimated, exact, strict=True
    ):
        assert (mic, n) == (expected_mic, len(volumes)) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(volumes, estimate) + 1, bisect_right(volumes, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)


def test_betas_recover_known_sensitivities(spark, warehouse):
    market_returns = np.random.default_rng(0).normal(0, 0.01, 30)
    price_paths = {
        secid: 100 * np.cumprod(1 + beta * market_returns)
        for secid, beta in {"calm": 0.5, "wild": 1.5}.items()
    }
    bars = [
        make_bar(secid, WEEKDAYS[n], adj_close=price)
        for secid, path in price_paths.items()
        for n, price in enumerate(path)
    ]
    betas = fit_betas(warehouse, table(spark, "security_prices", bars))
    assert_same_rows(rows(betas), [("calm", 29, 0.5, 0.0), ("wild", 29, 1.5, 0.0)])
    constant_prices = table(
        spark,
        "security_prices",
        [make_bar("flat", bar_date, adj_close=1) for bar_date in WEEKDAYS],
    )
    assert rows(fit_betas(warehouse, constant_prices)) == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_peer_groups_have_expected_features_and_cluster_quality(
    spark, warehouse, data_root, size
):
    sql = """SELECT secid, stddev_samp(change), ln(avg(price)), ln(1 + avg(greatest(volume, 0))) FROM (
        SELECT *, adj_close::DOUBLE AS price, price / lag(price) OVER (PARTITION BY secid ORDER BY date) - 1 AS change
        FROM security_prices WHERE frequency = 'daily' AND NOT intraperiod AND adj_close > 0
    ) GROUP BY secid HAVING count(change) >= 20"""
    groups = fit_peer_groups(
        warehouse, read_table(spark, f"{data_root}/{size}", "security_prices")
    )
    assert_same_rows(
        rows(groups.drop("cluster")), rows(run_sql(f"{data_root}/{size}", sql))
    )
    values = np.array(rows(groups, *FEATURES, "cluster"))
    features = values[:, :-1]
    clusters = values[:, -1].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((scaled_features - centroids[clusters]) ** 2).sum() <= 0.6 * (
        scaled_features**2
    ).sum()
    saved_centroids = rows(warehouse.read("models/peer_centres"), "cluster", "centre")
    assert np.allclose([centroid for _, centroid in saved_centroids], centroids)


@pytest.mark.parametrize(
    ("levels", "n_used"), [([1, 1, 1], 1), ([1, 2], 2), ([1] * 20 + [2, 3, 50], 4)]
)
def test_peer_groups_use_as_many_clusters_as_possible(spark, warehouse, levels, n_used):
    bars = [
        make_bar(f"s{n}", bar_date, adj_close=level)
        for n, level in enumerate(levels)
        for bar_date in WEEKDAYS[:21]
    ]
    assert (
        len(
            set(
                rows(
                    fit_peer_groups(warehouse, table(spark, "security_prices", bars)),
                    "cluster",
                )
            )
        )
        == n_used
    )


def test_injected_anomalies_score_higher_than_valid_bars_and_splits(spark, warehouse):
    rng = random.Random(5)
    anomaly_factors = [
        {"open": 10, "low": 10, "high": 10, "close": 10},
        {"high": 2, "close": 2},
        {"low": 0.1},
        {"volume": 1000},
        {"close": 0},
    ]
    bars, injected = [], set()
    for secid, volatility in ((f"s{n}", rng.uniform(0.005, 0.03)) for n in range(20)):
        price = rng.uniform(5, 500)
        mean_log_volume = rng.uniform(8, 15)
        for n, bar_date in enumerate(WEEKDAYS):
            open_price = (
                price / (4 if n == 100 else 1) * rng.lognormvariate(0, volatility / 3)
            )
            price = open_price * rng.lognormvariate(0, volatility)
            values = {
                "open": open_price,
                "close": price,
                "low": min(open_price, price),
                "high": max(open_price, price),
            }
            values["volume"] = rng.lognormvariate(mean_log_volume, 0.4)
            factors = rng.choice(anomaly_factors) if n % 40 == 7 else {}
            injected |= {(secid, bar_date)} if factors else set()
            rounded = {
                k: round(v * factors.get(k, 1), None if k == "volume" else 6)
                for k, v in values.items()
            }
            bars.append(make_bar(secid, bar_date, **rounded))
    bars.append(make_bar("lonely", WEEKDAYS[0] - timedelta(days=7), close=1))
    bars.append(make_bar("blank", WEEKDAYS[0], volume=-1))
    injected.add(("blank", WEEKDAYS[0]))
    scores = collect_records(
        score_bars(warehouse, table(spark, "security_prices", bars))
    )
    flagged = {(row["secid"], row["date"]) for row in scores if row["score"] > 0.5}
    assert len(scores) == len(bars) and all(0 <= row["score"] <= 1 for row in scores)
    assert len(flagged & injected) >= 0.98 * len(injected) and len(
        flagged - injected
    ) <= 0.02 * len(injected)
