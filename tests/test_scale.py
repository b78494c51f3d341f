"""Physical plan checks for scalability problems that results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from closebook.analytics import quotes
from closebook.operators.joins import join_skewed
from closebook.queries.catalog import QUERIES
from tests.build import table

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Sort .*\n.*Exchange SinglePartition"


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "hash(id) AS value"
    )
    max_values_df = facts_df.groupBy("key").agg(F.max("value").alias("peak"))

    def get_join_plan(join_fn):
        return plan_of(
            join_fn(facts_df, max_values_df, ["key"])
            .groupBy("key")
            .agg(count_if(col("value") < col("peak")))
        )

    assert "skew=true" in get_join_plan(join_skewed)
    assert "skew=true" not in get_join_plan(
        lambda left, right, on: left.join(right, on)
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_symbols",
        "check_paged_requests",
        "load_latest_series",
        "lookup_prices_by_key",
        "quotes_vs_prior_close",
        "real_monthly_closes",
        "reconcile_history",
        "resolve_quote_symbols",
        "sector_daily_summary",
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(
    spark, data_dir, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        f"Broadcast|{UNSCALABLE_PLAN_PATTERN}", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("price_range", "GreaterThanOrEqual(date,2024-09-03)", "adj_close"),
        ("slice_prices", "EqualTo(secid,sec_000000)", "adj_close"),
        ("quotes_by_mode", "EqualTo(mode,d)", "server_timestamp"),
        ("approx_symbols_per_day", "IsNotNull(symbol)", "last_price"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of, name, pushed, unread
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("reconcile_history", "split(line"),
        ("quotes_vs_prior_close", "quotes.parquet"),
        ("daily_returns", "Exchange "),
        ("resample_bars", "Exchange "),
        ("latest_bars", "Exchange "),
    ],
)
def test_expensive_operation_appears_once_in_plan(
    spark, data_dir, plan_of, name, costly
):
    assert plan_of(QUERIES[name](spark, data_dir)).count(costly) == 1


@pytest.mark.parametrize("name", ["feed_usage", "check_paged_requests", "retry_queue"])
def test_response_bodies_are_parsed_once(spark, data_dir, plan_of, name):
    """Other `from_json` calls are not counted: they are in the schema mismatch fallback and only read strings."""
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(seal_\w+,ArrayType",
                plan_of(QUERIES[name](spark, data_dir)),
            )
        )
        == 1
    )


def test_lookup_semi_joins_prices_before_comparing_dates(
    spark, data_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_above_scan = plan_of(QUERIES["lookup_prices_by_key"](spark, data_dir)).split(
        "security_prices.parquet"
    )[0]
    assert re.findall(r"Left\w+", plan_above_scan)[-1] == "LeftSemi"


def test_closes_are_pruned_by_quote_dates_before_window(
    spark, data_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(QUERIES["quotes_vs_prior_close"](spark, data_dir))
    assert re.search(
        r"Window .*partial_max_by.*Inner, \(date#\d+ < _last.*security_prices",
        plan,
        re.DOTALL,
    )


def test_quotes_are_sorted_and_shuffled_by_symbol_and_date_before_bar_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(QUERIES["quote_daily_bars"](spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, date#\d+, _block#\d+L, \d+\).*\n.*Sort \[symbol",
        plan,
    )
    assert plan.count("Exchange ") == 2 and plan.count("Sort [") == 3


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_prior_close_join_shuffles_quotes_once(
    spark, data_dir, configure, plan_of, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan = plan_of(QUERIES["quotes_vs_prior_close"](spark, data_dir))
    assert len(re.findall(r"ReusedExchange \[[^]]*quote_id", plan)) == 1
    assert re.match(r".*?Join \[symbol#\d+, date#\d+, _block#", plan, re.DOTALL)
    plan_above_scan = plan.split("quotes.parquet")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("id_step", [1, 2**40])
def test_salts_only_hot_symbols_regardless_of_id_spacing(spark, id_step):
    quote_data = [
        {"quote_id": n * id_step, "symbol": "HOT" if n % 2 else f"S{n % 200}"}
        for n in range(2000)
    ]
    quote_data = table(spark, "quotes", quote_data)
    buckets = (
        quote_data.groupBy("symbol", quotes._salt_hot_symbols(quote_data))
        .count()
        .collect()
    )
    assert sum(bucket.symbol != "HOT" for bucket in buckets) == 100
    assert max(bucket["count"] for bucket in buckets) < 2000 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
