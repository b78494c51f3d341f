"""Tests for operators on small edge cases, and against brute-force implementations on random inputs."""

import random
from datetime import timedelta

import pytest

from closebook.operators import keys, series, spans
from closebook.operators.chains import traverse_chains
from closebook.operators.components import connected_components
from closebook.operators.filters import lookup_by_key, lookup_by_keys, slice_rows
from closebook.operators.joins import join_latest_before, join_skewed
from closebook.schemas import BAR_KEY
from closebook.sources.tables import slice_table
from closebook.storage.scratch import materialize
from tests.build import make_bar, day, table
from tests.compare import rows

MONDAY = day("2024-01-29")
TUESDAY = day("2024-01-30")


@pytest.fixture
def frame(spark):
    return lambda values, schema: materialize(spark.createDataFrame(values, schema))


@pytest.fixture
def prices(spark):
    bars = [
        make_bar("a", MONDAY, volume=1, close=5),
        make_bar("a", TUESDAY, volume=2),
        make_bar("b", MONDAY, volume=3, close=5),
    ]
    return table(spark, "security_prices", bars)


@pytest.mark.parametrize(
    ("filters", "volumes"),
    [
        *((empty_filter, [1, 2, 3]) for empty_filter in (None, {}, [], [{}])),
        ({"close": None}, [2]),
        ({"close": []}, []),
        ({"secid": "a", "date": {MONDAY}}, [1]),
        ([{"secid": "b"}, {}, {"close": 5}], [1, 3]),
        ([{"volume": n} for n in range(3, 1200)], [3]),
    ],
)
def test_slice_rows_applies_declarative_filters(prices, filters, volumes):
    assert rows(slice_rows(prices, "volume", filters)) == [
        (volume,) for volume in volumes
    ]


def test_slice_table_puts_keys_first_and_preserves_schema_when_empty(spark, data_dir):
    sliced_df = slice_table(
        spark, data_dir, "security_prices", ["close", "date", "secid"], {"secid": []}
    )
    assert sliced_df.dtypes == [
        ("secid", "string"),
        ("date", "date"),
        ("close", "decimal(20,6)"),
    ]


@pytest.mark.parametrize(
    "arguments",
    [("nothing",), ("securities", "nothing"), ("securities", None, {"nothing": 1})],
)
def test_slice_table_rejects_unknown_tables_and_columns(spark, data_dir, arguments):
    with pytest.raises(ValueError, match="nothing"):
        slice_table(spark, data_dir, *arguments)


def test_lookup_requires_key_column(prices):
    assert rows(lookup_by_key(prices, BAR_KEY, {"secid": "a"}), "volume") == [
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError, match="key columns"):
        lookup_by_key(prices, BAR_KEY, {"close": 5})


def test_lookup_by_partial_keys_returns_each_row_once(prices, frame):
    lookup_keys = [
        ("a", None),
        ("a", MONDAY),
        ("a", MONDAY),
        (None, MONDAY),
        ("b", TUESDAY),
    ]
    assert rows(
        lookup_by_keys(prices, frame(lookup_keys, "secid string, date date")), "volume"
    ) == [(1,), (2,)]


def test_flag_existing_keys_requires_full_key(prices):
    with pytest.raises(ValueError, match="frequency"):
        keys.flag_existing_keys(prices.drop("frequency"), prices, BAR_KEY)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_matches_regular_join(frame, how):
    facts_df = frame(
        [(1, 1, "x"), (1, 1, "y"), (1, None, "x"), (2, 2, "x")],
        "a int, b int, fact string",
    )
    lookup_df = frame(
        [(1, 1, "p"), (1, 1, "q"), (1, None, "p"), (3, 3, "p")],
        "a int, b int, detail string",
    )
    assert rows(join_skewed(facts_df, lookup_df, ["a", "b"], how)) == rows(
        facts_df.join(lookup_df, ["a", "b"], how)
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_pruning_keeps_all_potential_key_conflicts_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(spans, "MAX_BROADCAST_SPANS", limit)
    bars = [
        make_bar(secid, f"{year}-01-01")
        for secid in "abc"
        for year in (2000, 2010, 2020)
    ]
    existing_df = table(spark, "security_prices", bars)
    incoming_df = table(
        spark,
        "security_prices",
        [
            make_bar("a", "2000-01-01"),
            *(make_bar(secid, "2020-01-01") for secid in "ac"),
        ],
    )
    candidates = rows(
        spans.filter_overlapping(existing_df, incoming_df, "secid", "date"),
        "secid",
        "date",
    )
    assert set(rows(incoming_df, "secid", "date")) <= set(candidates) and len(
        candidates
    ) == (3 if limit else 4)
    assert (
        rows(
            spans.filter_overlapping(existing_df, incoming_df.limit(0), "secid", "date")
        )
        == []
    )


def test_join_latest_before_matches_brute_force(frame):
    rng = random.Random(1)
    history = {(rng.choice("ab"), rng.randrange(60)) for _ in range(25)}
    events = [(n, rng.choice("abc"), rng.randrange(70)) for n in range(300)]
    history_df = frame(list(history), "s string, d int")
    joined_df = join_latest_before(
        frame(events, "n int, s string, d int"), history_df, "s", "d"
    )
    expected = [
        (n, max((d for s, d in history if s == key and d < ts), default=None))
        for n, key, ts in events
    ]
    assert rows(joined_df, "n", "prior.d") == expected


def test_deduplicate_rows_matches_distinct(frame):
    rng = random.Random(4)
    choices = ([None, "", "a"], [None, 1, 2], [None, 0.0, 1.5, float("inf")])
    df = frame(
        [tuple(map(rng.choice, choices)) for _ in range(80)],
        "s string, g int, x double",
    )
    assert rows(keys.deduplicate_rows(df, ["g"])) == rows(df.distinct())


def test_running_offsets_accumulate_across_blocks(frame):
    sizes = [random.Random(n).randrange(5) for n in range(50)]
    pages_df = frame(
        [(group, n, size) for group in "ab" for n, size in enumerate(sizes)],
        "g string, n int, size int",
    )
    offsets_df = keys.with_running_offset(pages_df, ["g"], "n", "size", block_size=7)
    assert rows(offsets_df, "g", "n", "offset") == [
        (group, n, sum(sizes[:n])) for group in "ab" for n in range(50)
    ]


def test_connected_components_matches_brute_force(frame):
    rng = random.Random(2)
    chain = [(n, n + 1) for n in range(400)]
    star = [(500, n) for n in range(501, 700)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)),
    ]
    expected = []
    for edge in (set(edge) for edge in edges if len(set(edge)) == 2):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(frame([*edges, (9, 9), (9, None)], "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


@pytest.mark.parametrize("in_row_limit", [0, 20, 1000])
def test_traverse_chains_matches_sequential_traversal(frame, in_row_limit):
    rng = random.Random(3)
    links, expected = [], []
    for group, size in enumerate(
        [1, 2, 64, 65, *(rng.randint(1, 40) for _ in range(30))]
    ):
        nodes = rng.sample(range(group * 100, group * 100 + 100), size)
        successors = dict(zip(nodes, [*nodes[1:], None], strict=True))
        if group > 3:
            successors[rng.choice(nodes)] = rng.choice([None, rng.choice(nodes)])
        path, current = [], nodes[0] if group != 9 else None
        links += [
            (group, node, successor, node == current)
            for node, successor in successors.items()
        ]
        while current is not None and current not in path:
            path.append(current)
            current = successors[current]
        expected += [(node, step) for step, node in enumerate(path)]
    traversed_df = traverse_chains(
        frame(links, "g int, node long, successor long, is_head boolean"),
        ["g"],
        in_row_limit,
    )
    assert rows(traversed_df, "node", "step") == sorted(expected)


def test_series_range_supports_open_bounds_and_secid_filter(prices):
    assert rows(series.get_series_in_range(prices, ["a"], start=TUESDAY), "volume") == [
        (2,)
    ]
    assert rows(series.get_series_in_range(prices, end=MONDAY), "volume") == [
        (1,),
        (3,),
    ]
    assert rows(series.get_series_in_range(prices, frequency="weekly")) == []


def test_sort_series_ascending_and_descending(prices):
    assert [row.volume for row in series.sort_series(prices, ["secid"]).collect()] == [
        1,
        2,
        3,
    ]
    assert [
        row.volume
        for row in series.sort_series(prices, ["secid"], newest_first=True).collect()
    ] == [2, 1, 3]


def test_resample_skips_nulls_and_ends_weeks_on_sunday(spark):
    fields_by_offset = {
        0: {},
        1: {"open": 1, "close": 2, "volume": 5},
        4: {"open": 3, "close": 4, "volume": 6},
        6: {},
        7: {},
    }
    daily_df = table(
        spark,
        "security_prices",
        [
            make_bar("a", MONDAY + timedelta(days=n), **fields)
            for n, fields in fields_by_offset.items()
        ],
    )
    assert rows(
        series.resample(daily_df),
        "frequency",
        "date",
        "open",
        "close",
        "volume",
        "n_days",
    ) == [
        ("monthly", TUESDAY, 1, 2, 5, 2),
        ("monthly", day("2024-02-05"), 3, 4, 6, 3),
        ("weekly", day("2024-02-04"), 1, 4, 11, 4),
        ("weekly", day("2024-02-05"), None, None, None, 1),
    ]
    with pytest.raises(ValueError, match="hourly"):
        series.resample(daily_df, ["hourly"])
