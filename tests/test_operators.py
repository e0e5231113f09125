"""Tests that compare the shared operators with brute-force reference implementations."""

from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from monthlake import session
from monthlake.functions.dates import utc_date, utc_week
from monthlake.functions.statements import normalize_statement
from monthlake.operators import ordered
from monthlake.operators.graphs import connected_components, find_forest_roots
from monthlake.operators.percentiles import banded_percentiles, exact_percentiles
from monthlake.operators.pricing import with_prices
from monthlake.schemas import TIMESTAMP, INT, STRING, struct
from monthlake.session import create_small_dataframe
from tests.rows import (
    NO_COALESCE_CONF,
    parse_utc,
    create_system_table_df,
    make_price_row,
    create_usage_df,
    make_usage_row,
    values,
)

few_examples = settings(max_examples=12, deadline=None, database=None)
KEYS = st.integers(0, 1)
TIMES = st.integers(-20, 20)


def instant(step):
    return parse_utc("1970-01-01") + timedelta(hours=6 * step)


@few_examples
@given(st.dictionaries(st.tuples(KEYS, TIMES), TIMES, min_size=10), st.integers(1, 15))
def test_window_measures_are_independent_of_partition_count(
    spark, amounts, num_partitions
):
    rows = [(key, time, amount) for (key, time), amount in sorted(amounts.items())]
    expected = []
    for key, time, amount in rows:
        frame_amounts = [a for k, t, a in rows if k == key and t <= time]
        following_times = [t for k, t, _ in rows if k == key and t > time]
        total = sum(a for k, _, a in rows if k == key)
        measures = (
            len(frame_amounts),
            sum(frame_amounts),
            max(frame_amounts),
            min(following_times, default=None),
            total,
        )
        expected.append((key, time, amount, *measures))

    with session.settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        result_df = ordered.with_window_measures(
            create_small_dataframe(spark, rows, struct(key=INT, time=INT, amount=INT)),
            ["key"],
            ["time"],
            number=ordered.position(),
            balance=ordered.running_total("amount"),
            record=ordered.running_max("amount"),
            until=ordered.next_value("time"),
            total=ordered.partition_aggregate(F.sum, "amount"),
        )

    assert sorted(result_df.collect()) == expected


def test_skewed_key_is_split_into_balanced_blocks(spark, many_tasks):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000).select(key, "id")

    numbered_df = ordered.with_window_measures(
        skewed_df, ["key"], ["id"], number=ordered.position()
    )

    block_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("_block").count()
    )
    assert max(values(block_counts_df, "count")) < 6_000
    assert values(numbered_df.filter("key = 0"), "number") == list(range(1, 10_001))


@few_examples
@given(
    st.lists(st.tuples(st.none() | KEYS, TIMES), min_size=8),
    st.lists(st.tuples(st.none() | KEYS, TIMES, st.integers(0, 3)), min_size=4),
)
def test_as_of_join_matches_latest_prior_version(spark, facts, versions):
    def get_latest_value(key, time):
        prior_versions = [
            (t, value) for k, t, value in versions if k == key is not None and t < time
        ]
        return max(prior_versions, default=(None, None))[1]

    fact_rows = [(index, key, instant(time)) for index, (key, time) in enumerate(facts)]
    version_rows = [(key, instant(time), value) for key, time, value in versions]

    with session.settings(spark, NO_COALESCE_CONF):
        joined_df = ordered.as_of_join(
            create_small_dataframe(
                spark, fact_rows, struct(number=INT, key=INT, time=TIMESTAMP)
            ),
            create_small_dataframe(
                spark, version_rows, struct(key=INT, since=TIMESTAMP, value=INT)
            ),
            ["key"],
            "time",
            "since",
        )

    assert [row.value for row in sorted(joined_df.collect())] == [
        get_latest_value(*fact) for fact in facts
    ]


@pytest.mark.parametrize("band_width", [None, 7, 1000])
def test_percentiles_use_nearest_rank(spark, many_tasks, band_width):
    rng = Random(0)
    groups = {
        size: sorted(rng.choices(range(-50, 50), k=size))
        for size in (1, 2, 20, 21, 300)
    }
    rows = [
        (size, value) for size, group_values in groups.items() for value in group_values
    ]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    args = (
        create_small_dataframe(spark, rows, struct(size=INT, value=INT)),
        ["size"],
        "value",
        percentiles,
    )

    if band_width:
        result_df = banded_percentiles(*args, floor(col("value") / band_width))
    else:
        result_df = exact_percentiles(*args)

    assert sorted(result_df.collect()) == [
        (
            size,
            size,
            *[
                group_values[ceil(size * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for size, group_values in groups.items()
    ]


@few_examples
@given(
    st.dictionaries(st.integers(10, 20), st.none() | st.integers(10, 20), min_size=2)
)
def test_pricing_uses_latest_effective_price(spark, periods):
    price_rows = [
        make_price_row(
            "COMPUTE",
            str(start),
            f"2025-01-{start} 12:00",
            end and f"2025-01-{end} 12:00",
        )
        for start, end in periods.items()
    ]
    days = range(10, 22)
    usage_df = create_usage_df(
        spark, *[make_usage_row(str(day), f"2025-01-{day}") for day in days]
    )

    def get_expected_price(day):
        active_period_starts = [
            start for start, end in periods.items() if start <= day < (end or 99)
        ]
        return Decimal(max(active_period_starts)) if active_period_starts else None

    priced_df = with_prices(
        usage_df, create_system_table_df(spark, "list_prices", price_rows)
    ).orderBy("record_id")
    assert [row.cost for row in priced_df.collect()] == [
        get_expected_price(day) for day in days
    ]


def test_forest_roots_resolve_at_any_depth_and_are_null_for_cycles(spark):
    chain = [(0, node, node - 1) for node in range(1, 200)]
    cycles = [(1, 1, 1), (1, 2, 3), (1, 3, 4), (1, 4, 2), (1, 5, 4)]
    edges_df = create_small_dataframe(
        spark, chain + cycles, struct(scope=INT, node=INT, parent=INT)
    )

    result_rows = sorted(find_forest_roots(edges_df, ["scope"]).collect())

    assert result_rows[: len(chain)] == [(0, node, 0, node) for node in range(1, 200)]
    assert [row.root for row in result_rows[len(chain) :]] == [None] * len(cycles)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    graphs = [
        list(pairwise(rng.sample(range(150), 150))),
        [(99, node) for node in range(100)],
        [(rng.randrange(200), rng.randrange(200)) for _ in range(120)],
    ]
    expected = set()
    for scope, edges in enumerate(graphs):
        components = {}
        for a, b in edges:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
        expected |= {
            (scope, n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
        }
    rows = [(scope, a, b) for scope, edges in enumerate(graphs) for a, b in edges]
    edges_df = create_small_dataframe(spark, rows, struct(scope=INT, a=INT, b=INT))

    result_df = connected_components(edges_df, ["scope"])

    assert sorted(result_df.collect()) == sorted(expected)


def test_utc_date_and_week_handle_pre_epoch_timestamps(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2025-06-15 23:59:59"),
        parse_utc("2025-06-16"),
    ]
    df = create_small_dataframe(
        spark, [(time,) for time in timestamps], struct(time=TIMESTAMP)
    )
    expected = [
        (time.date(), time.date() - timedelta(time.weekday())) for time in timestamps
    ]
    assert df.select(utc_date("time"), utc_week("time")).collect() == expected


def test_normalizes_sql_statements(spark):
    expected = {
        " SELECT\r\n\tÄ1 FROM t WHERE a = 'x\n9' ": "select ä? from t where a = ?",
        "IN (1 ,\n2,'3', ?) OR 1,,2": "in (?) or ?,,?",
        "'it''s' -- isn't 1.5": "?? -- isn't ?.?",
        "IN (" + "1, " * 50_000 + "1)": "in (?)",
    }
    df = create_small_dataframe(
        spark, [(text,) for text in expected], struct(text=STRING)
    )
    assert dict(df.select("text", normalize_statement("text")).collect()) == expected
