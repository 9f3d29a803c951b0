"""Test operators against brute-force results on skewed data, where one hot key holds about a third of the rows."""

import operator
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_same_rows, table
from wardline.operators.changes import (
    apply_changes,
    compute_changes,
    get_latest_per_key,
)
from wardline.operators.graph import connected_components, resolve_link_targets
from wardline.operators.intervals import (
    join_covering_intervals,
    max_over_covering_intervals,
    merge_intervals,
)
from wardline.operators.joins import salted_join
from wardline.operators.ordering import with_running_total
from wardline.operators.timeline import Measure, Span, Timeline
from wardline.session import session_settings

# Stop AQE from coalescing the small shuffle partitions, which would stay separate on real data.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

SPAN_OPERATORS = {
    Span.BEFORE: operator.lt,
    Span.UP_TO: operator.le,
    Span.AT: operator.eq,
    Span.FROM: operator.ge,
    Span.AFTER: operator.gt,
}


@pytest.fixture
def dice():
    return random.Random(11)


def random_skewed_key(dice):
    return dice.choice(["hot", "hot", "hot", "a", "b", "c", "d", "e", None])


def some_day(dice, days=60):
    return date(1969, 12, 1) + timedelta(days=dice.randrange(days))


def some_time(dice):
    return datetime(1969, 12, 27) + timedelta(
        days=dice.randrange(12), seconds=dice.choice([0, 1, 40_000, 86_399])
    )


@pytest.mark.parametrize(
    ("type_name", "draw"), [("date", some_day), ("timestamp_ntz", some_time)]
)
def test_timeline(spark, dice, type_name, draw):
    def draw_or_null():
        return draw(dice) if dice.random() > 0.05 else None

    events = [
        (random_skewed_key(dice), draw_or_null(), dice.randrange(100))
        for _ in range(150)
    ]
    probes = [
        (random_skewed_key(dice), draw_or_null(), draw_or_null()) for _ in range(150)
    ] + [("no events", draw(dice), None)]
    specs = [
        (span, agg_pair)
        for span in Span
        for agg_pair in ((F.sum, sum), (F.min, min), (F.max, max))
    ]
    measures = {
        f"m{n}": Measure(spark_agg, col("v"), span)
        for n, (span, (spark_agg, _)) in enumerate(specs)
    }

    def brute_force(key, as_of):
        for span, (_, python_agg) in specs:
            values = [
                v
                for k, t, v in events
                if None not in (key, as_of, t)
                and k == key
                and SPAN_OPERATORS[span](t, as_of)
            ]
            yield python_agg(values) if values else None

    timeline = Timeline(
        table(spark, events, f"k string, t {type_name}, v int"),
        ["k"],
        col("t"),
        measures,
    )
    probes_df = table(spark, probes, f"k string, a {type_name}, b {type_name}")
    result_df = timeline.attach(probes_df, col("a"), second=col("b"))
    assert_same_rows(
        result_df.collect(),
        [(k, a, b, *brute_force(k, a), *brute_force(k, b)) for k, a, b in probes],
    )


@pytest.fixture
def points_and_intervals(dice):
    points = [(random_skewed_key(dice), some_day(dice, 400)) for _ in range(120)] + [
        ("hot", None),
        ("hot", date.max),
    ]
    intervals = [("hot", date.min, date.max, -1), ("hot", None, date.max, 999)]
    for value in range(120):
        start = some_day(dice, 400)
        intervals.append(
            (
                random_skewed_key(dice),
                start,
                start + timedelta(days=dice.choice([-1, 0, 1, 2, 64, 129])),
                value,
            )
        )
    matches = [
        [
            v
            for k, start, end, v in intervals
            if None not in (key, day, start) and k == key and start < day <= end
        ]
        for key, day in points
    ]
    return points, intervals, matches


def make_interval_join_args(spark, points, intervals):
    points = table(spark, points, "k string, day date")
    intervals = table(spark, intervals, "k string, opens date, closes date, v int")
    return points, col("day"), intervals, col("opens"), col("closes"), ["k"]


def test_join_covering_intervals(spark, points_and_intervals):
    points, intervals, matches = points_and_intervals
    result_df = join_covering_intervals(
        *make_interval_join_args(spark, points, intervals)
    ).select("k", "day", "v")
    assert_same_rows(
        result_df.collect(),
        [(*point, v) for point, values in zip(points, matches) for v in values],
    )


def test_max_over_covering_intervals(spark, points_and_intervals):
    points, intervals, matches = points_and_intervals
    result_df = max_over_covering_intervals(
        *make_interval_join_args(spark, points, intervals), "v"
    )
    assert_same_rows(
        result_df.collect(),
        [(*point, max(values)) for point, values in zip(points, matches) if values],
    )


def test_merge_intervals(spark, dice):
    starts = [
        datetime(2017, 9, 1) + timedelta(hours=12 * dice.randrange(200))
        for _ in range(150)
    ]
    intervals = [
        (
            dice.choice("aab"),
            t,
            t + timedelta(hours=dice.choice([0, 0, 11, 12, 100])),
            1,
        )
        for t in starts
    ]
    expected = []
    for key, start, stop, _ in sorted(intervals):
        if (
            expected
            and expected[-1][0] == key
            and start <= expected[-1][2] + timedelta(days=1)
        ):
            expected[-1] = (
                key,
                expected[-1][1],
                max(stop, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, stop, 1))
    intervals_df = table(
        spark, intervals, "k string, start timestamp_ntz, stop timestamp_ntz, n int"
    )
    assert_same_rows(
        merge_intervals(
            intervals_df, ["k"], "start", "stop", 1, {"n": F.sum}
        ).collect(),
        expected,
    )


def test_running_total_across_range_partitions(spark, dice):
    rows = [
        (random_skewed_key(dice) or "z", position, dice.randrange(-5, 9))
        for position in range(400)
    ]
    expected = [
        (*row, sum(v for k, p, v in rows if k == row[0] and p <= row[1]))
        for row in rows
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = with_running_total(
            table(spark, rows, "k string, p int, v int"),
            ["k"],
            ["p"],
            col("v"),
            "total",
        )
        assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, dice, how):
    fact_df = table(
        spark,
        [(random_skewed_key(dice), dice.randrange(20)) for _ in range(300)],
        "k string, v int",
    )
    lookup_df = table(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "k string, w int",
    )
    assert_same_rows(
        salted_join(fact_df, lookup_df, ["k"], how).collect(),
        fact_df.join(lookup_df, "k", how).collect(),
    )


@pytest.mark.parametrize("hot_rows_are_copies", [False, True])
@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_spreads_hot_key_across_partitions(spark, hot_rows_are_copies):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    fact_df = spark.range(40_000, numPartitions=64).select(
        key.alias("k"), key if hot_rows_are_copies else "id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = salted_join(
            fact_df.toDF("k", "v"), spark.range(40_000).toDF("k"), ["k"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_resolve_link_targets(spark):
    chain = [(node, node + 1) for node in range(70)]
    side_branch = [(100, 101), (101, 35)]
    result_df = resolve_link_targets(
        table(spark, chain + side_branch, "node int, target int")
    )
    assert_same_rows(
        result_df.collect(),
        [*((node, 70, 70 - node) for node in range(70)), (100, 70, 37), (101, 70, 36)],
    )


def test_connected_components(spark, dice):
    path = dice.sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 140)]
    edges = [*zip(path, path[1:]), *star, (300, 300), (400, 401), (401, 400)]
    components = connected_components(
        table(spark, edges, "node int, other int")
    ).collect()
    assert Counter(root for _, root in components) == {0: 59, 100: 40, 400: 1}
    assert all(root == node // 100 * 100 for node, root in components)


def test_apply_changes_replaces_all_rows_per_key_including_null_keys(spark):
    target_df = table(
        spark,
        [("a", 1), ("a", 2), (None, 3), ("b", 4), ("c", 5), ("c", 6)],
        "k string, v int",
    )
    changes = [
        ("a", 7, 2, False),
        ("a", 8, 1, True),
        (None, None, 3, False),
        ("b", 0, 4, True),
        ("new", 0, 5, True),
    ]
    changes = table(spark, changes, "k string, v int, version int, is_deleted boolean")
    result_df = apply_changes(
        target_df, get_latest_per_key(changes, ["k"], "version"), ["k"]
    )
    assert_same_rows(result_df.collect(), [("a", 7), (None, None), ("c", 5), ("c", 6)])


def test_compute_changes(spark):
    old_df = table(
        spark, [("same", None), ("changed", 1), ("gone", None)], "k string, v int"
    )
    new_df = table(
        spark, [("same", None), ("changed", None), ("added", None)], "k string, v int"
    )
    expected = [("changed", None, False), ("gone", None, True), ("added", None, False)]
    assert_same_rows(compute_changes(old_df, new_df, ["k"]).collect(), expected)
