"""Test range-sliced window aggregates, exact ranks and the interval join against plain Python references."""

import random

import pytest

from airledger.operators.ordered import (
    has_skewed_group,
    add_row_numbers,
    add_range_slices,
    add_window_aggregates,
    get_values_at_ranks,
)
from airledger.operators.spans import HIGHEST, LOWEST, IntervalLookup
from tests.builders import make_df, sort_tuples, collect_tuples

SCHEMA = "key int, place int, value bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows, most of which have key 1."""
    rng = random.Random(1)
    return [
        (rng.choice([0, 1, 1, 1, 1, position]), position, rng.randrange(-9, 9))
        for position in range(600)
    ]


@pytest.mark.parametrize(
    ("n_rows", "key", "is_hot"),
    [
        (300_000, "if(id % 3 = 0, 0, id)", True),
        (300_000, "id % 5", False),
        (9, "0", False),
        (0, "0", False),
    ],
)
def test_skew_detection_requires_large_and_disproportionate_group(
    spark, n_rows, key, is_hot
):
    assert (
        has_skewed_group(spark.range(n_rows).selectExpr(f"{key} as key"), ["key"])
        == is_hot
    )


def test_skewed_key_is_split_into_balanced_slices(skewed):
    sliced_df = add_range_slices(make_df(SCHEMA, skewed), ["key"], ["place"])
    sizes = [
        size
        for (size,) in collect_tuples(
            sliced_df.filter("key = 1").groupBy("slice").count(), "count"
        )
    ]
    assert len(sizes) >= 3
    assert max(sizes) < len(skewed) / 3


@pytest.mark.parametrize("needed", [True, False])
def test_window_aggregates_cover_full_group_with_or_without_slicing(skewed, needed):
    sliced_df = add_range_slices(make_df(SCHEMA, skewed), ["key"], ["place"], needed)
    result_df = add_window_aggregates(
        sliced_df,
        ["key"],
        ["place"],
        sum_before={"so_far": "value"},
        max_before={"peak": "value"},
        group_sum={"total": "value"},
    )
    expected = []
    for key, position, _ in skewed:
        preceding = [
            value
            for other_key, other_position, value in skewed
            if other_key == key and other_position < position
        ]
        total = sum(value for other_key, _, value in skewed if other_key == key)
        expected.append((position, sum(preceding), max(preceding, default=None), total))
    assert collect_tuples(result_df, "place", "so_far", "peak", "total") == expected


def test_row_numbers_are_consecutive(skewed):
    ranked = collect_tuples(
        add_row_numbers(make_df(SCHEMA, skewed), ["value", "place"], "n"),
        "value",
        "place",
        "n",
    )
    assert [n for _, _, n in ranked] == list(range(1, len(skewed) + 1))


def test_ranks_are_exact_with_duplicate_values(skewed):
    result_df = get_values_at_ranks(
        make_df(SCHEMA, skewed),
        ["key"],
        "value",
        {"low": "1", "middle": "(n + 1) div 2"},
    )
    for key, n, minimum, lower_median in collect_tuples(result_df):
        values = sorted(value for other_key, _, value in skewed if other_key == key)
        assert (n, minimum, lower_median) == (
            len(values),
            values[0],
            values[(n - 1) // 2],
        )


def test_interval_join_returns_each_match_once_for_any_interval_length():
    rng = random.Random(2)
    bounds = sorted(
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 63)) for _ in range(150)
    )
    intervals = [
        (1, start, end) for start, end in zip([None, *bounds], [*bounds, None])
    ]
    intervals += [(1, None, None), (1, bounds[0], bounds[-1]), (2, 5, 5)]
    points = [
        (key, bound + offset)
        for key in (1, 2, 3)
        for bound in {*bounds, 5}
        for offset in (-1, 0, 1)
    ]
    points += [(1, LOWEST), (1, HIGHEST)]
    lookup = IntervalLookup(
        make_df("key int, low bigint, high bigint", intervals), ["key"], "low", "high"
    )
    joined_df = lookup.covering(make_df("key int, at bigint", points), "at")
    assert collect_tuples(joined_df, "key", "at", "low", "high") == sort_tuples(
        (key, point, low, high)
        for key, point in points
        for interval_key, low, high in intervals
        if key == interval_key
        and (low is None or low <= point)
        and (high is None or point <= high)
    )
