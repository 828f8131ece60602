"""Compare time joins with a brute-force reference. Timestamps are within microseconds of the epoch, so ties are common."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ridecast.operators.intervals import sum_within_intervals
from ridecast.operators.time_joins import (
    band_join,
    nearest_join,
    nearest_times,
    ranked_band_join,
)
from tests.rows import make_df, values

TICK = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LEFT_SCHEMA = {"key": "string", "asked": "timestamp"}
RIGHT_SCHEMA = {"key": "string", "seen": "timestamp", "reading": "bigint"}

ALL_LEFT_ROWS = [
    (key, EPOCH + TICK * offset)
    for key in ("a", "b", None)
    for offset in range(-40, 41)
]
ALL_LEFT_ROWS += [("a", None), ("a", EPOCH)]

times = st.none() | st.integers(-30, 30).map(lambda offset: EPOCH + TICK * offset)
right_rows = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b", None]), times, st.integers(0, 2)),
    min_size=8,
)
tolerances = st.integers(1, 9).map(lambda ticks: TICK * ticks)
RIGHT_ROWS_WITH_TIES = [
    ("a", EPOCH + TICK * offset, offset % 2 * factor)
    for offset in (-21, -20, -12, -4, 0, 4, 5, 25)
    for factor in (2, 1, 1)
]


def rank_matches(left_ts, right, tolerance) -> list[tuple]:
    matches = [
        (right_ts, reading)
        for _, right_ts, reading in right
        if left_ts and right_ts and abs(right_ts - left_ts) <= tolerance
    ]
    return sorted(matches, key=lambda match: (abs(match[0] - left_ts), *match))


def rank_matches_by_key(right, tolerance) -> list[tuple[tuple, list[tuple]]]:
    return [
        (
            (key, left_ts),
            rank_matches(
                left_ts, [row for row in right if key and row[0] == key], tolerance
            ),
        )
        for key, left_ts in ALL_LEFT_ROWS
    ]


def run_time_join(join_fn, spark, right, tolerance, **options) -> Counter:
    input_dfs = make_df(spark, LEFT_SCHEMA, ALL_LEFT_ROWS), make_df(
        spark, RIGHT_SCHEMA, right
    )
    return Counter(
        values(join_fn(*input_dfs, "asked", "seen", tolerance, by=["key"], **options))
    )


@given(right_rows, tolerances)
@example(RIGHT_ROWS_WITH_TIES, 4 * TICK)
def test_band_join_returns_all_matches_within_tolerance(spark, right, tolerance):
    expected = [
        row + match
        for row, matches in rank_matches_by_key(right, tolerance)
        for match in matches
    ]
    assert run_time_join(band_join, spark, right, tolerance) == Counter(expected)


@given(right_rows, tolerances, st.sampled_from(["inner", "left"]))
@example(RIGHT_ROWS_WITH_TIES, 4 * TICK, "inner")
@example([], TICK, "left")
def test_nearest_join_selects_closest_match_and_breaks_ties_by_time_then_value(
    spark, right, tolerance, how
):
    no_match = [(None, None)] if how == "left" else []
    expected = [
        row + best
        for row, matches in rank_matches_by_key(right, tolerance)
        for best in matches[:1] or no_match
    ]
    assert run_time_join(nearest_join, spark, right, tolerance, how=how) == Counter(
        expected
    )


@given(right_rows, tolerances)
@example(RIGHT_ROWS_WITH_TIES, 4 * TICK)
def test_nearest_times_matches_brute_force(spark, right, tolerance):
    expected = [
        (*row, matches[0][0] if matches else None)
        for row, matches in rank_matches_by_key(right, tolerance)
    ]
    assert run_time_join(nearest_times, spark, right, tolerance) == Counter(expected)


@given(right_rows, tolerances)
@example(RIGHT_ROWS_WITH_TIES, 9 * TICK)
def test_ranked_band_join_ranks_matches_per_left_row(spark, right, tolerance):
    input_dfs = make_df(spark, LEFT_SCHEMA, ALL_LEFT_ROWS).drop("key"), make_df(
        spark, RIGHT_SCHEMA, right
    ).drop("key")
    expected = [
        (left_ts, *match, rank)
        for _, left_ts in ALL_LEFT_ROWS
        for rank, match in enumerate(rank_matches(left_ts, right, tolerance), 1)
    ]
    assert Counter(
        values(ranked_band_join(*input_dfs, "asked", "seen", tolerance))
    ) == Counter(expected)


def test_nearest_join_returns_same_rows_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert run_time_join(
        nearest_join, session, RIGHT_ROWS_WITH_TIES, 4 * TICK
    ) == run_time_join(nearest_join, spark, RIGHT_ROWS_WITH_TIES, 4 * TICK)


def test_nearest_times_preserves_duplicate_rows_for_skewed_key(spark):
    left = make_df(spark, LEFT_SCHEMA, [("a", EPOCH)] * 25_001)
    right = make_df(spark, RIGHT_SCHEMA, RIGHT_ROWS_WITH_TIES)
    nearest_df = nearest_times(left, right, "asked", "seen", TICK, ["key"])
    assert values(nearest_df.groupBy(*nearest_df.columns).count()) == [
        ("a", EPOCH, EPOCH, 25_001)
    ]


@pytest.mark.parametrize("tolerance, how", [(timedelta(0), "inner"), (TICK, "full")])
def test_nearest_join_rejects_invalid_arguments(spark, tolerance, how):
    with pytest.raises(ValueError):
        run_time_join(nearest_join, spark, [], tolerance, how=how)


@given(
    st.dictionaries(st.integers(-9, 9) | st.just(5000), st.integers(1, 100), min_size=3)
)
def test_sum_within_intervals_matches_brute_force(spark, amounts):
    step = timedelta(minutes=20)
    events = [(EPOCH + step * offset, amount) for offset, amount in amounts.items()]
    bounds = [
        EPOCH + step * offset + TICK * ticks
        for offset in (-(10**6), -6, -3, -1, 0, 1, 2, 7, 5000)
        for ticks in (-1, 0, 1)
    ]
    intervals = [(f"{start} {end}", start, end) for start in bounds for end in bounds]
    sums_df = sum_within_intervals(
        make_df(
            spark,
            {"name": "string", "opens": "timestamp", "closes": "timestamp"},
            intervals * 2,
        ),
        "opens",
        "closes",
        make_df(spark, {"at": "timestamp", "amount": "bigint"}, events),
        "at",
        by=["name"],
    )
    expected = [
        (name, sum(amount for ts, amount in events if start <= ts <= end), 2)
        for name, start, end in intervals
    ]
    assert values(sums_df) == sorted(expected)
