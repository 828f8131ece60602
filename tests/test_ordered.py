"""Tests for block-wise operators against plain Python, with block sizes from one row to the whole dataset."""

import random
from itertools import accumulate

import pytest

from ridecast.functions.numbers import floor_div
from ridecast.operators.ordered import (
    with_running_totals,
    collapse_consecutive_runs,
    with_previous_values,
)
from tests.rows import make_df, values

SCHEMA = {"group": "string", "at": "bigint", "amount": "bigint", "on": "boolean"}

pytestmark = pytest.mark.parametrize("block_width", [1, 3, 16, 10_000])


@pytest.fixture(scope="module")
def series() -> list[list[tuple]]:
    rng = random.Random(3)
    positions_by_group = {
        None: range(-40, 40),
        "a": [*range(-90, 90), *range(500, 520)],
        "b": [7, 8],
    }
    return [
        [
            (group, position, rng.randint(-5, 5), rng.random() < 0.7)
            for position in sorted(rng.sample(positions, len(positions) * 2 // 3))
        ]
        for group, positions in positions_by_group.items()
    ]


@pytest.fixture(scope="module")
def rows(spark, series):
    return make_df(spark, SCHEMA, sum(series, []))


def test_running_totals(rows, series, block_width):
    totals_df = with_running_totals(
        rows, ["amount"], "at", floor_div("at", block_width), ["group"]
    )
    assert values(totals_df) == [
        (*row, running_total, sum(record[2] for record in group))
        for group in series
        for row, running_total in zip(group, accumulate(record[2] for record in group))
    ]


def test_previous_values_carry_across_empty_blocks(rows, series, block_width):
    lagged_df = with_previous_values(
        rows, ["at"], "at", floor_div("at", block_width), ["group"]
    )
    expected = [
        (*row, prev_row and prev_row[1])
        for group in series
        for prev_row, row in zip([None, *group], group)
    ]
    assert values(lagged_df) == expected


def test_consecutive_runs_merge_across_blocks(rows, series, block_width):
    runs = []
    for group, position, amount, flag in sum(series, []):
        if (
            runs
            and (runs[-1][0], runs[-1][5]) == (group, flag)
            and position - runs[-1][2] <= 2
        ):
            runs[-1] = (
                group,
                runs[-1][1],
                position,
                runs[-1][3] + 1,
                max(runs[-1][4], amount),
                flag,
            )
        else:
            runs.append((group, position, position, 1, amount, flag))
    actual_df = collapse_consecutive_runs(
        rows, "on", "at", 2, "amount", floor_div("at", block_width), ["group"]
    )
    assert (
        values(actual_df, "group", "run_start", "run_end", "run_rows", "run_peak", "on")
        == runs
    )
