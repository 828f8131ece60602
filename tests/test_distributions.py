import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ridecast.functions.numbers import log_scale_bin
from ridecast.operators.distributions import describe, count_non_null_values
from tests.rows import NAN, make_df, values

STATISTICS = ("present", "mean", "std", "min_value", "p25", "p50", "p75", "max_value")


def make_numeric_df(spark, sample):
    return make_df(spark, {"x": "double"}, [(value,) for value in sample])


@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0, NAN, None]),
        min_size=5,
        max_size=60,
    )
)
@example([1.0, 2.0, 3.0, 4.0])
@example([7.0, NAN])
@example([None])
@example([1e9 + 1, 1e9 + 2, 1e9 + 3])
def test_describe_matches_pandas(spark, sample):
    (actual,) = values(describe(make_numeric_df(spark, sample), ["x"]), *STATISTICS)
    expected = pd.Series(sample, dtype=float).describe()
    assert actual == tuple(
        None if pd.isna(stat) else pytest.approx(stat, rel=1e-9, abs=1e-6)
        for stat in expected
    )


@given(st.lists(st.floats(allow_nan=False), min_size=20))
@example(
    [float("-inf"), -1.0, -5e-324, 0.0, 5e-324, 1.0, 1.0000001, 1.8e308, float("inf")]
)
def test_log_scale_bins_are_monotonic(spark, sample):
    bins = [
        bin_id
        for _, bin_id in values(
            make_numeric_df(spark, sample).select("x", log_scale_bin("x"))
        )
    ]
    assert bins == sorted(bins)


def test_non_null_counts_exclude_nan_and_include_empty_strings(spark):
    df = make_df(
        spark,
        {"a": "double", "b": "string", "c": "bigint"},
        [(NAN, "", None), (1.0, "NaN", 2)],
    )
    assert values(count_non_null_values(df)) == [("a", 2, 1), ("b", 2, 2), ("c", 2, 1)]
