import numpy as np
import pytest

from ridecast.operators.clipping import BINS_PER_DOUBLING, clip_outliers
from tests.rows import NAN, make_df, values


def compute_reference_clipping(sample: np.ndarray) -> tuple:
    inliers, iterations = sample, 0
    while (
        len(inliers) > 1
        and (
            is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        len(sample),
        len(inliers),
        iterations,
        inliers.min(),
        inliers.mean(),
        inliers.max(),
    )


@pytest.mark.parametrize(
    "bins_per_doubling", [BINS_PER_DOUBLING, 1], ids=["one scan", "cuts inside bins"]
)
def test_clipping_matches_brute_force(spark, bins_per_doubling):
    rng = np.random.default_rng(5)
    groups = {
        "constant": np.full(50, 0.1),
        "heavy tail": rng.lognormal(0, 1, 2000),
        "one by one": np.concatenate([np.full(40, 1.5), 10.0 ** np.arange(1, 60, 2)]),
        "single": np.array([3.0]),
        "two tails": rng.standard_t(3, 1000),
    }
    invalid_rows = [
        ("single", NAN),
        ("single", None),
        ("single", float("inf")),
        (None, 1.0),
    ]
    rows = [
        (key, value) for key, sample in groups.items() for value in sample
    ] + invalid_rows
    df = make_df(spark, {"key": "string", "value": "double"}, rows)
    actual = {
        key: stats
        for key, *stats in values(
            clip_outliers(df, "key", "value", 4.0, bins_per_doubling)
        )
    }
    assert actual == {
        key: pytest.approx(compute_reference_clipping(sample))
        for key, sample in groups.items()
    }
