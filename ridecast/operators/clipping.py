"""Iterative outlier removal per group (sigma clipping)."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, var_pop

from ridecast.functions.numbers import log_scale_bin
from ridecast.operators.frames import union_all
from ridecast.session import materialize

# At this resolution, each two-decimal value up to about 100 gets its own bin.
BINS_PER_DOUBLING = 8192

_CLIP_RESULT_SCHEMA = "total bigint, kept bigint, steps int, low double, mean double, high double, settled boolean"


def clip_outliers(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_stddevs: float,
    bins_per_doubling: int = BINS_PER_DOUBLING,
) -> DataFrame:
    """Remove values more than ``num_stddevs`` sample standard deviations from the group mean until convergence.

    Returns ``key_col``, the ``total`` and ``kept`` counts, the number of ``steps`` that removed values, and the
    ``low``, ``mean`` and ``high`` of the remaining values. Null keys and non-finite values are ignored.

    A single scan aggregates each group into per-bin moments, and clipping iterates over those narrow bins.
    This is exact as long as every threshold falls between bins. If one falls inside a bin, the group is
    rescanned within its new bounds, so the result is always exact and most data needs only one scan.
    """
    values_df = df.select(
        col(key_col).alias("key"), col(value_col).cast("double").alias("value")
    ).where(isnotnull("key") & (F.abs("value") < float("inf")))
    schema = (
        f"key {values_df.schema['key'].dataType.simpleString()}, {_CLIP_RESULT_SCHEMA}"
    )
    remaining_df = values_df.withColumns({"total": lit(0), "steps": lit(0)})
    converged_dfs = []
    while True:
        bins_df = remaining_df.groupBy(
            "key",
            "total",
            "steps",
            log_scale_bin("value", bins_per_doubling).alias("bin"),
        ).agg(
            count("*").alias("copies"),
            avg("value").alias("centre"),
            var_pop("value").alias("spread"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        results_df = materialize(
            bins_df.groupBy("key").applyInPandas(_make_bin_clipper(num_stddevs), schema)
        )
        converged_dfs.append(results_df.where("settled"))
        unconverged_df = results_df.where("NOT settled")
        if unconverged_df.isEmpty():
            return (
                union_all(converged_dfs)
                .drop("settled")
                .withColumnRenamed("key", key_col)
            )
        remaining_df = values_df.join(unconverged_df, "key").where(
            "value BETWEEN low AND high"
        )


def _make_bin_clipper(num_stddevs: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the function that sigma-clips one group's bins.

    Closures are serialized by value, so executors don't need this package installed.
    """

    def clip_bins(bins_pdf: pd.DataFrame) -> pd.DataFrame:
        total_count = bins_pdf["total"].iloc[0] or bins_pdf["copies"].sum()
        iterations = bins_pdf["steps"].iloc[0]
        moments = bins_pdf.sort_values("bin")[
            ["copies", "centre", "spread", "low", "high"]
        ].to_numpy(float)
        while True:
            counts, bin_means, bin_variances, bin_mins, bin_maxs = moments.T
            retained_count = counts.sum()
            mean = np.average(bin_means.clip(bin_mins, bin_maxs), weights=counts)
            bounds = (bin_mins[0], bin_maxs[-1])
            converged = True
            if bin_mins[0] == bin_maxs[-1]:
                break
            with np.errstate(over="ignore", invalid="ignore"):
                threshold = num_stddevs * np.sqrt(
                    counts
                    @ (bin_variances + (bin_means - mean) ** 2)
                    / (retained_count - 1)
                )
            has_outliers = (mean - bin_mins > threshold) | (bin_maxs - mean > threshold)
            all_outliers = (mean - bin_maxs > threshold) | (bin_mins - mean > threshold)
            if not has_outliers.any():
                break
            iterations += 1
            if (has_outliers & ~all_outliers).any():
                bounds = (
                    max(bin_mins[0], mean - threshold),
                    min(bin_maxs[-1], mean + threshold),
                )
                converged = False
                break
            moments = moments[~all_outliers]
        result = dict(
            total=total_count,
            kept=int(retained_count),
            steps=iterations,
            low=bounds[0],
            mean=mean,
            high=bounds[1],
        )
        return bins_pdf[["key"]].head(1).assign(**result, settled=converged)

    return clip_bins
