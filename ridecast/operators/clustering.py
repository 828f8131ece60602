"""k-means that runs to convergence, leaves no cluster empty and is deterministic regardless of partitioning.

MLlib's k-means guarantees none of these, and needs about a dozen passes over the data per restart.
Here all restarts share each pass. Initialization, restart selection and final refinement all use
the full dataset, and only centroids and their aggregates are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, min_by, size

from ridecast.schemas import to_ddl
from ridecast.session import materialized

RESTARTS = 50
_TRIAL_ITERATIONS = 4

_CLUSTER_STATS_COLUMNS = {
    "restart": "long",
    "cluster": "long",
    "weight": "double",
    "total": "array<double>",
    "cost": "double",
    "race": "double",
    "candidate": "array<double>",
}


def k_means(points_df: DataFrame, vector_col: str, k: int, seed: int = 0) -> DataFrame:
    """Add each point's ``cluster`` and its ``squared_distance`` from that cluster's centroid.

    Produces ``k`` clusters, or one per distinct vector if there are fewer than ``k``. ``points_df`` is
    scanned once per iteration, so it should be materialized or cached.
    """
    with materialized(
        points_df.groupBy(col(vector_col).alias("vector")).agg(
            count("*").alias("weight")
        )
    ) as weighted_df:
        num_vectors, num_dims = weighted_df.agg(
            count("*"), F.max(size("vector"))
        ).first()
        if not num_vectors:
            return points_df.withColumns(
                {"cluster": lit(0), "squared_distance": lit(0.0)}
            )
        centroids = _select_initial_centroids(
            weighted_df, min(k, num_vectors), num_dims, seed
        )

    mean_vector = expr(
        f"array({', '.join(f'avg(`{vector_col}`[{dim}])' for dim in range(num_dims))})"
    )
    while True:
        assigned_df = points_df.withColumn(
            "_nearest", _nearest_centroid(vector_col, centroids)
        ).select(*points_df.columns, "_nearest.*")
        means = dict(assigned_df.groupBy("cluster").agg(mean_vector).collect())
        new_centroids = [means[cluster] for cluster in sorted(means)]
        if num_empty := len(centroids) - len(new_centroids):
            distances_df = assigned_df.select("squared_distance", vector_col).distinct()
            new_centroids += [
                row[vector_col]
                for row in distances_df.orderBy(
                    desc("squared_distance"), vector_col
                ).take(num_empty)
            ]
        elif np.allclose(new_centroids, centroids, rtol=1e-9, atol=1e-12):
            return assigned_df
        centroids = np.array(new_centroids)


def _nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    def build_distance_sql(cluster: int, centroid: list[float]) -> str:
        squared_diffs = f"zip_with(`{vector_col}`, array({', '.join(f'{x!r}D' for x in centroid)}), (x, c) -> (x - c) * (x - c))"
        return f"struct(aggregate({squared_diffs}, 0D, (s, x) -> s + x) AS squared_distance, {cluster} AS cluster)"

    return expr(
        f"array_min(array({', '.join(build_distance_sql(*item) for item in enumerate(centroids.tolist()))}))"
    )


def _select_initial_centroids(
    weighted_df: DataFrame, k: int, num_dims: int, seed: int
) -> np.ndarray:
    """Initialize each restart with k-means++, run a few iterations, and return the lowest-cost centroids."""
    centroids = np.empty((RESTARTS, 0, num_dims))
    for step in range(k):
        sampled_point = min_by("candidate", "race").alias("winner")
        samples = dict(
            _compute_cluster_stats(weighted_df, centroids, seed * k + step)
            .groupBy("restart")
            .agg(sampled_point)
            .collect()
        )
        centroids = np.concatenate(
            [centroids, [[samples[restart]] for restart in range(RESTARTS)]], axis=1
        )

    mean_vector = expr(
        f"array({', '.join(f'sum(total[{dim}]) / sum(weight)' for dim in range(num_dims))})"
    )
    for _ in range(_TRIAL_ITERATIONS):
        stats = (
            _compute_cluster_stats(weighted_df, centroids, seed)
            .groupBy("restart", "cluster")
            .agg(mean_vector, F.sum("cost"))
            .collect()
        )
        centroids = centroids.copy()
        costs = np.zeros(RESTARTS)
        for restart, cluster, centroid, cost in stats:
            centroids[restart, cluster] = centroid
            costs[restart] += cost
    return centroids[
        np.flatnonzero(np.isclose(costs, costs.min(), rtol=1e-9, atol=0))[0]
    ]


def _compute_cluster_stats(
    weighted_df: DataFrame, centroids: np.ndarray, seed: int
) -> DataFrame:
    """Compute ``weight``, ``total``, ``cost`` and a ``candidate`` centroid per batch, restart and cluster.

    Candidates are chosen by weighted random sampling: each point gets an exponentially distributed key
    (``race``) whose rate is the point's cost. Taking the smallest key overall gives the sampling
    probabilities that k-means++ requires, regardless of partitioning.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors, draws = (
                batch[name].flatten().to_numpy().reshape(len(batch), -1)
                for name in ("vector", "times")
            )
            weights = batch["weight"].to_numpy().astype(float)
            rows = []
            for restart, restart_centroids in enumerate(centroids):
                distances = (
                    ((vectors[:, None] - restart_centroids) ** 2).sum(axis=2)
                    if len(restart_centroids)
                    else np.ones((len(batch), 1))
                )
                labels = distances.argmin(axis=1)
                costs = weights * distances.min(axis=1)
                sampling_keys = np.divide(
                    draws[:, restart],
                    costs,
                    out=np.full(len(batch), np.inf),
                    where=costs > 0,
                )
                for cluster in np.unique(labels):
                    members = np.flatnonzero(labels == cluster)
                    candidate_idx = members[sampling_keys[members].argmin()]
                    sums = (
                        weights[members].sum(),
                        weights[members] @ vectors[members],
                        costs[members].sum(),
                    )
                    rows.append(
                        (
                            restart,
                            cluster,
                            *sums,
                            sampling_keys[candidate_idx],
                            vectors[candidate_idx],
                        )
                    )
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=list(_CLUSTER_STATS_COLUMNS)
            )

    uniform_sql = (
        f"(shiftrightunsigned(xxhash64(vector, {seed}, restart), 11) + 1) / {2**53}"
    )
    exponential_draws = expr(
        f"transform(sequence(1, {len(centroids)}), restart -> -ln({uniform_sql}))"
    )
    return weighted_df.withColumn("times", exponential_draws).mapInArrow(
        aggregate_batches, to_ddl(_CLUSTER_STATS_COLUMNS)
    )
