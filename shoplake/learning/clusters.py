"""Behavioural segmentation: k-means on each user's log-transformed event counts.

Users with identical counts are collapsed into one weighted point, so iterations run on far fewer rows than there
are users. Spark's k-means ignores weights during initialization, so this module uses a weighted k-means|| (Bahmani,
Moseley, Vattani, Kumar and Vassilvitskii, VLDB 2012) over all points.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    from_json,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

from shoplake.functions.columns import sum_columns
from shoplake.functions.measures import count_events_of_type
from shoplake.schema import AD_CLICK, ADD_TO_CART, PAGE_VIEW, PURCHASE
from shoplake.sources.raw import RawTables
from shoplake.sources.scratch import materialize

EVENT_COUNT_FEATURES = {
    "page_views": PAGE_VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
    "ad_clicks": AD_CLICK,
}

_SAMPLING_ROUNDS = 4
_CANDIDATES_PER_SEGMENT = 10
_RESTARTS = 30
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 1e-3


def segment_users(raw: RawTables, num_segments: int = 5) -> DataFrame:
    """Return each user's event counts, ``cluster`` and ``distance`` from that cluster's mean.

    After initialization, the centers are updated until the relative cost improvement falls below the tolerance.
    """
    users = materialize(
        raw.events()
        .where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *(
                count_events_of_type(event_type).alias(name)
                for name, event_type in EVENT_COUNT_FEATURES.items()
            )
        ),
        "user-counts",
    )
    points = materialize(
        users.groupBy(*EVENT_COUNT_FEATURES).agg(count("*").alias("users")),
        "distinct-points",
    )
    if points.isEmpty():
        return users.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    candidates, weights, _ = _compute_cluster_means(
        points,
        _sample_candidate_centers(points, _CANDIDATES_PER_SEGMENT * num_segments),
    )
    centers = _initialize_centers(
        candidates, weights, min(num_segments, len(candidates))
    )
    means, _, cost = _compute_cluster_means(points, centers)
    for _ in range(_MAX_ITERATIONS):
        next_means, _, next_cost = _compute_cluster_means(points, means)
        if len(next_means) < len(means) or next_cost >= cost * (
            1 - _CONVERGENCE_TOLERANCE
        ):
            break
        centers = means
        means = next_means
        cost = next_cost
    distance = sqrt(_squared_distances(means)[col("cluster")])
    return _assign_clusters(users, centers).select(
        *users.columns, "cluster", distance.alias("distance")
    )


def _sample_candidate_centers(points: DataFrame, samples_per_round: int) -> np.ndarray:
    """Sample points in several rounds, weighted by user count times squared distance to the nearest earlier candidate.

    Each group is sampled in proportion to its contribution to the cost, even if it has very few users.
    """
    candidates = np.empty((0, len(EVENT_COUNT_FEATURES)))
    sampling_weight = col("users")
    for round_index in range(_SAMPLING_ROUNDS):
        uniform = (
            shiftrightunsigned(xxhash64(lit(round_index), *EVENT_COUNT_FEATURES), 12)
            + 0.5
        ) / 2**52
        prioritized = points.withColumn("speed", sampling_weight / -log(uniform)).where(
            col("speed") > 0
        )
        samples = (
            prioritized.orderBy(desc("speed"))
            .select(*EVENT_COUNT_FEATURES)
            .take(samples_per_round)
        )
        candidates = np.vstack([candidates, *np.log1p(samples)])
        sampling_weight = col("users") * F.round(
            array_min(_squared_distances(candidates)), 12
        )
    return candidates


def _squared_distances(centers: np.ndarray) -> Column:
    return transform(
        from_json(lit(json.dumps(centers.tolist())), "array<array<double>>"),
        lambda center: sum_columns(
            (log1p(name) - center[axis]) ** 2
            for axis, name in enumerate(EVENT_COUNT_FEATURES)
        ),
    )


def _assign_clusters(df: DataFrame, centers: np.ndarray) -> DataFrame:
    nearest = array_position("gaps", array_min("gaps")).cast("int") - 1
    return df.withColumn("gaps", _squared_distances(centers)).withColumn(
        "cluster", nearest
    )


def _compute_cluster_means(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one iteration of Lloyd's algorithm; return the cluster means, user counts, and the cost before the update."""
    weight = col("users")
    mean = array(
        *(F.sum(weight * log1p(name)) / F.sum(weight) for name in EVENT_COUNT_FEATURES)
    )
    clusters = (
        _assign_clusters(points, centers)
        .groupBy("cluster")
        .agg(mean, F.sum(weight), F.sum(weight * array_min("gaps")))
    )
    _, means, sizes, costs = zip(*sorted(clusters.collect()))
    return np.array(means), np.array(sizes, dtype=float), sum(costs)


def _initialize_centers(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centers from several short weighted k-means++ runs. No cluster is left empty."""
    rng = np.random.default_rng(0)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centers, sampling_weights = points[:0], weights
        while len(centers) < num_clusters:
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centers).min(axis=1)
        assignments = squared_distances(centers).argmin(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (assignments == np.arange(num_clusters)[:, None]) * weights
            new_centers = membership @ points / membership.sum(axis=1, keepdims=True)
            assignments = squared_distances(new_centers).argmin(axis=1)
            if len(np.unique(assignments)) < num_clusters or np.array_equal(
                new_centers, centers
            ):
                break
            centers = new_centers
        return centers

    centers_per_run = [run_kmeans() for _ in range(_RESTARTS)]
    return min(
        centers_per_run,
        key=lambda centers: weights @ squared_distances(centers).min(axis=1),
    )
