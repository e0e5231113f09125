"""Segment clusters by average CPU and memory utilization using k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    struct,
)

from monthlake.compute.nodes import get_utilization_samples
from monthlake.schemas import CLUSTER_KEY
from monthlake.storage.scratch import materialize

# K-means has converged once every centroid is within this many percentage points of its segment mean.
TOLERANCE = 0.1

_NUM_INITIALIZATIONS = 20


def segment_clusters_by_load(timeline: DataFrame, num_segments: int) -> DataFrame:
    """Return each cluster's load and nearest centroid. Segments are numbered by CPU, then memory."""
    by_cluster = get_utilization_samples(timeline).groupBy(*CLUSTER_KEY)
    points = materialize(
        by_cluster.agg(avg("cpu").alias("avg_cpu"), avg("mem").alias("avg_mem")),
        "cluster-load",
    )
    centroids = _run_kmeans(points, _init_centroids(points, num_segments), num_segments)
    return points.withColumn("nearest", _nearest_centroid(centroids)).select(
        *points.columns, "nearest.segment", "nearest.center_cpu", "nearest.center_mem"
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = [
        struct(
            hypot(col("avg_cpu") - cpu, col("avg_mem") - mem).alias("distance"),
            lit(segment_id).alias("segment"),
            lit(cpu).alias("center_cpu"),
            lit(mem).alias("center_mem"),
        )
        for segment_id, (cpu, mem) in enumerate(sorted(centroids.tolist()))
    ]
    return array_min(array(*candidates))


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm over all points, with one aggregation per iteration.

    While there are too few segments, the point furthest from its centroid seeds a new one. Every
    iteration that moves a centroid reduces inertia by at least a fixed amount, so the loop terminates.
    """
    while True:
        segment_stats = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(array("nearest.center_cpu", "nearest.center_mem").alias("centre"))
            .agg(
                array(avg("avg_cpu"), avg("avg_mem")).alias("mean"),
                F.max(array("nearest.distance", "avg_cpu", "avg_mem")).alias(
                    "furthest"
                ),
            )
            .collect()
        )
        if not segment_stats:
            return centroids
        active_centroids = np.array([row.centre for row in segment_stats])
        means = np.array([row.mean for row in segment_stats])
        distance, *furthest_point = max(row.furthest for row in segment_stats)
        if len(segment_stats) < num_segments and distance > 0:
            centroids = np.vstack([active_centroids, furthest_point])
        elif np.abs(means - active_centroids).max() <= TOLERANCE:
            return active_centroids
        else:
            centroids = means


def _init_centroids(points: DataFrame, num_segments: int) -> np.ndarray:
    """Return the best of several k-means fits on a histogram, so ``_run_kmeans`` converges quickly.

    Bins are one percentage point wide, so there are at most 201 by 101 regardless of fleet size.
    """
    bins = points.groupBy(floor("avg_cpu").alias("x"), floor("avg_mem").alias("y"))
    histogram = bins.agg(avg("avg_cpu"), avg("avg_mem"), count("*")).drop("x", "y")
    grid = np.array(sorted(histogram.collect()) or [(0.0, 0.0, 1)])
    bin_means, weights = grid[:, :2], grid[:, 2]
    if len(bin_means) <= num_segments:
        return bin_means
    rng = np.random.default_rng(0)
    initializations = [
        rng.choice(bin_means, num_segments, replace=False, p=weights / weights.sum())
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    fits = [
        _fit_weighted_kmeans(bin_means, weights, centroids)
        for centroids in initializations
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means and return the inertia (sum of squared distances) and the centroids."""
    inertia = np.inf
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        inertia, prev_inertia = squared_distances.min(axis=1) @ weights, inertia
        if inertia >= prev_inertia:
            return inertia, centroids
        labels = squared_distances.argmin(axis=1)
        for label in np.unique(labels):
            members = labels == label
            centroids[label] = np.average(
                points[members], axis=0, weights=weights[members]
            )
