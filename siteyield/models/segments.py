"""K-means segmentation of sites by weekly traffic pattern."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.operators.filters import drop_unattributed_site
from siteyield.operators.ranking import add_row_numbers

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# K-means has converged when at most this fraction of the sites would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_PASSES = 100

Centroids = dict[int, np.ndarray]


def build_weekly_profiles(site_requests: DataFrame) -> DataFrame:
    """Return each site's median requests per weekday, normalized to sum to 1.

    Sites without data for every day of the week are dropped.
    """
    weekday = F.weekday("report_date")
    total = sum(map(F.col, WEEKDAYS))
    medians = (
        F.median(F.when(weekday == index, F.col("total_requests"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return (
        drop_unattributed_site(site_requests)
        .groupBy("site_id")
        .agg(*medians)
        .filter(total.isNotNull())
        .select("site_id", *((F.col(name) / total).alias(name) for name in WEEKDAYS))
        .withColumn("weekend_share", F.col("sat") + F.col("sun"))
    )


def cluster_sites(site_requests: DataFrame, n_segments: int = 3) -> DataFrame:
    """Assign each site a ``segment`` and compute its ``distance`` to the segment's centroid.

    Runs k-means on the weekly profiles built from ``aggregate_site_requests`` output, starting
    from equal-sized buckets of sites ordered by weekend share. Unlike random initialization,
    this is deterministic, and the result can only improve on the initial buckets.
    """
    profiles = add_row_numbers(
        build_weekly_profiles(site_requests), ["weekend_share", "site_id"]
    )
    n_sites = profiles.count()
    segment = _initial_segment(n_sites, n_segments)
    centroids, _ = _compute_centroids(profiles, segment, segment)
    if n_sites:
        segment, centroids = _run_kmeans(profiles, n_sites, segment, centroids)
    distance_cases = (
        F.when(F.col("segment") == segment_id, _distance_to_centroid(centroid))
        for segment_id, centroid in centroids.items()
    )
    return profiles.withColumn("segment", segment).select(
        "site_id",
        "weekend_share",
        "segment",
        F.coalesce(*distance_cases, F.lit(0.0)).alias("distance"),
    )


def _run_kmeans(
    profiles: DataFrame, n_sites: int, segment: Column, centroids: Centroids
) -> tuple[Column, Centroids]:
    for _ in range(_MAX_PASSES):
        next_segment = _nearest_segment(centroids)
        next_centroids, n_reassigned = _compute_centroids(
            profiles, next_segment, segment
        )
        if n_reassigned <= _CONVERGENCE_THRESHOLD * n_sites:
            return segment, centroids
        segment, centroids = next_segment, next_centroids
    raise RuntimeError(f"the segments did not settle in {_MAX_PASSES} passes")


def _initial_segment(n_sites: int, n_segments: int) -> Column:
    bucket_size, remainder = divmod(n_sites, n_segments)
    boundaries = (
        segment_id * bucket_size + min(segment_id, remainder)
        for segment_id in range(1, n_segments)
    )
    return sum(
        ((F.col("place") > boundary).cast("int") for boundary in boundaries), F.lit(1)
    )


def _distance_to_centroid(centroid: np.ndarray) -> Column:
    centroid_col = F.lit(centroid)
    return F.sqrt(
        sum(
            (F.col(name) - centroid_col[index]) ** 2
            for index, name in enumerate(WEEKDAYS)
        )
    )


def _nearest_segment(centroids: Centroids) -> Column:
    candidates = (
        F.struct(_distance_to_centroid(centroid), F.lit(segment_id).alias("segment"))
        for segment_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["segment"]


def _compute_centroids(
    profiles: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, int]:
    """Return each segment's centroid and the number of sites whose segment changed."""
    rows = (
        profiles.withColumns({"segment": segment, "before": previous_segment})
        .groupBy("segment")
        .agg(
            F.array(*map(F.avg, WEEKDAYS)).alias("mean"),
            F.count_if(F.col("segment") != F.col("before")).alias("n_moved"),
        )
        .collect()
    )
    return {row.segment: np.array(row["mean"]) for row in rows}, sum(
        row.n_moved for row in rows
    )
