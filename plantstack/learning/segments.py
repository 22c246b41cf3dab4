"""Cluster operators by the fuel mix of their capacity using k-means.

MLlib's k-means uses a random initialization that depends on partitioning. Initializing from the six one-hot fuel
mixes instead makes the segments deterministic and numbers them in the order of the share columns.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr

from plantstack.operators.fleet import SHARE_COLUMNS, capacity_mix
from plantstack.operators.ownership import filter_known_operators
from plantstack.sources.scratch import checkpoint

# Convergence threshold: stop once every centroid moves less than this in every dimension.
TOLERANCE = 0.01


def _nearest_centroid(centroids: np.ndarray) -> dict[str, Column]:
    """Build expressions for an operator's nearest centroid (`segment`) and the squared `distance` to it."""
    distances = ", ".join(
        " + ".join(
            f"pow({share} - {value}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return {
        "distance": expr(f"least({distances})"),
        "segment": expr(
            f"int(array_position(array({distances}), least({distances}))) - 1"
        ),
    }


def _update_centroids(fuel_mix_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move each centroid to its segment's mean. Reseed empty segments with operators far from their own centroids."""
    segment_stats = (
        fuel_mix_df.withColumns(_nearest_centroid(centroids))
        .groupBy("segment")
        .agg(
            expr(
                f"array({', '.join(f'round(avg({share}), 6)' for share in SHARE_COLUMNS)}) AS mean"
            ),
            expr(f"max(array(distance, {', '.join(SHARE_COLUMNS)})) AS farthest"),
        )
        .collect()
    )
    means = {row.segment: row.mean for row in segment_stats}
    outliers = [
        shares
        for distance, *shares in sorted(row.farthest for row in segment_stats)
        if distance > 1e-9
    ]
    return np.array(
        [
            means.get(i) or (outliers.pop() if outliers else centroid)
            for i, centroid in enumerate(centroids)
        ]
    )


class Segmentation(NamedTuple):
    """Operators with their assigned segments, and the number of iterations needed to converge."""

    operators: DataFrame
    n_passes: int


def operator_segments(plants_df: DataFrame) -> Segmentation:
    """Return each operator with positive capacity, along with its fuel shares and a `segment` from 0 to 5.

    Every iteration that moves a centroid reduces the sum of squared distances, so convergence is guaranteed.
    """
    fuel_mix_df = checkpoint(
        capacity_mix(filter_known_operators(plants_df), ["operator"])
        .filter("total_mw > 0")
        .drop("total_mw")
    )
    centroids = np.eye(len(SHARE_COLUMNS))
    max_shift = np.inf
    n_iterations = 0
    while max_shift >= TOLERANCE:
        previous = centroids
        centroids = _update_centroids(fuel_mix_df, centroids)
        max_shift = np.abs(centroids - previous).max()
        n_iterations = n_iterations + 1
    return Segmentation(
        fuel_mix_df.withColumn("segment", _nearest_centroid(centroids)["segment"]),
        n_iterations,
    )


def segment_profiles(segments_df: DataFrame) -> DataFrame:
    """Return the operator count and mean fuel shares for each segment."""
    means = [avg(share).alias(share) for share in SHARE_COLUMNS]
    return segments_df.groupBy("segment").agg(count("*").alias("n_operators"), *means)
