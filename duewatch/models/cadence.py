"""Clustering of partners by the days of the week on which they deliver."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.operators.history import delivery_spans
from duewatch.sources.workspace import materialize

_WEEKDAYS = range(7)

# Shares are fixed-point integers (millionths), so sums are independent of row order and clustering is deterministic.
_FIXED_POINT_SCALE = 1_000_000

# For training, profiles are binned on a grid with this many steps per dimension. Seven shares that sum to 1 occupy
# fewer than a million grid cells, regardless of the number of partners.
_GRID_STEPS = 20

_Centroids = tuple[tuple[int, ...], ...]


def cluster_cadences(
    deliveries: DataFrame, end_date: date, n_clusters: int = 8, min_days: int = 10
) -> DataFrame:
    """Return the file date counts by weekday and the `cluster_id` of each partner with at least `min_days` file dates.

    A partner's profile is the share of its dates on each weekday. K-means runs to convergence on the binned profiles
    of all partners, and each partner is then assigned to the centroid nearest its own profile.
    """
    weekday = F.weekday("file_date")
    counts = F.array(*(F.count_if(weekday == day).cast("int") for day in _WEEKDAYS))
    partners = materialize(
        delivery_spans(deliveries, end_date)
        .groupBy("partner_id")
        .agg(
            F.count("*").cast("int").alias("delivery_days"),
            counts.alias("weekday_days"),
        )
        .filter(F.col("delivery_days") >= min_days)
    )
    profile = F.transform(
        "weekday_days",
        lambda days: F.floor(
            days.cast("long") * _FIXED_POINT_SCALE / F.col("delivery_days")
        ),
    )
    profiles = partners.withColumns({"profile": profile, "partners": F.lit(1)})
    grid_cell = F.transform(
        "profile", lambda share: F.floor(share * _GRID_STEPS / _FIXED_POINT_SCALE)
    )
    cells = materialize(_aggregate_profiles(profiles, grid_cell))
    centroids = _run_kmeans(cells, _initialize_centroids(cells, n_clusters))
    return profiles.select(
        *partners.columns, _nearest_centroid(centroids).alias("cluster_id")
    )


def _initialize_centroids(cells: DataFrame, n_clusters: int) -> _Centroids:
    """Pick initial centroids greedily: the most populated cell, then repeatedly the one contributing most to inertia."""
    centroids = ()
    while len(centroids) < n_clusters:
        cost = F.col("partners").cast("double") * F.coalesce(
            F.array_min(_squared_distances(centroids)), F.lit(1)
        )
        candidate = cells.filter(cost > 0).orderBy(cost.desc(), "profile").first()
        if candidate is None:
            break
        centroids = (*centroids, tuple(candidate.profile))
    return centroids


def _run_kmeans(cells: DataFrame, centroids: _Centroids) -> _Centroids:
    """Update each centroid to the mean of its assigned profiles until a set of centroids repeats."""
    seen = set()
    while centroids not in seen:
        seen.add(centroids)
        centroids = tuple(
            sorted(
                tuple(row.profile)
                for row in _aggregate_profiles(
                    cells, _nearest_centroid(centroids)
                ).collect()
            )
        )
    return centroids


def _aggregate_profiles(profiles: DataFrame, group_key: Column) -> DataFrame:
    """Return the number of `partners` and their mean `profile` for each group."""
    weighted_sums = (
        F.sum(F.col("profile")[day] * F.col("partners")) for day in _WEEKDAYS
    )
    mean = F.array(*(F.floor(total / F.sum("partners")) for total in weighted_sums))
    grouped = profiles.groupBy(group_key.alias("group")).agg(
        mean.alias("profile"), F.sum("partners").alias("partners")
    )
    return grouped.drop("group")


def _squared_distances(centroids: _Centroids) -> Column:
    """Return the squared Euclidean distance from the profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<long>>"),
        squared_distance,
    )


def _nearest_centroid(centroids: _Centroids) -> Column:
    """Return the zero-based index of the centroid nearest to the profile."""
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
