"""Geographic customer zones from k-means clustering of postal prefixes, weighted by customer count."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.model.dimensions import with_coordinates
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.sources.scratch import materialize

Point = tuple[float, float]

CONVERGENCE_TOLERANCE_DEGREES = 1e-6
MAX_ITERATIONS = 500


def customer_zones(model: Model, num_zones: int = 12, seed: int = 1) -> DataFrame:
    """Return each geocoded prefix with its customer count, zone and zone centroid. Distances are in degrees."""
    prefix = F.col("customer_zip_code_prefix").alias("zip_code_prefix")
    counts = summarize(model.customers, prefix, customers=F.count("*"))
    geocoded = with_coordinates(
        counts, model.dim_geolocation, "zip_code_prefix"
    ).dropna()
    prefixes = materialize(
        geocoded.select("zip_code_prefix", "latitude", "longitude", "customers"),
        "customer-prefixes",
    )
    nearest = _nearest_centroid(
        fit_zone_centroids(prefixes, num_zones, seed) or [(0.0, 0.0)]
    )
    return prefixes.select("*", F.inline(F.array(nearest))).drop("distance")


def fit_zone_centroids(
    locations: DataFrame, num_zones: int, seed: int = 1
) -> list[Point]:
    """Fit centroids to rows of ``latitude``, ``longitude`` and ``customers``, sorted from south to north.

    Return ``num_zones`` centroids, or one per distinct point if that is fewer. No cluster is empty.
    """
    locations = locations.where(F.hypot("latitude", "longitude") < math.inf)
    k = min(num_zones, locations.select("latitude", "longitude").distinct().count())
    if k < 2:
        return _refine_centroids(locations, [(0.0, 0.0)], k)
    points = locations.select(
        array_to_vector(F.array("latitude", "longitude")).alias("features"), "customers"
    )
    kmeans = KMeans(
        k=k,
        weightCol="customers",
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE_DEGREES,
    )
    return _refine_centroids(
        locations,
        [(float(lat), float(lng)) for lat, lng in kmeans.fit(points).clusterCenters()],
        k,
    )


def _refine_centroids(
    locations: DataFrame, centroids: list[Point], wanted: int
) -> list[Point]:
    """Run Lloyd iterations until convergence, reseeding missing clusters at the highest-cost points.

    MLlib may return fewer centroids than requested, or an empty cluster. Usually it doesn't, and the first iteration
    only confirms its result.
    """
    weight = F.col("customers")
    for _ in range(MAX_ITERATIONS):
        clusters = summarize(
            locations.withColumn("nearest", _nearest_centroid(centroids)),
            "nearest.zone",
            mean=F.struct(
                *[
                    F.sum(F.col(axis) * weight) / F.sum(weight)
                    for axis in ("latitude", "longitude")
                ]
            ),
            worst=F.max(
                F.struct(
                    (F.pow("nearest.distance", 2) * weight).alias("cost"),
                    "latitude",
                    "longitude",
                )
            ),
        ).collect()
        moved = any(
            math.dist(cluster.mean, centroids[cluster.zone])
            > CONVERGENCE_TOLERANCE_DEGREES
            for cluster in clusters
        )
        if len(clusters) == wanted and not moved:
            return sorted(centroids[cluster.zone] for cluster in clusters)
        seed_points = sorted((cluster.worst for cluster in clusters), reverse=True)[
            : wanted - len(clusters)
        ]
        centroids = [tuple(cluster.mean) for cluster in clusters] + [
            (p.latitude, p.longitude) for p in seed_points
        ]
    raise RuntimeError(f"The zones did not settle in {MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the nearest centroid as a struct of ``distance``, ``zone``, ``zone_latitude`` and ``zone_longitude``."""
    candidates = [
        f"struct(hypot(latitude - ({lat!r}d), longitude - ({lng!r}d)) AS distance, {zone} AS zone, "
        f"{lat!r}d AS zone_latitude, {lng!r}d AS zone_longitude)"
        for zone, (lat, lng) in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")
