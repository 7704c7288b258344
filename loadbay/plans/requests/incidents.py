"""Detect likely duplicate requests by complaint type and proximity in space and time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_HOUR
from loadbay.operators.components import with_component_aggregates
from loadbay.operators.proximity import (
    ProximityThreshold,
    find_cell_edges,
    find_nearby_pairs,
    fine_cell_key,
)
from loadbay.plans.requests.fields import deduplicate_requests, has_valid_coordinates
from loadbay.scratch import materialize


def _to_points(requests: DataFrame) -> DataFrame:
    """Convert each request to a point. ``kind`` is null if the request is ineligible for matching."""
    is_matchable = has_valid_coordinates() & F.col("created_date").isNotNull()
    complaint_type = F.when(is_matchable, F.col("complaint"))
    points = deduplicate_requests(
        requests, complaint_type, "x_coords", "y_coords", "created_date"
    )
    return materialize(points.toDF("id", "kind", "x", "y", "at"))


def nearby_duplicates(
    requests: DataFrame, metres: float = 100, hours: float = 24
) -> DataFrame:
    """Find all pairs of requests with the same complaint, within ``metres`` and ``hours``."""
    points = _to_points(requests).filter(F.col("kind").isNotNull())
    return find_nearby_pairs(
        points, ProximityThreshold(metres, timedelta(hours=hours))
    ).select(
        F.least("earlier.id", "later.id").alias("first_key"),
        F.greatest("earlier.id", "later.id").alias("second_key"),
        F.col("distance").alias("metres"),
        (F.col("micros") / MICROS_PER_HOUR).alias("hours_apart"),
    )


def incident_groups(
    requests: DataFrame, metres: float = 100, hours: float = 24
) -> DataFrame:
    """Assign each request to an incident, defined as a connected component of nearby duplicates.

    An incident is identified by its minimum request key. Request pairs are never enumerated, so
    a dense cluster costs about as much as the same number of widely spaced requests.
    """
    threshold = ProximityThreshold(metres, timedelta(hours=hours))
    points = _to_points(requests)
    is_matchable = F.col("kind").isNotNull()
    cell_key = F.when(is_matchable, fine_cell_key(threshold)).otherwise(
        F.concat(F.lit("alone:"), "id")
    )
    return with_component_aggregates(
        points.select(F.col("id").alias("unique_key"), cell_key.alias("cell")),
        "cell",
        find_cell_edges(points.filter(is_matchable), threshold),
        incident_key=F.min("unique_key"),
        incident_size=F.count("*"),
    ).drop("cell")
