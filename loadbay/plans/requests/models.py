"""ML models for service requests: resolution time regression and location clustering."""

import math
from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_HOUR, timestamp_literal, utc_day
from loadbay.operators.clustering import fit_centroids, nearest_centroid
from loadbay.operators.filters import filter_since
from loadbay.plans.requests.fields import (
    INITIAL_CUTOFF,
    deduplicate_requests,
    has_valid_coordinates,
    resolution_micros,
)
from loadbay.scratch import materialize

_FEATURE_COLUMNS = ["complaint", "source", "district", "weekday"]
_MAX_FORECAST_HOURS = 100 * 365 * 24


def _select_request_features(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(
        requests,
        F.lower(F.trim("complaint")).alias("complaint"),
        "source",
        F.col("council_district").cast("string").alias("district"),
        F.dayofweek(utc_day("created_date")).cast("string").alias("weekday"),
        (resolution_micros() / MICROS_PER_HOUR).alias("actual_hours"),
    )


def resolution_forecast(
    requests: DataFrame, cutoff: datetime = INITIAL_CUTOFF, slots: int = 2**16
) -> DataFrame:
    """Predict the resolution time in hours for each request created since ``cutoff``.

    Fits a ridge regression of ln(1 + hours) on hashed complaint, source, district and weekday,
    using requests closed before the cutoff. Requests with identical features are aggregated into
    one weighted example. If there is no training data, all predictions are 0.
    """
    train_df = materialize(
        _select_request_features(
            requests.filter(F.col("close_date") < timestamp_literal(cutoff))
        )
        .filter(F.col("actual_hours").isNotNull())
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.avg(F.log1p("actual_hours")).alias("label"), F.count("*").alias("count"))
    )
    scoring_df = _select_request_features(
        filter_since(requests, "created_date", cutoff)
    )
    predicted_hours = F.lit(0.0)
    if not train_df.isEmpty():
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=slots
        )
        regressor = LinearRegression(
            weightCol="count", regParam=0.02, solver="l-bfgs", maxIter=10
        )
        scoring_df = regressor.fit(hasher.transform(train_df)).transform(
            hasher.transform(scoring_df)
        )
        max_log_hours = F.lit(math.log1p(_MAX_FORECAST_HOURS))
        predicted_hours = F.expm1(
            F.least(F.greatest("prediction", F.lit(0.0)), max_log_hours)
        )
    return scoring_df.select(
        "unique_key", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def service_areas(requests: DataFrame, count: int = 12) -> DataFrame:
    """Fit ``count`` centroids to requests with valid coordinates and assign each to the nearest."""
    points = materialize(
        deduplicate_requests(
            requests.filter(has_valid_coordinates()), "x_coords", "y_coords"
        )
    )
    # Empty input yields no centroids, so use a placeholder to preserve the output schema.
    centroids = fit_centroids(points, "x_coords", "y_coords", count) or [(0.0, 0.0)]
    return points.withColumn(
        "centre", nearest_centroid("x_coords", "y_coords", centroids)
    ).select(
        *points.columns,
        F.col("centre.number").alias("area"),
        F.col("centre.x").alias("centre_x"),
        F.col("centre.y").alias("centre_y"),
    )
