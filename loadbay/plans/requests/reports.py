"""Reports on service requests."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.times import MICROS_PER_HOUR, make_cutoff, utc_day
from loadbay.operators.aggregates import most_frequent, count_values
from loadbay.operators.ranking import exact_quantiles, top_per_group
from loadbay.plans.requests.fields import deduplicate_requests, resolution_micros
from loadbay.scratch import materialize


def zoned_cutoffs(
    requests: DataFrame, wall_clock: datetime, zones: Sequence[str]
) -> DataFrame:
    """Convert a local time to a cutoff per time zone and summarize the rows each would extract."""
    cutoffs = {zone: make_cutoff(wall_clock, zone) for zone in zones}
    created = F.col("created_date")
    zone_metrics = (
        F.struct(
            F.lit(zone).alias("zone"),
            cutoff.alias("cutoff"),
            F.count_if(created >= cutoff).alias("kept_rows"),
            F.min(F.when(created >= cutoff, created)).alias("first_created"),
        )
        for zone, cutoff in cutoffs.items()
    )
    recent_df = requests.filter(created >= F.array_min(F.array(*cutoffs.values())))
    return recent_df.agg(F.array(*zone_metrics).alias("zones")).select(
        F.inline("zones")
    )


def resolution_times(requests: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile resolution time in hours per complaint type."""
    deduped_df = deduplicate_requests(
        requests, "complaint", resolution_micros().alias("micros")
    )
    durations_df = materialize(deduped_df.drop("unique_key"))
    probabilities = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    quantiles_df = exact_quantiles(
        durations_df, ["complaint"], "micros", probabilities
    ).select(
        F.col("complaint").alias("_complaint"),
        *((F.col(name) / MICROS_PER_HOUR).alias(name) for name in probabilities),
    )
    totals_df = durations_df.groupBy("complaint").agg(
        F.count("*").alias("requests"),
        F.count("micros").alias("resolved"),
        (F.avg("micros") / MICROS_PER_HOUR).alias("mean_hours"),
    )
    join_condition = F.col("complaint").eqNullSafe(F.col("_complaint"))
    return totals_df.join(quantiles_df, join_condition, "left").drop("_complaint")


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Count the requests opened, closed and still open per council district and UTC day."""
    created = F.col("created_date")
    closed = F.col("close_date")
    valid_df = requests.filter(
        created.isNotNull() & (closed.isNull() | (closed >= created))
    )
    intervals_df = deduplicate_requests(
        valid_df,
        "council_district",
        utc_day(created).alias("opens"),
        utc_day(closed).alias("closes"),
    )
    events_df = intervals_df.select(
        "council_district",
        F.posexplode(F.array("opens", "closes")).alias("end", "report_day"),
    )
    daily_df = (
        events_df.filter(F.col("report_day").isNotNull())
        .groupBy("council_district", "report_day")
        .agg(
            F.count_if(F.col("end") == 0).alias("opened"), F.sum("end").alias("closed")
        )
    )
    window = Window.partitionBy("council_district").orderBy("report_day")
    return daily_df.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(window)
    )


def hotspots(requests: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's top map tiles by request count, with their most frequent complaint."""
    valid_df = requests.filter(
        F.col("created_date").isNotNull() & F.col("map_tile").isNotNull()
    )
    month = F.trunc(utc_day("created_date"), "month").alias("created_month")
    deduped_df = deduplicate_requests(valid_df, month, "map_tile", "complaint")
    tiles_df = (
        count_values(deduped_df, ["created_month", "map_tile"], "complaint")
        .groupBy("created_month", "map_tile")
        .agg(
            F.sum("times").alias("requests"),
            most_frequent(F.col("complaint"), "times").alias("top_complaint"),
        )
    )
    order_by = [F.desc("requests"), "map_tile"]
    ranked_df = top_per_group(tiles_df, ["created_month"], order_by, count, "tile_rank")
    return ranked_df.select(
        "created_month", "tile_rank", "map_tile", "requests", "top_complaint"
    )
