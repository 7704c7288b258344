"""Order reports. ``lines`` holds raw numbered lines and ``history`` is the order history table.

Windows run over daily or monthly aggregates, so partition sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import null_if_empty
from loadbay.functions.times import month_label, utc_day
from loadbay.operators.aggregates import most_frequent
from loadbay.operators.columns import evaluate_once
from loadbay.operators.ranking import top_per_group, with_rank
from loadbay.operators.sequences import with_previous_value
from loadbay.plans.orders.lines import (
    ARRIVAL_ORDER,
    DELIVERED,
    clean_orders,
    parse_dishes,
    is_delivered,
    parse_order_date,
    parse_amount,
    parse_rating,
    with_landing_time,
)

# An order's records are compared within blocks of at most 2**16 lines from the same file.
_BLOCK_BITS = 16

# Order files are laid out by feed, then by business date: orders/FEED/YYYY-MM-DD/.
_FEED_PATH_PATTERN = "^orders/([^/]+)/((?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})/"


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Parse the order date into ``order_day`` and drop rows without a valid date."""
    return evaluate_once(orders, "order_day", parse_order_date()).filter(
        F.col("order_day").isNotNull()
    )


def _sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Return delivered revenue per restaurant and day, with a rolling 7-day total."""
    orders = filter_dated_orders(clean_orders(lines).filter(is_delivered()))
    amount = parse_amount()
    daily_totals = (
        orders.groupBy("restaurant", "order_day")
        .agg(F.count(amount).alias("order_count"), F.sum(amount).alias("revenue"))
        .filter(F.col("order_count") > 0)
    )
    window_7d = (
        Window.partitionBy("restaurant")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("revenue_7d", F.sum("revenue").over(window_7d))


def scorecard(lines: DataFrame) -> DataFrame:
    """Return each restaurant's order count, delivery rate, mean rating, revenue and revenue rank."""
    restaurant_metrics = (
        clean_orders(lines)
        .filter(F.col("restaurant") != "")
        .groupBy("restaurant")
        .agg(
            F.count("*").alias("order_count"),
            F.avg(is_delivered().cast("int")).alias("delivered_rate"),
            F.avg(parse_rating()).alias("mean_rating"),
            _sum_or_zero(F.when(is_delivered(), parse_amount())).alias("revenue"),
        )
    )
    return with_rank(restaurant_metrics, [], "revenue", "revenue_rank")


def top_dishes(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return each restaurant's ``count`` most delivered dishes, with portion and order counts."""
    orders = clean_orders(lines).filter(is_delivered() & (F.col("restaurant") != ""))

    def flag_first_occurrence(dish: Column, index: Column) -> Column:
        is_first = ~dish.eqNullSafe(F.get("dishes", index - 1))
        return F.struct(dish.alias("dish"), is_first.alias("first_in_order"))

    orders_with_dishes = evaluate_once(orders, "dishes", F.sort_array(parse_dishes()))
    order_items = orders_with_dishes.select(
        "restaurant", F.inline(F.transform("dishes", flag_first_occurrence))
    )
    totals = order_items.groupBy("restaurant", "dish").agg(
        F.count("*").alias("portions"),
        F.count_if("first_in_order").alias("order_count"),
    )
    ranked = top_per_group(
        totals, ["restaurant"], [F.desc("portions"), "dish"], count, "dish_rank"
    )
    return ranked.select("restaurant", "dish_rank", "dish", "portions", "order_count")


def late_arrivals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count orders by arrival delay in days, showing how long a day's data stays incomplete."""
    file_day_counts = (
        filter_dated_orders(clean_orders(lines)).groupBy("file_id", "order_day").count()
    )
    delays = (
        file_day_counts.join(files, "file_id").groupBy(
            F.datediff(utc_day("landed_at"), "order_day").alias("days_late")
        )
        # Each file has one landing time, and so one row per delay: no distinct count is needed.
        .agg(F.sum("count").alias("order_count"), F.count("*").alias("files"))
    )
    # Only one row per delay value remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_count = F.sum("order_count")
    return delays.withColumn(
        "cumulative_share",
        order_count.over(cumulative_window) / order_count.over(total_window),
    )


def feed_gaps(files: DataFrame) -> DataFrame:
    """Find the date ranges with no file between each feed's first and last file dates.

    The feed and date are parsed from ``orders/FEED/YYYY-MM-DD/`` paths. Other files are ignored.
    """
    feed, day = (
        F.regexp_extract("path", _FEED_PATH_PATTERN, group) for group in (1, 2)
    )
    feed_days = (
        files.select(feed.alias("feed"), day.try_cast("date").alias("day"))
        .dropna()
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("feed").orderBy("day"))
    return feed_days.select(
        "feed",
        F.date_add(previous_day, 1).alias("first_missing"),
        F.date_sub("day", 1).alias("last_missing"),
        (F.datediff("day", previous_day) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def status_transitions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count status transitions of re-reported orders and flag those that change the target table."""
    orders = with_landing_time(
        clean_orders(lines).filter(F.col("order_id") != ""), files
    )
    status_events = orders.select(
        "order_id", *ARRIVAL_ORDER, F.col("status").alias("to_status")
    )
    block_key = F.array("file_id", F.shiftright("line_no", _BLOCK_BITS))
    # An order may appear in every file, so bucket files by minute; the date range bounds the bucket count.
    minute_bucket = F.floor(F.unix_seconds("landed_at") / 60)
    transitions = with_previous_value(
        status_events,
        ["order_id"],
        ARRIVAL_ORDER,
        block_key,
        "to_status",
        "from_status",
        wider_blocks=[minute_bucket],
    )
    changes_route = (F.col("from_status") == DELIVERED) != (
        F.col("to_status") == DELIVERED
    )
    return (
        transitions.filter(F.col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("order_ids"),
        )
        .withColumn("changes_route", changes_route)
    )


def totals_cube(history: DataFrame) -> DataFrame:
    """Cube order counts and amounts by month, payment mode and route. Nulls mark subtotals."""
    dimensions = {
        "order_month": month_label(parse_order_date()),
        "mode": F.coalesce(null_if_empty("mode"), F.lit("unknown")),
        "route": F.when(is_delivered(), "delivered").otherwise("other"),
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    base_totals = history.groupBy(
        *(column.alias(name) for name, column in dimensions.items())
    ).agg(
        F.count("*").alias("order_count"),
        _sum_or_zero(parse_amount()).alias("amount_total"),
    )
    measures = (F.sum(name).alias(name) for name in ("order_count", "amount_total"))
    return base_totals.cube(*dimensions).agg(*measures)


def customer_summary(history: DataFrame) -> DataFrame:
    """Summarize delivered orders per customer: count, first and last date, spend and top restaurant."""
    orders = filter_dated_orders(
        history.filter(is_delivered() & (F.col("customer_id") != "")).distinct()
    )
    per_restaurant = orders.groupBy("customer_id", "restaurant").agg(
        F.count("*").alias("order_count"),
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
        F.sum(parse_amount()).alias("spend"),
    )
    return per_restaurant.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        _sum_or_zero("spend").alias("spend"),
        most_frequent(null_if_empty("restaurant"), "order_count").alias(
            "top_restaurant"
        ),
    )


def cohort_retention(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    columns = ("customer_id", "date")
    orders = history.select(*columns).unionByName(clean_orders(lines).select(*columns))
    # Valid dates span 2,400 months, which bounds the size of collect_set for any customer.
    customer_months = (
        filter_dated_orders(orders.filter(F.col("customer_id") != ""))
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_day", "month")).alias("months"))
    )
    cohort_activity = (
        customer_months.select(
            F.array_min("months").alias("cohort_month"), F.explode("months")
        )
        .toDF("cohort_month", "month")
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("customers"))
    )
    cohort_month_index, month_index = (
        F.year(name) * 12 + F.month(name) for name in ("cohort_month", "month")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        (month_index - cohort_month_index).alias("months_since"),
        "customers",
        (F.col("customers") / cohort_size).alias("retention"),
    )
