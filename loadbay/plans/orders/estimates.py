"""Approximate aggregations using fixed-size sketches that are merged before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.plans.orders.lines import clean_orders, parse_amount
from loadbay.plans.orders.reports import filter_dated_orders

# 2**14 registers give a standard error of 0.8%. Low-cardinality sketches are small and near exact.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _customer_hll_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K)


def customers_per_restaurant(lines: DataFrame) -> DataFrame:
    """Return each restaurant's exact order count and approximate distinct customer count."""
    orders = clean_orders(lines).filter(
        (F.col("restaurant") != "") & (F.col("customer_id") != "")
    )
    return orders.groupBy("restaurant").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_estimate(_customer_hll_sketch()).alias("approx_customers"),
    )


def rolling_customers(history: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers for each day and for the rolling window ending on that day.

    Orders are scanned once. Only the daily sketches are replicated across windows.
    """
    daily_sketches = (
        filter_dated_orders(history.filter(F.col("customer_id") != ""))
        .groupBy("order_day")
        .agg(F.count("*").alias("order_count"), _customer_hll_sketch().alias("sketch"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("order_day", "age").alias("order_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("order_count"))).alias("order_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "customers_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{days}d"
            ),
        )
        .filter(F.col("order_count").isNotNull())
    )


def amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order amount for each payment mode."""
    amounts = clean_orders(lines).select("mode", parse_amount().alias("amount"))
    quantiles = F.percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        amounts.groupBy("mode")
        .agg(
            F.count("amount").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .filter(F.col("order_count") > 0)
    )
