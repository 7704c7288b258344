"""Level-wise frequent itemset mining.

Spark's ``FPGrowth`` serialises its trees recursively, so a single basket of 1,500 items can
overflow the stack and crash the executor. This implementation stores baskets as flat arrays.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find all itemsets that meet both the ``min_baskets`` count and the ``min_support`` fraction.

    ``basket_items`` has ``basket`` and ``item`` columns and may contain duplicates. The result has
    each itemset's sorted ``items``, the number of ``baskets`` containing it, and its ``support``.
    """
    basket_items = materialize(basket_items.select("basket", "item"))
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    candidates = _distinct_baskets(basket_items, min_count).withColumn(
        "items", F.slice("rest", 1, 0)
    )
    levels = []
    # A frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
    while not levels or levels[-1].count() > len(levels):
        # Candidates are counted map-side, so only one partial count per itemset is shuffled.
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
        frequent_prefixes = candidates.filter(F.size("rest") > 0).join(
            levels[-1], "items", "left_semi"
        )
        candidates = materialize(frequent_prefixes)
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.withColumn("support", F.col("baskets") / total_baskets)


def _distinct_baskets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Deduplicate baskets into a sorted item array, ``rest``, and a count, ``baskets``.

    Items occurring fewer than ``min_count`` times cannot be in a frequent itemset and are pruned.
    Only a limited number of items can meet that threshold, which bounds the basket size.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    pruned_df = basket_items.join(frequent_items, "item", "left_semi")
    baskets = pruned_df.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("rest")
    )
    return materialize(baskets.groupBy("rest").agg(F.count("*").alias("baskets")))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item from ``rest``, the basket items that sort after it."""
    exploded_df = itemsets.select("*", F.posexplode("rest").alias("place", "item"))
    return exploded_df.select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.array_size("rest")).alias("rest"),
        "baskets",
    )
