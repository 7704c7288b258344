"""Models trained on order history: frequent dish itemsets, delivery probability and ratings.

Feature hashing keeps the model size fixed regardless of the number of restaurants or words,
and values unseen during training contribute nothing to a prediction.
"""

from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.parsing import parse_second_of_day
from loadbay.operators.itemsets import find_frequent_itemsets
from loadbay.plans.orders.lines import (
    clean_orders,
    parse_dishes,
    is_delivered,
    parse_amount,
    parse_rating,
)
from loadbay.scratch import materialize

NUM_FEATURES = 2**17


def dish_sets(
    history: DataFrame, min_baskets: int = 10, one_in: int = 1000
) -> DataFrame:
    """Find dish itemsets in at least ``min_baskets`` orders with support >= ``1 / one_in``."""
    basket_items = history.filter(F.col("order_id") != "").select(
        F.col("order_id").alias("basket"), F.explode(parse_dishes()).alias("item")
    )
    return find_frequent_itemsets(
        basket_items, min_baskets, Fraction(1, one_in)
    ).select(
        F.array_join("items", ":").alias("dishes"),
        F.array_size("items").alias("set_size"),
        "baskets",
        "support",
    )


def _select_order_features(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.select(
        *extra_columns,
        is_delivered().alias("delivered"),
        "restaurant",
        "mode",
        F.floor(parse_second_of_day("timestamp") / 3600).cast("string").alias("hour"),
        F.floor(F.log2(parse_amount() + 1)).cast("string").alias("amount_band"),
    )


def delivery_chances(
    history: DataFrame, lines: DataFrame, slots: int = NUM_FEATURES
) -> DataFrame:
    """Predict each new order's delivery probability from features available at order time.

    The model is a logistic regression on the restaurant, payment mode, hour and amount band of
    historical orders. Without training data, every probability defaults to 0.5.
    """
    feature_columns = ["restaurant", "mode", "hour", "amount_band"]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=slots
    )
    label = F.col("delivered").cast("double").alias("label")
    training_df = materialize(
        _select_order_features(history).groupBy(*feature_columns, label).count()
    )
    orders = _select_order_features(clean_orders(lines), "file_id", "line_no")
    probability = F.lit(0.5)
    if order_count := training_df.agg(F.sum("count")).first()[0]:
        # Regularization acts as a fixed prior, so its strength decreases as the order count grows.
        estimator = LogisticRegression(
            weightCol="count",
            regParam=4 / order_count,
            standardization=False,
            maxIter=20,
        )
        orders = estimator.fit(hasher.transform(training_df)).transform(
            hasher.transform(orders)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return orders.select(
        "file_id", "line_no", "delivered", probability.alias("probability")
    )


def _with_term_features(df: DataFrame, slots: int) -> DataFrame:
    """Add L1-normalized unigram and bigram counts. Bigrams distinguish "not bad" from "bad"."""
    tokenized = df.withColumn(
        "words", F.regexp_extract_all("feedback", F.lit(r"[^\s,;.!\"]+"), 0)
    )
    bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = bigrams.withColumn("terms", F.concat("words", "pairs"))
    counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=slots
    ).transform(terms)
    return Normalizer(inputCol="counts", outputCol="features", p=1.0).transform(counts)


def feedback_ratings(
    history: DataFrame, lines: DataFrame, slots: int = NUM_FEATURES
) -> DataFrame:
    """Predict a rating from 1 to 5 for each new order with feedback, using only that text.

    The model is a ridge regression on the rated feedback of historical orders, with identical
    texts aggregated into one weighted example. Without training data, every rating defaults to 3.
    """
    has_feedback = F.col("feedback") != ""
    training_df = materialize(
        history.filter(has_feedback & parse_rating().isNotNull())
        .groupBy("feedback")
        .agg(F.avg(parse_rating()).alias("label"), F.count("*").alias("count"))
    )
    orders = clean_orders(lines).filter(has_feedback)
    prediction = F.lit(3.0)
    if not training_df.isEmpty():
        estimator = LinearRegression(
            weightCol="count", regParam=0.1, solver="l-bfgs", maxIter=15
        )
        model = estimator.fit(_with_term_features(training_df, slots))
        orders = model.transform(_with_term_features(orders, slots))
        prediction = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(5.0))
    return orders.select(
        "file_id",
        "line_no",
        parse_rating().alias("rating"),
        prediction.alias("predicted_rating"),
    )
