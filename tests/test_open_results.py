"""Test queries with no exact SQL equivalent using brute force, error bounds or held-out accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadbay.plans import single_steps
from loadbay.plans.names import queries as names
from loadbay.plans.names.sql import ALL_NAMES
from loadbay.plans.orders import models as order_models
from loadbay.plans.orders import queries as orders
from loadbay.plans.orders import sql as orders_sql
from loadbay.plans.requests import models as request_models
from loadbay.plans.requests import queries as requests
from loadbay.plans.requests import sql as requests_sql
from loadbay.schemas import ORDER_LINES, ORDERS, REQUESTS
from loadbay.sources.listing import list_landed_files
from loadbay.sources.tables import read_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows,
    find_connected_components,
    make_df,
    make_order_line,
    collect_rows,
    run_sql,
    utc,
)


def fetch_sql_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def test_preview_returns_up_to_ten_source_rows(spark, data_dir):
    source_counts = Counter(fetch_sql_rows(ALL_NAMES, data_dir))
    preview_counts = Counter(collect_rows(names.preview_names_sql(spark, data_dir)))
    assert preview_counts <= source_counts and preview_counts.total() == min(
        10, source_counts.total()
    )


def test_stamped_names_adds_same_run_time_to_all_rows(spark, odd_dir):
    timestamped_df = single_steps.stamped_names(spark, odd_dir)
    assert_matches_sql(timestamped_df.drop("run_time"), ALL_NAMES, odd_dir)
    assert timestamped_df.select("run_time").dropna().distinct().count() == 1


def test_approx_customers_per_restaurant_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        fetch_sql_rows(orders_sql.EXACT_CUSTOMERS_PER_RESTAURANT, data_dir)
    )
    approx_rows = sorted(
        collect_rows(orders.approx_customers_per_restaurant(spark, data_dir))
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert [row[2] for row in approx_rows] == pytest.approx(
        [row[2] for row in exact_rows], rel=0.05, abs=2
    )


def test_approx_rolling_customers_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(fetch_sql_rows(orders_sql.EXACT_ROLLING_CUSTOMERS, data_dir))
    approx_rows = sorted(collect_rows(orders.approx_rolling_customers(spark, data_dir)))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts = dict(fetch_sql_rows(orders_sql.SORTED_AMOUNTS, data_dir))
    approx_rows = collect_rows(orders.approx_order_amount_quantiles(spark, data_dir))
    assert {row[:2] for row in approx_rows} == {
        (mode, len(values)) for mode, values in amounts.items()
    }
    for mode, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            count_below = bisect_left(amounts[mode], estimate)
            ranks = range(count_below + 1, bisect_right(amounts[mode], estimate) + 1)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_incident_groups_are_connected_components_of_nearby_pairs(spark, data_dir):
    keys = [
        key
        for (key,) in fetch_sql_rows(
            "SELECT unique_key FROM service_requests", data_dir
        )
    ]
    groups = find_connected_components(
        keys,
        (
            pair[:2]
            for pair in fetch_sql_rows(requests_sql.NEARBY_REQUEST_PAIRS, data_dir)
        ),
    )
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert_rows(requests.request_incident_groups(spark, data_dir), expected)


def test_spelling_families_are_connected_components_at_edit_distance_one(
    spark, data_dir
):
    births = Counter()
    for name, _, count in fetch_sql_rows(ALL_NAMES, data_dir):
        births[name.strip(" ").lower()] += max(count or 0, 0)
    births.pop("", None)
    alphabet = {"", *"".join(births)}
    edits = (
        (word, word[:i] + letter + word[i + 1 :])
        for word in births
        for i in range(len(word))
        for letter in alphabet
    )
    families = find_connected_components(
        births, (edit for edit in edits if edit[1] in births)
    )
    expected = [
        (word, min(family), len(family), sum(map(births.get, family)))
        for word, family in families.items()
    ]
    assert_rows(names.name_spelling_families(spark, data_dir), expected)


def test_model_runs_after_file_listing_in_same_session(spark, odd_dir):
    list_landed_files(spark, odd_dir)
    assert orders.predict_order_delivery(spark, odd_dir).collect()


def test_predicts_delivery_probability_for_every_order(spark, data_dir):
    predictions_df = orders.predict_order_delivery(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    expected_sql = (
        "SELECT file_id, line_no, status = 'delivered' AS delivered FROM new_orders"
    )
    assert_matches_sql(
        predictions_df.drop("probability"),
        orders_sql.WITH_ORDERS + expected_sql,
        data_dir,
    )


def test_delivery_model_meets_auc_threshold_on_held_out_orders(spark, usual_dir):
    predictions_pdf = orders.predict_order_delivery(spark, usual_dir).toPandas()
    positive_ranks = predictions_pdf.probability.rank()[predictions_pdf.delivered]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions_pdf) - len(positive_ranks)
    )
    assert auc >= 0.6


def test_delivery_model_has_no_target_leakage(spark, odd_dir):
    returned_line = make_order_line(
        order_id="B2", status="Returned", ratings="1", feedback="Bad"
    )
    lines_df = make_df(
        spark, [(1, 2, make_order_line()), (1, 3, returned_line)], ORDER_LINES
    )
    predictions_df = order_models.delivery_chances(
        read_dataset(spark, odd_dir, "order_history"), lines_df
    )
    assert predictions_df.select("probability").distinct().count() == 1


def test_order_models_train_on_single_row(spark):
    training_df = make_df(
        spark, [{"status": "delivered", "ratings": "4", "feedback": "fine"}], ORDERS
    )
    lines_df = make_df(spark, [(1, 2, make_order_line())], ORDER_LINES)
    assert (
        0.5
        < order_models.delivery_chances(training_df, lines_df).first().probability
        <= 1
    )
    assert order_models.feedback_ratings(
        training_df, lines_df
    ).first().predicted_rating == pytest.approx(4)


def test_predicts_rating_for_every_order_with_feedback(spark, data_dir):
    predictions_df = orders.predict_rating_from_feedback(spark, data_dir)
    valid_df = predictions_df.where("predicted_rating BETWEEN 1 AND 5").drop(
        "predicted_rating"
    )
    expected_sql = (
        "SELECT file_id, line_no, rating FROM new_orders WHERE feedback <> ''"
    )
    assert_matches_sql(valid_df, orders_sql.WITH_ORDERS + expected_sql, data_dir)


def test_rating_model_beats_mean_baseline_on_held_out_orders(spark, usual_dir):
    training_mean_sql = "SELECT avg(rating) FROM stored_orders WHERE feedback <> ''"
    ((mean,),) = fetch_sql_rows(orders_sql.WITH_ORDERS + training_mean_sql, usual_dir)
    predictions_pdf = (
        orders.predict_rating_from_feedback(spark, usual_dir).dropna().toPandas()
    )
    errors = [
        np.linalg.norm(predictions_pdf.rating - predicted)
        for predicted in (predictions_pdf.predicted_rating, mean)
    ]
    assert errors[0] <= 0.8 * errors[1]


RESOLUTION_HOURS_SQL = "(epoch_us(close_date) - epoch_us(created_date)) / 3.6e9"


def test_predicts_resolution_time_for_every_recent_request(spark, data_dir):
    predictions_df = requests.predict_request_resolution(spark, data_dir)
    valid_df = predictions_df.where(
        (F.col("predicted_hours") >= 0) & (F.col("predicted_hours") < math.inf)
    )
    expected_sql = f"""
        SELECT DISTINCT unique_key, if({RESOLUTION_HOURS_SQL} >= 0, {RESOLUTION_HOURS_SQL}, NULL) AS actual_hours
        FROM ({requests_sql.REQUESTS_SINCE_CUTOFF})
    """
    assert_matches_sql(valid_df.drop("predicted_hours"), expected_sql, data_dir)


def test_resolution_model_beats_median_baseline_on_held_out_requests(spark, usual_dir):
    training_median_sql = f"""{requests_sql.WITH_REQUESTS}
        SELECT median({RESOLUTION_HOURS_SQL}) FROM requests
        WHERE {RESOLUTION_HOURS_SQL} >= 0 AND close_date < {requests_sql.CUTOFF}
    """
    ((median,),) = fetch_sql_rows(training_median_sql, usual_dir)
    closed_pdf = (
        requests.predict_request_resolution(spark, usual_dir).dropna().toPandas()
    )
    log_actual = np.log1p(closed_pdf.actual_hours)
    errors = [
        (log_actual - np.log1p(predicted)).abs().mean()
        for predicted in (closed_pdf.predicted_hours, median)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_resolution_model_has_no_leakage_from_after_cutoff(spark):
    request_dates = {
        "learned": ("2020-06-01", "2020-06-02"),
        "closed too late": ("2020-06-01", "2021-06-01"),
        "quick": ("2021-06-01", "2021-06-01"),
        "slow": ("2021-06-01", "2021-12-01"),
    }
    rows = [
        {
            "unique_key": key,
            "created_date": utc(created),
            "close_date": utc(closed),
            "status": key,
        }
        for key, (created, closed) in request_dates.items()
    ]
    predictions_pdf = request_models.resolution_forecast(
        make_df(spark, rows, REQUESTS)
    ).toPandas()
    assert list(predictions_pdf.predicted_hours) == pytest.approx([24, 24])


def test_clustering_assigns_nearest_centroid_converges_and_uses_all_clusters(
    spark, usual_dir
):
    clusters_pdf = requests.cluster_request_locations(spark, usual_dir).toPandas()
    points = clusters_pdf[["x_coords", "y_coords"]]
    assigned_centroids = clusters_pdf[["centre_x", "centre_y"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(set(clusters_pdf.area)) == list(range(12)) and len(centroids) == 12

    def squared_distances(target):
        return ((points.to_numpy() - np.asarray(target)) ** 2).sum(axis=1)

    assert np.allclose(
        squared_distances(assigned_centroids),
        pd.DataFrame(map(squared_distances, centroids)).min(),
    )
    assert (
        squared_distances(points.groupby(clusters_pdf.area).transform("mean")).sum()
        >= 0.99 * squared_distances(assigned_centroids).sum()
    )
    assert (
        squared_distances(assigned_centroids).sum()
        <= squared_distances(points.mean()).sum() / 4
    )


def test_clustering_includes_every_request_with_valid_coordinates(spark, data_dir):
    clusters_df = requests.cluster_request_locations(spark, data_dir).dropna()
    expected_sql = """
        SELECT DISTINCT unique_key, x_coords, y_coords FROM service_requests
        WHERE isfinite(x_coords) AND isfinite(y_coords) AND (x_coords <> 0 OR y_coords <> 0)
    """
    assert_matches_sql(
        clusters_df.select("unique_key", "x_coords", "y_coords"), expected_sql, data_dir
    )
