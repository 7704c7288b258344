"""Compare each query expressible in SQL with its reference SQL on typical, edge-case and empty tables."""

import pytest

from loadbay.plans import custom_logic, single_steps
from loadbay.plans import sql as examples_sql
from loadbay.plans.names import queries as names
from loadbay.plans.names import sql as names_sql
from loadbay.plans.orders import queries as orders
from loadbay.plans.orders import sql as orders_sql
from loadbay.plans.requests import queries as requests
from loadbay.plans.requests import sql as requests_sql
from loadbay.streaming import queries as streams
from loadbay.streaming import sql as streams_sql
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    custom_logic.user_filter_requests: examples_sql.MODIFIED_REQUESTS,
    custom_logic.user_flat_map_order_dishes: examples_sql.EXPLODED_DISHES,
    custom_logic.user_map_order_lines: examples_sql.NORMALIZED_LINES,
    custom_logic.user_reduce_name_groups: examples_sql.NAME_SUMS_AND_MEDIANS,
    custom_logic.user_tagged_request_outputs: examples_sql.REQUEST_QUALITY_TAGS,
    names.approx_frequent_names: names_sql.FREQUENT_NAMES,
    names.collect_counts_by_name: names_sql.COUNT_LISTS,
    names.copy_and_summarize_names: names_sql.GENDER_TOTALS_AND_ROWS,
    names.daily_load_summary: names_sql.DAILY_LOADS,
    names.drop_incomplete_names: names_sql.COMPLETE_NAMES,
    names.duplicate_name_files: names_sql.DUPLICATE_FILES,
    names.export_names_csv: names_sql.ALL_NAMES,
    names.name_gender_split: names_sql.GENDER_SPLIT,
    names.name_rank_by_year: names_sql.YEARLY_RANKS,
    names.reconcile_load_audit: names_sql.AUDIT_RECONCILIATION,
    names.recover_quoted_names: names_sql.RECOVERED_NAMES,
    names.refresh_name_totals: names_sql.COMBINED_NAME_TOTALS,
    names.replace_resent_name_files: names_sql.NAMES_FROM_LATEST_FILES,
    names.top_names_by_gender: names_sql.TOP_NAMES,
    names.validate_name_lines: names_sql.TAGGED_LINES,
    names.withdraw_name_files: names_sql.NAMES_AND_AUDIT_AFTER_WITHDRAWALS,
    orders.append_orders_to_history: orders_sql.ROWS_BEFORE_AND_AFTER,
    orders.compact_order_history: orders_sql.MONTHLY_ROWS,
    orders.conform_order_types: orders_sql.TYPED_ORDERS,
    orders.customer_cohort_retention: orders_sql.COHORT_RETENTION,
    orders.customer_order_summary: orders_sql.CUSTOMER_SUMMARY,
    orders.dedupe_order_history: orders_sql.DISTINCT_STORED_ORDERS,
    orders.frequent_dish_sets: orders_sql.FREQUENT_DISH_SETS,
    orders.late_order_arrivals: orders_sql.LATE_ARRIVALS,
    orders.order_feed_gaps: orders_sql.FEED_GAPS,
    orders.order_file_audit: orders_sql.FILE_AUDIT,
    orders.order_route_counts: orders_sql.ROUTE_COUNTS,
    orders.order_status_transitions: orders_sql.STATUS_TRANSITIONS,
    orders.order_totals_cube: orders_sql.TOTALS_CUBE,
    orders.repair_spilled_feedback: orders_sql.REPAIRED_ORDERS,
    orders.restaurant_daily_revenue: orders_sql.DAILY_REVENUE,
    orders.restaurant_scorecard: orders_sql.SCORECARD,
    orders.rewrite_clean_order_lines: orders_sql.CLEAN_LINES,
    orders.strict_order_file_load: orders_sql.FILE_OUTCOMES,
    orders.top_dishes_per_restaurant: orders_sql.TOP_DISHES,
    orders.upsert_orders: orders_sql.UPSERTED_ORDERS,
    requests.export_request_corrections: requests_sql.CORRECTIONS_BEFORE_WATERMARK,
    requests.export_requests_by_month: requests_sql.MONTHLY_MANIFEST,
    requests.export_requests_since_cutoff: requests_sql.REQUESTS_SINCE_CUTOFF,
    requests.export_requests_since_last_run: requests_sql.NEXT_TWO_EXTRACTS,
    requests.nearby_duplicate_requests: requests_sql.NEARBY_REQUEST_PAIRS,
    requests.parameterized_request_sql: requests_sql.CLOSED_BY_CHANNEL,
    requests.profile_service_requests: requests_sql.COLUMN_PROFILE,
    requests.request_daily_backlog: requests_sql.DAILY_BACKLOG,
    requests.request_field_changes: requests_sql.FIELD_CHANGES,
    requests.request_hotspots: requests_sql.HOTSPOTS,
    requests.request_resolution_times: requests_sql.RESOLUTION_TIMES,
    requests.request_status_history: requests_sql.STATUS_PERIODS,
    requests.requests_feed_to_extract: requests_sql.PUBLISHED_LATEST_REQUESTS,
    requests.requests_since_zoned_cutoffs: requests_sql.CUTOFFS_BY_TIME_ZONE,
    requests.upsert_service_requests: requests_sql.UPSERTED_REQUESTS,
    single_steps.births_by_gender: examples_sql.BIRTHS_BY_GENDER,
    single_steps.copied_names: names_sql.ALL_NAMES,
    single_steps.delivered_history: examples_sql.DELIVERED_HISTORY,
    single_steps.extended_audit_trail: examples_sql.EXTENDED_AUDIT_TRAIL,
    single_steps.gender_and_count: examples_sql.GENDER_AND_COUNT,
    single_steps.history_route_counts: examples_sql.HISTORY_ROUTE_COUNTS,
    single_steps.items_without_last_colon: examples_sql.ITEMS_WITHOUT_TRAILING_COLON,
    single_steps.largest_counts: examples_sql.LARGEST_COUNTS,
    single_steps.lines_with_constant: examples_sql.LINES_WITH_CONSTANT,
    single_steps.lines_without_stray_characters: examples_sql.LINES_WITHOUT_UNWANTED_CHARACTERS,
    single_steps.lowercased_lines: examples_sql.LOWERCASED_LINES,
    single_steps.name_file_counts: examples_sql.NAME_FILE_COUNTS,
    single_steps.tagged_name_lines: names_sql.TAGGED_LINES,
    single_steps.name_row_count: examples_sql.NAME_ROW_COUNT,
    single_steps.named_totals: examples_sql.BIRTHS_BY_GENDER,
    single_steps.raw_order_fields: examples_sql.RAW_ORDER_FIELDS,
    single_steps.raw_statuses: examples_sql.RAW_STATUSES,
    single_steps.recent_requests: requests_sql.REQUESTS_SINCE_CUTOFF,
    single_steps.stored_names: names_sql.ALL_NAMES,
    single_steps.stored_orders_as_lines: examples_sql.STORED_ORDERS_AS_LINES,
    single_steps.typed_name_lines: examples_sql.TYPED_NAME_LINES,
    single_steps.undelivered_history: examples_sql.UNDELIVERED_HISTORY,
    streams.stream_audited_names_load: streams_sql.LOADED_FILES,
    streams.stream_clean_and_route_orders: streams_sql.ROUTED_ORDERS,
    streams.stream_dedupe_orders: streams_sql.DISTINCT_ORDERS,
    streams.stream_export_new_requests: streams_sql.DISTINCT_NEW_REQUESTS,
    streams.stream_gender_totals: streams_sql.GENDER_TOTALS,
    streams.stream_hourly_order_counts: streams_sql.HOURLY_COUNTS,
    streams.stream_upsert_requests: streams_sql.CURRENT_REQUESTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)
