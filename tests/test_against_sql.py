"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

import pytest

from eventide.plans import backfill, baskets, catalog, orders, profiles, purchases, streams, ticks, timed, words
from tests.helpers import assert_same, duck

CASES = [
    (purchases.parse_purchase_lines, purchases.PARSED_PURCHASES_SQL),
    (purchases.bad_purchase_lines, purchases.BAD_PURCHASES_SQL),
    (purchases.unknown_product_lines, purchases.UNKNOWN_PRODUCTS_SQL),
    (purchases.enriched_purchases, purchases.ENRICHED_PURCHASES_SQL),
    (purchases.user_attribute_histogram, purchases.USER_ATTRIBUTE_HISTOGRAM_SQL),
    (purchases.arrival_window_counts, purchases.ARRIVAL_WINDOW_COUNTS_SQL),
    (purchases.user_preference_features, purchases.USER_PREFERENCE_FEATURES_SQL),
    (purchases.anonymous_window_histograms, purchases.ANONYMOUS_WINDOW_HISTOGRAMS_SQL),
    (purchases.user_preference_store, purchases.USER_PREFERENCE_STORE_SQL),
    (timed.parse_timed_lines, timed.PARSE_TIMED_SQL),
    (timed.bad_timed_lines, timed.BAD_TIMED_SQL),
    (timed.timed_local_time, timed.TIMED_LOCAL_TIME_SQL),
    (timed.timed_tumbling_counts, timed.TUMBLING_COUNTS_SQL),
    (timed.timed_sliding_counts, timed.SLIDING_COUNTS_SQL),
    (timed.arrival_sliding_counts, timed.ARRIVAL_SLIDING_SQL),
    (timed.timed_session_counts, timed.SESSION_COUNTS_SQL),
    (timed.event_time_sessions, timed.EVENT_TIME_SESSIONS_SQL),
    (timed.timed_late_lines, timed.LATE_LINES_SQL),
    (timed.timed_late_counts, timed.LATE_COUNTS_SQL),
    (timed.timed_tumbling_watermark, timed.TUMBLING_WATERMARK_SQL),
    (timed.timed_count_windows, timed.COUNT_WINDOWS_SQL),
    (timed.timed_global_triples, timed.GLOBAL_TRIPLES_SQL),
    (timed.multi_horizon_counts, timed.MULTI_HORIZON_SQL),
    (timed.union_window_streams, timed.UNION_WINDOW_STREAMS_SQL),
    (timed.complete_horizon_rows, timed.MULTI_HORIZON_SQL),
    (timed.collect_by_tag, timed.COLLECT_BY_TAG_SQL),
    (timed.horizon_bundle_literal, timed.HORIZON_BUNDLE_LITERAL_SQL),
    (catalog.catalog_rejects, catalog.CATALOG_REJECTS_SQL),
    (timed.running_line_count, timed.RUNNING_LINE_COUNT_SQL),
    (timed.line_totals, timed.LINE_TOTALS_SQL),
    (orders.orders_per_user, orders.ORDERS_PER_USER_SQL),
    (orders.discard_sink_count, orders.DISCARD_SINK_COUNT_SQL),
    (words.word_rows_sql, words.WORD_ROWS_SQL),
    (words.word_sum_sql, words.WORD_SUM_SQL),
    (profiles.merge_profile_snapshots, profiles.MERGE_SNAPSHOTS_SQL),
    (profiles.encode_profile_features, profiles.ENCODE_FEATURES_SQL),
    (profiles.profile_refresh_merge, profiles.PROFILE_REFRESH_SQL),
    (catalog.catalog_load, catalog.CATALOG_LOAD_SQL),
    (catalog.catalog_to_dimension, catalog.CATALOG_TO_DIMENSION_SQL),
    (catalog.catalog_append_db, catalog.CATALOG_APPEND_DB_SQL),
    (catalog.product_snapshot, catalog.PRODUCT_SNAPSHOT_SQL),
    (catalog.product_dimension_json, catalog.PRODUCT_DIMENSION_JSON_SQL),
    (catalog.product_json_attributes, catalog.PRODUCT_JSON_ATTRIBUTES_SQL),
    (ticks.tick_event_time, ticks.TICK_EVENT_TIME_SQL),
    (ticks.tick_tumbling_sum, ticks.TICK_TUMBLING_SUM_SQL),
    (ticks.ms_session_sums, ticks.MS_SESSION_SUMS_SQL),
    (profiles.profile_refresh_publish, profiles.PROFILE_PUBLISH_SQL),
    (backfill.order_history_preferences, backfill.ORDER_HISTORY_SQL),
    (backfill.catalog_to_preferences, backfill.CATALOG_TO_PREFERENCES_SQL),
    (baskets.aisle_recommendations, baskets.AISLE_RECOMMENDATIONS_SQL),
    (baskets.brands_bought_together, baskets.BRANDS_TOGETHER_SQL),
    (backfill.preference_replay_unknown, backfill.PREFERENCE_REPLAY_SQL),
    (streams.stream_intake_report, streams.INTAKE_REPORT_SQL),
    (streams.table_as_stream, words.TABLE_AS_STREAM_SQL),
    (streams.stream_word_join, words.WORD_JOIN_SQL),
    (streams.word_join_append_folder, words.WORD_JOIN_APPEND_SQL),
    (streams.word_rows_stream, words.WORD_ROWS_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_scale(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(sql, small_dir))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(sql, odd_dir))


def test_catalog_rejects_cover_the_rest(spark, odd_dir):
    got = catalog.catalog_rejects(spark, odd_dir)
    assert_same(got.select("line_no", "value"), duck(catalog.CATALOG_REJECTED_LINES_SQL, odd_dir))
    assert got.where("reason IS NULL OR reason = ''").count() == 0
