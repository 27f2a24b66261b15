"""Each query with reference SQL must return the same rows as DuckDB running
that SQL over the same small tables."""

import pytest

from quarry.plans import clustering, events, graphs, itemsets, ratings
from quarry.streaming import jobs as streaming
from comparison import diff, duck_rows, duckdb_views, spark_rows

CASES = {
    "event_sum_average_job": (events.event_sum_average_job, events.EVENT_SUM_AVERAGE_SQL),
    "event_count_rounded_average_job": (events.event_count_rounded_average_job,
                                        events.EVENT_COUNT_ROUNDED_AVERAGE_SQL),
    "event_line_quarantine": (events.event_line_quarantine, events.EVENT_LINE_QUARANTINE_SQL),
    "event_key_cleaning": (events.event_key_cleaning, events.EVENT_KEY_CLEANING_SQL),
    "event_key_variants": (events.event_key_variants, events.EVENT_KEY_VARIANTS_SQL),
    "event_sum_average_dedup": (events.event_sum_average_dedup, events.EVENT_SUM_AVERAGE_DEDUP_SQL),
    "event_variant_comparison_job": (events.event_variant_comparison_job, events.EVENT_VARIANT_COMPARISON_SQL),
    "top_event_keys": (events.top_event_keys, events.TOP_EVENT_KEYS_SQL),
    "event_daily_rollup": (events.event_daily_rollup, events.EVENT_DAILY_ROLLUP_SQL),
    "late_event_report": (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    "parsed_event_table": (events.parsed_event_table, events.PARSED_EVENT_TABLE_SQL),
    "event_stats_incremental_merge": (events.event_stats_incremental_merge,
                                      events.EVENT_STATS_INCREMENTAL_MERGE_SQL),
    "event_stats_streaming": (streaming.event_stats_streaming, events.EVENT_STATS_STREAMING_SQL),
    "event_hourly_windows_streaming": (streaming.event_hourly_windows_streaming,
                                       events.EVENT_HOURLY_WINDOWS_STREAMING_SQL),
    "clean_baskets": (itemsets.clean_baskets, itemsets.CLEAN_BASKETS_SQL),
    "basket_size_distribution": (itemsets.basket_size_distribution, itemsets.BASKET_SIZE_DISTRIBUTION_SQL),
    "frequent_items": (itemsets.frequent_items, itemsets.FREQUENT_ITEMS_SQL),
    "all_pair_counts": (itemsets.all_pair_counts, itemsets.ALL_PAIR_COUNTS_SQL),
    "pcy_bucket_counts": (itemsets.pcy_bucket_counts, itemsets.PCY_BUCKET_COUNTS_SQL),
    "pcy_frequent_bucket_rate": (itemsets.pcy_frequent_bucket_rate, itemsets.PCY_FREQUENT_BUCKET_RATE_SQL),
    "pcy_frequent_pairs_job": (itemsets.pcy_frequent_pairs_job, itemsets.PCY_FREQUENT_PAIRS_JOB_SQL),
    "streaming_frequent_items": (streaming.streaming_frequent_items, itemsets.STREAMING_FREQUENT_ITEMS_SQL),
    "distinct_links": (graphs.distinct_links, graphs.DISTINCT_LINKS_SQL),
    "link_adjacency_lists": (graphs.link_adjacency_lists, graphs.LINK_ADJACENCY_LISTS_SQL),
    "link_degree_profile": (graphs.link_degree_profile, graphs.LINK_DEGREE_PROFILE_SQL),
    "hits_scores_job": (graphs.hits_scores_job, graphs.HITS_SCORES_JOB_SQL),
    "pagerank_scores_job": (graphs.pagerank_scores_job, graphs.PAGERANK_SCORES_JOB_SQL),
    "friend_graph_laplacian": (graphs.friend_graph_laplacian, graphs.FRIEND_GRAPH_LAPLACIAN_SQL),
    "friend_graph_minus_connectors": (graphs.friend_graph_minus_connectors,
                                      graphs.FRIEND_GRAPH_MINUS_CONNECTORS_SQL),
    "rating_matrix_cells": (ratings.rating_matrix_cells, ratings.RATING_MATRIX_CELLS_SQL),
    "rating_row_quarantine": (ratings.rating_row_quarantine, ratings.RATING_ROW_QUARANTINE_SQL),
    "rating_cells_merge": (ratings.rating_cells_merge, ratings.RATING_CELLS_MERGE_SQL),
    "item_similarity_job": (ratings.item_similarity_job, ratings.ITEM_SIMILARITY_SQL),
    "initial_factors": (ratings.initial_factors, ratings.INITIAL_FACTORS_SQL),
    "uv_user_coordinate_update": (ratings.uv_user_coordinate_update, ratings.UV_USER_COORDINATE_UPDATE_SQL),
    "uv_item_coordinate_update": (ratings.uv_item_coordinate_update, ratings.UV_ITEM_COORDINATE_UPDATE_SQL),
    "sample_pair_distances": (clustering.sample_pair_distances, clustering.SAMPLE_PAIR_DISTANCES_SQL),
}


@pytest.fixture(scope="module")
def duck(small_dir):
    return duckdb_views(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, small_dir, duck, name):
    query, sql = CASES[name]
    assert diff(spark_rows(query(spark, small_dir)), duck_rows(duck, sql), digits=8) is None
