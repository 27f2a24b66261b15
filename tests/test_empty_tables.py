"""Jobs over tables without rows return no rows, whatever they fit or merge."""

import pytest
from helpers import write_table

from quarry.plans import events, graphs, itemsets, ratings
from quarry.sources.tables import SCHEMAS

JOBS = [
    events.parsed_event_table, events.event_stats_incremental_merge, events.event_variant_comparison_job,
    itemsets.approx_frequent_items, itemsets.basket_recommendations_job,
    ratings.rating_cells_merge, ratings.als_factorisation_job, ratings.als_factor_tables, ratings.uv_decomposition_job,
    ratings.uv_factor_tables, ratings.uv_predicted_ratings, ratings.uv_top_recommendations,
    graphs.pagerank_scores_job, graphs.fiedler_vector, graphs.fiedler_vector_normalized, graphs.spectral_bisection,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_table(spark, folder, name, [])
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows_in_no_rows_out(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_model_comparison_without_ratings(spark, empty_dir):
    got = ratings.rating_model_comparison_job(spark, empty_dir, als_ranks=(2,), penalties=(0.01,), uv_ranks=(2,), iterations=1)
    assert [(r.model, r.train_rmse, r.test_cells, r.test_rmse) for r in got.orderBy("model").collect()] == [
        ("als", None, 0, None), ("uv", None, 0, None)]
