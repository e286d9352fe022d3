"""Test each query against its plain SQL equivalent on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugefold.plain_sql import get_plain_sql
from gaugefold.queries import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()

# Approximate, model-based and iterative queries are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_series",
    "approx_arrival_delay",
    "approx_percentile_cascade",
    "clipped_baseline",
    "hourly_forecast",
    "joint_anomaly_scores",
    "level_shifts",
    "load_shape_clusters",
}
# The typical dataset has no concurrent outages among a project's instances. The edge-case ("odd")
# dataset uses different parameter IDs, so its service level report is tested separately.
EXPECTED_EMPTY_CASES = {("typical", "shared_silences"), ("odd", "service_level_report")}
CASES = [
    (dataset, query_name)
    for dataset in ("odd", "typical", "empty")
    for query_name in QUERIES
    if dataset == "empty" or query_name not in QUERIES_WITHOUT_SQL
]


@pytest.fixture(scope="module")
def results(request, spark, spark_abroad, folders):
    """Run the selected cases concurrently, since each is a series of small jobs that leaves cores idle."""

    def run_query(dataset, query_name):
        return QUERIES[query_name](
            spark_abroad if dataset == "odd" else spark, folders[dataset]
        ).toArrow()

    items = [item for item in request.session.items if "results" in item.fixturenames]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_service_level_report_matches_plain_sql_on_edge_case_data(
    spark_abroad, folders
):
    query = QUERIES["service_level_report"]
    sql = (
        get_plain_sql(query).replace("106", "1").replace("107", "2").replace("108", "9")
    )
    actual = query(
        spark_abroad, folders["odd"], rate_id=1, latency_id=2, error_id=9
    ).toArrow()
    assert actual["error_share"].null_count < actual.num_rows
    assert_same_rows(actual, run_sql(sql, folders["odd"]))
