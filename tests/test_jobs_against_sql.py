"""Check that every job with an equivalent SQL query matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.analytics import sql as analytics
from forgelake.bronze import sql as bronze
from forgelake.cli import discover_jobs
from forgelake.gold import sql as gold
from forgelake.graph import sql as graph
from forgelake.plans import sql as plans
from forgelake.quality import sql as quality
from forgelake.silver import sql as silver
from forgelake.sources.lake import Lake
from forgelake.sources.scratch import materialize
from forgelake.streaming import sql as streaming
from tests.samples import NO_COALESCE_OR_BROADCAST
from tests.support import assert_matches_sql

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans, bronze, silver, gold, quality, analytics, graph, streaming)
    for name in JOBS
    if hasattr(module, name.upper())
}

# Together, these jobs cover every column of the silver table.
SILVER_DOWNSTREAM_JOBS = (
    "fact_events",
    "fact_commits",
    "dim_actor",
    "activity_cube",
    "top_repos_per_day",
    "actor_streaks",
)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns a job's result for a given data directory fixture.

    A single job on such a small dataset leaves most cores idle, so the jobs for the selected tests are submitted up
    front to a thread pool, each with its own SparkSession.
    """

    def run_job(name, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return materialize(JOBS[name](session, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, data in ((case["name"], case["data"]) for case in selected_cases):
        spark_conf = NO_COALESCE_OR_BROADCAST if data == "awkward_dir" else {}
        futures[name, data] = pool.submit(
            run_job, name, request.getfixturevalue(data), spark_conf
        )
    yield lambda name, data: futures[name, data].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def cleaned_lake(spark, awkward_dir, tmp_path_factory):
    lake = Lake.at(spark, tmp_path_factory.mktemp("cleaned"))
    JOBS["clean_events"](spark, awkward_dir, lake)
    return lake


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_job_matches_sql_on_sample_and_multi_partition_edge_case_data(
    request, result_of, data, name
):
    assert_matches_sql(
        result_of(name, data), SQL_STATEMENTS[name], request.getfixturevalue(data)
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_tables(result_of, empty_dir, data, name):
    result_df = result_of(name, data)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, SQL_STATEMENTS[name], empty_dir)
    elif name == "medallion_run":
        assert {row.value for row in result_df.collect()} == {0.0, None}
    else:
        assert result_df.collect() == []


@pytest.mark.parametrize("name", SILVER_DOWNSTREAM_JOBS)
def test_job_reads_silver_table_without_raw_events(
    spark, cleaned_lake, awkward_dir, tmp_path, name
):
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path), cleaned_lake),
        SQL_STATEMENTS[name],
        awkward_dir,
    )
