import pytest

from forgelake.gold import jobs, sql, summaries
from forgelake.sources.tables import Table
from tests.samples import build_clean_df, commit, event
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    collect_rows,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_avg_commits_excludes_pushes_with_null_commits(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    pushes = [
        event(),
        event(commits=[]),
        event(commits=[commit("a")] * 2),
        event(kind="pushevent", commits=[None] * 9),
    ]
    assert_rows(summaries.avg_commits_per_push(build_clean_df(spark, pushes)), [(1.0,)])


def test_top_actors_breaks_ties_by_login_with_nulls_last(spark):
    events_df = build_clean_df(
        spark, [event(login=login) for login in [None, *"LKJIHGFEDCBA"]]
    )
    assert_rows(
        summaries.top_actors(events_df),
        [(login, 1, rank) for rank, login in enumerate("abcdefghij", 1)],
    )


def test_events_per_day_and_per_type_match_sql_row_order(
    spark, awkward_dir, spread_out
):
    assert collect_rows(jobs.events_per_day(spark, awkward_dir)) == run_duckdb_query(
        sql.EVENTS_PER_DAY, awkward_dir
    )
    assert collect_rows(jobs.events_per_type(spark, awkward_dir)) == run_duckdb_query(
        sql.EVENTS_PER_TYPE, awkward_dir
    )


def test_rerun_overwrites_gold_table(spark, lake, awkward_dir, sample_dir):
    jobs.top_repos(spark, awkward_dir, lake)
    jobs.top_repos(spark, sample_dir, lake)
    assert_matches_sql(Table(lake.gold / "top_repos").read(), sql.TOP_REPOS, sample_dir)
