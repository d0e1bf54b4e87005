import pytest

from forgelake.functions.sql import leading_date_sql
from forgelake.gold.sql import leaderboard_sql
from forgelake.plans import medallion, sql
from forgelake.plans.jobs import account_purge, medallion_increment, medallion_run
from forgelake.plans.purge import purge_log
from forgelake.silver.sql import SILVER_JSON_EXPORT
from forgelake.sources.lake import ValidationError
from forgelake.sources.tables import Table
from tests.brute_force import try_decompress
from tests.samples import at, event, make_bronze_lines, make_timestamp, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    run_duckdb_query,
    collect_rows,
)

OVERVIEW_SQL = f"""
WITH events AS ({SILVER_JSON_EXPORT})
SELECT 'clean_events' AS report, NULL::VARCHAR AS label, count(*)::DOUBLE AS value FROM events
UNION ALL SELECT 'fact_events', NULL, count(*) FROM events
UNION ALL SELECT 'dim_actor', NULL, count(DISTINCT [actor_id]) FROM events
UNION ALL SELECT 'dim_repo', NULL, count(DISTINCT [repo_id]) FROM events
UNION ALL SELECT 'events_per_day', ({leading_date_sql("event_time")})::VARCHAR, count(*) FROM events GROUP BY 2
UNION ALL SELECT 'events_by_visibility', is_public::VARCHAR, count(*) FROM events GROUP BY 2
UNION ALL SELECT 'events_per_type', event_type, count(DISTINCT event_id) FROM events GROUP BY 2
UNION ALL SELECT 'top_actors', actor_login, total_eventos FROM ({leaderboard_sql("actor_login", "events")})
UNION ALL SELECT 'top_repos', repo_name, total_eventos FROM ({leaderboard_sql("repo_name", "events")})
UNION ALL SELECT 'avg_commits_per_push', NULL, avg(num_commits) FROM events WHERE event_type = 'PushEvent'
"""


def compute_expected_overview(data_dir, output_dir):
    """Decompress the archives in Python and aggregate their lines in DuckDB."""
    downloads = run_duckdb_query(
        """SELECT file_name, content FROM landing_archives
           WHERE file_name IN (SELECT string_split(url, '/')[-1] FROM download_manifest) ORDER BY fetch_id""",
        data_dir,
    )
    files = {
        name: data.decode().split("\n")
        for name, content in downloads
        if (data := try_decompress(content)) is not None
    }
    return run_duckdb_query(
        OVERVIEW_SQL, write_tables(output_dir, bronze_lines=make_bronze_lines(files))
    )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_full_run_matches_reference_implementation(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    assert_rows(
        medallion_run(spark, data_dir), compute_expected_overview(data_dir, tmp_path)
    )


def test_interrupted_run_resumes_at_first_incomplete_layer(
    spark, lake, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(**tables):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "validate_star_schema", raise_interrupted)
        medallion_run(spark, awkward_dir, lake)
    completed_mtimes = [
        get_file_mtimes(lake.bronze),
        get_file_mtimes(lake.silver / "clean_events"),
    ]
    assert not get_file_mtimes(lake.gold)

    assert_rows(
        medallion_run(spark, awkward_dir, lake),
        compute_expected_overview(awkward_dir, tmp_path / "expected"),
    )
    assert [
        get_file_mtimes(lake.bronze),
        get_file_mtimes(lake.silver / "clean_events"),
    ] == completed_mtimes


def test_new_downloads_trigger_rebuild_after_completed_run(
    spark, lake, empty_dir, awkward_dir, tmp_path
):
    assert ("clean_events", None, 0.0) in collect_rows(
        medallion_run(spark, empty_dir, lake)
    )
    assert_rows(
        medallion_run(spark, awkward_dir, lake),
        compute_expected_overview(awkward_dir, tmp_path / "expected"),
    )


@pytest.mark.parametrize(
    ("facts", "actors", "complaint"),
    [
        ([(None, 1, 1), (None, 1, 1)], [1], "repeated event ids"),
        ([("a", None, 1)], [1], "actor_id"),
        ([("a", 1, 1)], [1, 1], "actor_id"),
        ([("a", 1, 2)], [1], "repo_id"),
    ],
)
def test_inconsistent_star_schema_fails_validation(spark, facts, actors, complaint):
    with pytest.raises(ValidationError, match=complaint):
        medallion.validate_star_schema(
            spark.createDataFrame(
                facts, "event_id string, actor_id long, repo_id long"
            ),
            spark.createDataFrame([(actor,) for actor in actors], "actor_id long"),
            spark.createDataFrame([(1,)], "repo_id long"),
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (medallion_increment, sql.MEDALLION_INCREMENT),
        (account_purge, sql.ACCOUNT_PURGE),
    ],
    ids=["increment", "purge"],
)
def test_multi_layer_update_is_resumable_and_idempotent(
    spark, lake, tmp_path, monkeypatch, job, statement
):
    existing_events = [
        event(at()),
        event(at(days=1), id="moved", actor=2, login="Bot"),
        event(at(days=2), actor=2, login="new"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_events=[
            *existing_events,
            *(event(at(days=2), actor=None, login=login) for login in ("bot", "new")),
        ],
        incoming_events=[event(at(days=3), id="moved", actor=3, repo=2)],
        login_labels=[
            {"login": "bot", "is_automated": True, "labelled_at": make_timestamp()}
        ],
    )

    def raise_interrupted(self, df, days):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_save_days", raise_interrupted)
        job(spark, data_dir, lake)
    unaffected_partition = lake.silver / "clean_events" / "event_date=2025-01-01"
    partition_mtimes = get_file_mtimes(unaffected_partition)
    assert_matches_sql(job(spark, data_dir, lake), statement, data_dir)
    completed_mtimes = [get_file_mtimes(lake.silver), get_file_mtimes(lake.gold)]
    assert_matches_sql(job(spark, data_dir, lake), statement, data_dir)
    assert [
        get_file_mtimes(lake.silver),
        get_file_mtimes(lake.gold),
    ] == completed_mtimes and get_file_mtimes(unaffected_partition) == partition_mtimes
    if job is account_purge:
        assert_rows(purge_log(lake).drop("silver_version"), [(2, 2), (None, 1)])
