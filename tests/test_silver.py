import json
from datetime import date
from itertools import combinations
from pathlib import Path

import pytest

from forgelake.gold import jobs as gold_jobs
from forgelake.gold import sql as gold_sql
from forgelake.gold import summaries
from forgelake.gold.daily_counts import DailyCounts
from forgelake.silver import cleaning, jobs, sql
from forgelake.silver.by_day import clean_by_day
from forgelake.silver.loads import load_events
from forgelake.silver.name_history import repo_name_history
from forgelake.silver.storage import (
    to_silver_schema,
    events_table,
    export_bronze_as_json,
    export_json,
    write_clean_events,
    read_silver_events,
)
from forgelake.sources.inputs import read_input
from forgelake.sources.lake import ValidationError
from forgelake.sources.tables import Table
from tests.samples import (
    at,
    build_clean_df,
    commit,
    event,
    make_timestamp,
    make_raw_events_df,
    build_timestamped_df,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, get_file_mtimes, collect_rows


@pytest.fixture
def correction_dir(spark, tmp_path):
    """Write inputs whose incremental load moves the only January 16 event to January 20 and leaves January 15 unchanged."""
    existing_events = [
        event(at(days=14), id="calm"),
        event(at(days=15), id="moved"),
        event("undated", id=None),
    ]
    incoming_events = [
        event(at(days=19), id="moved"),
        event(at(days=19), id="new"),
        event(at(days=19), id=None),
    ]
    return write_tables(
        tmp_path / "data", raw_events=existing_events, incoming_events=incoming_events
    )


@pytest.fixture
def stop_while_publishing(monkeypatch):
    """Return a helper that runs a job and interrupts it just before it overwrites partitions of the named table."""

    def run_with_interruption(table_name, job):
        original_save = Table._save

        def save_or_interrupt(self, df, replace_all):
            if self.location.name == table_name and not replace_all:
                raise InterruptedError
            original_save(self, df, replace_all)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_save", save_or_interrupt)
            job()

    return run_with_interruption


def test_deduplication_prefers_records_with_a_timestamp(spark):
    events = [
        event(None, id="1"),
        event(at(5), id="1", login="Ada "),
        event(at(9), id="1"),
        event(None, id="2"),
    ]
    cleaned_df = build_clean_df(spark, events).select(
        "event_time", "actor_login", "actor_display_login"
    )
    assert_rows(cleaned_df, [(at(5), "ada ", "Ada ")])


@pytest.mark.parametrize("slice_rows", [3, 10_000])
def test_clean_by_day_deduplicates_consistently_across_days_slices_and_skewed_keys(
    spark, awkward_dir, slice_rows
):
    times = [at(days=2), at(5), at(5), "", "undated", "2025-02-30T00:00:00Z", None]
    duplicate_events = [
        event(time, id=f"pair {i}")
        for i, pair in enumerate(combinations(times, 2))
        for time in pair
    ]
    skewed_events = [
        event(at(days=i % 3), id=key, actor=i)
        for key in ("hot", None)
        for i in range(50)
    ]
    raw_df = read_input(spark, awkward_dir, "raw_events").union(
        make_raw_events_df(spark, duplicate_events + skewed_events)
    )
    expected_df = to_silver_schema(cleaning.clean(raw_df))
    assert_rows(
        clean_by_day(raw_df, slice_rows).select(*expected_df.columns),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("one_shuffle", [False, True])
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_write_clean_events_matches_sql_with_either_shuffle_strategy(
    request, spark, lake, data, one_shuffle
):
    data_dir = request.getfixturevalue(data)
    silver_df = write_clean_events(
        lake, read_input(spark, data_dir, "raw_events"), one_shuffle
    )
    assert_matches_sql(cleaning.overview(silver_df), sql.CLEAN_EVENTS, data_dir)


def test_cleaning_is_unaffected_by_row_order_and_duplicates(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "raw_events")
    for df in (raw_df, raw_df.drop("source_file", "line_no")):
        expected_df = cleaning.clean(df).select(*cleaning.SILVER_FIELDS)
        actual_df = cleaning.clean(df.union(df).repartition(7)).select(
            *cleaning.SILVER_FIELDS
        )
        assert_rows(actual_df, collect_rows(expected_df))


@pytest.mark.parametrize(
    "columns",
    [
        [],
        ["actor_id"],
        ["repo_id"],
        ["event_type", "actor_id"],
        ["push_id"],
        ["is_public"],
        ["action"],
    ],
)
def test_column_pruning_does_not_affect_deduplication(spark, awkward_dir, columns):
    raw_df = read_input(spark, awkward_dir, "raw_events")
    for df in (raw_df, raw_df.drop("source_file", "line_no")):
        expected_df = cleaning.clean(df).select("event_id", "event_time", *columns)
        assert_rows(cleaning.clean(df, columns), collect_rows(expected_df))


def test_silver_table_preserves_commits_and_feeds_gold(spark, lake, awkward_dir):
    jobs.clean_events(spark, awkward_dir, lake)
    columns = list(cleaning.SILVER_FIELDS)
    assert_rows(
        read_silver_events(lake).select(columns),
        collect_rows(load_events(spark, awkward_dir).select(columns)),
    )
    assert (events_table(lake).location / "event_date=2025-01-14").exists()
    assert_matches_sql(
        summaries.avg_commits_per_push(read_silver_events(lake)),
        gold_sql.AVG_COMMITS_PER_PUSH,
        awkward_dir,
    )


def test_json_export_nests_commits_and_distinguishes_null_from_empty(
    spark, lake, spread_out
):
    events = [
        event(commits=[commit("a", message="two\nlines")]),
        event(name="", commits=[]),
        event(name=None),
    ]
    target = lake.silver / "export"
    export_json(build_clean_df(spark, [event() for _ in range(20)]), target)
    exported_df = cleaning.overview(
        export_json(build_clean_df(spark, events), target, single_file=True)
    )
    assert_rows(
        exported_df.select("repo_name", "num_commits"),
        [("org/app", 1), ("", 0), (None, None)],
    )
    (output_file,) = get_file_mtimes(target)
    records = [
        json.loads(line)
        for line in Path(target.path, output_file).read_text().splitlines()
    ]
    assert [
        record["commits"][0]["message"] for record in records if record.get("commits")
    ] == ["two\nlines"]


def test_json_export_rejects_target_inside_source_directory(lake):
    with pytest.raises(ValueError):
        export_bronze_as_json(lake.bronze, lake.bronze / "export")


def test_reverting_to_a_previous_repo_name_creates_a_new_version(spark, spread_out):
    names = ["o/a"] * 40 + ["O/A", "o/b", None] + ["o/a"] * 40
    history_df = repo_name_history(
        build_timestamped_df(
            spark, [event(at(second), name=name) for second, name in enumerate(names)]
        )
    )
    expected = [
        (1, 1, "o/a", make_timestamp(0), make_timestamp(41), False, 41),
        (1, 2, "o/b", make_timestamp(41), make_timestamp(43), False, 1),
        (1, 3, "o/a", make_timestamp(43), None, True, 40),
    ]
    assert_rows(history_df, expected)


def test_merge_removes_stale_records_and_skips_unaffected_partitions(
    spark, lake, correction_dir
):
    jobs.clean_events(spark, correction_dir, lake)
    unaffected_partition = events_table(lake).location / "event_date=2025-01-15"
    mtimes_before = get_file_mtimes(unaffected_partition)
    assert_matches_sql(
        jobs.silver_merge(spark, correction_dir, lake), sql.SILVER_MERGE, correction_dir
    )
    assert get_file_mtimes(unaffected_partition) == mtimes_before

    merged_rows = collect_rows(events_table(lake).read())
    jobs.silver_merge(spark, correction_dir, lake)
    assert_rows(events_table(lake).read(), merged_rows)


def test_reports_include_loads_merged_into_silver(spark, lake, correction_dir):
    jobs.silver_merge(spark, correction_dir, lake)
    counts_df = gold_jobs.events_per_day(spark, correction_dir, lake)
    assert_rows(counts_df, [(date(2025, 1, 15), 1), (date(2025, 1, 20), 3)])


def test_interrupted_merge_recovers_on_rerun(
    spark, lake, correction_dir, stop_while_publishing
):
    stop_while_publishing(
        "clean_events", lambda: jobs.silver_merge(spark, correction_dir, lake)
    )
    with pytest.raises(ValidationError, match="unfinished"):
        gold_jobs.events_per_day(spark, correction_dir, lake)
    assert_matches_sql(
        jobs.silver_merge(spark, correction_dir, lake), sql.SILVER_MERGE, correction_dir
    )


def test_backfill_rewrites_only_its_date_range_and_recovers_from_interruption(
    spark, lake, correction_dir, stop_while_publishing
):
    def run_backfill():
        return jobs.silver_backfill(
            spark, correction_dir, lake, date(2025, 1, 16), date(2025, 1, 20)
        )

    stop_while_publishing("clean_events", run_backfill)
    unaffected_partition = lake.silver / "clean_events" / "event_date=2025-01-15"
    mtimes_before = get_file_mtimes(unaffected_partition)
    for _ in range(2):
        counts_df = run_backfill().selectExpr(
            "day(event_date)", "events_after", "in_range"
        )
        assert_rows(counts_df, [(15, 1, False), (16, 1, True), (20, 2, True)])
    assert get_file_mtimes(unaffected_partition) == mtimes_before
    assert (date(2025, 1, 20), 2) in collect_rows(
        gold_jobs.events_per_day(spark, correction_dir, lake)
    )


def test_dim_actor_upsert_is_idempotent(spark, lake, awkward_dir):
    first_run_rows = collect_rows(jobs.dim_actor_upsert(spark, awkward_dir, lake))
    assert_rows(
        jobs.dim_actor_upsert(spark, awkward_dir, lake),
        [(*row[:-1], "kept") for row in first_run_rows],
    )
    dim_actor_df = Table(lake.silver / "dim_actor").read()
    assert_rows(
        dim_actor_df.dropna(subset=["actor_id", "last_seen"]),
        [row[:-1] for row in first_run_rows],
    )
    assert dim_actor_df.filter("actor_id IS NULL").count() == 1


@pytest.mark.parametrize("stopped_at", ["daily_counts", "counted_events"])
def test_daily_counts_match_full_recount_after_interruption_and_reruns(
    spark, lake, correction_dir, stop_while_publishing, stopped_at
):
    stop_while_publishing(
        stopped_at, lambda: gold_jobs.gold_daily_refresh(spark, correction_dir, lake)
    )
    unaffected_partition = lake.gold / "daily_counts" / "fecha=2025-01-15"
    mtimes_before = get_file_mtimes(unaffected_partition)
    for _ in range(2):
        counts_df = gold_jobs.gold_daily_refresh(spark, correction_dir, lake).filter(
            "total_eventos > 0"
        )
        assert_rows(
            counts_df.selectExpr("day(fecha)", "total_eventos"), [(15, 1), (20, 3)]
        )
    assert get_file_mtimes(unaffected_partition) == mtimes_before


def test_daily_refresh_applies_correction_already_merged_into_silver(
    spark, lake, correction_dir
):
    DailyCounts(lake).rebuild(load_events(spark, correction_dir))
    jobs.silver_merge(spark, correction_dir, lake)
    refreshed_df = gold_jobs.gold_daily_refresh(spark, correction_dir, lake)
    assert_matches_sql(refreshed_df, gold_sql.GOLD_DAILY_REFRESH, correction_dir)


def test_daily_refresh_and_actor_upsert_apply_load_already_merged_into_silver(
    spark, lake, sample_dir
):
    jobs.dim_actor(spark, sample_dir, lake)
    jobs.silver_merge(spark, sample_dir, lake)
    assert_matches_sql(
        gold_jobs.gold_daily_refresh(spark, sample_dir, lake),
        gold_sql.GOLD_DAILY_REFRESH,
        sample_dir,
    )
    assert_matches_sql(
        jobs.dim_actor_upsert(spark, sample_dir, lake), sql.DIM_ACTOR_UPSERT, sample_dir
    )
