import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from forgelake.bronze.sql import RECORDS
from forgelake.sources.inputs import input_path
from forgelake.sources.schemas import FORK, PULL_REQUEST
from forgelake.streaming import counters, entities, jobs, patterns, sql
from forgelake.streaming.feeds import stream_events
from forgelake.streaming.lateness import LateEventRouter
from forgelake.streaming.live_table import LiveTable
from forgelake.streaming.runner import StreamRunner
from tests.samples import make_arrow_table, at, event, make_timestamp
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    collect_rows,
)


@pytest.fixture
def runner(lake):
    return StreamRunner(lake.ops / "checkpoint")


@pytest.fixture
def deliver(lake):
    """Return a helper that writes events to a new Parquet file in the inbox and returns a stream over that directory."""
    inbox = lake.ops / "inbox"
    inbox.make_folder()

    def append_events(events):
        pq.write_table(
            make_arrow_table("raw_events", events),
            f"{inbox.path}/{inbox.count_matches('*')}.parquet",
        )
        return stream_events(inbox)

    return append_events


@pytest.mark.parametrize(
    ("maintain", "statement"),
    [
        (counters.hourly_counts, sql.STREAM_HOURLY_COUNTS),
        (counters.leaderboard, sql.STREAM_TOP_ACTORS),
        (counters.star_spikes, sql.STREAM_STAR_SPIKES),
        (entities.repo_dimension, sql.STREAM_DIM_REPO),
        (entities.ticket_states, sql.STREAM_TICKET_STATE),
        (patterns.push_bursts, sql.STREAM_PUSH_BURSTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_crash_between_write_and_checkpoint_commit_causes_no_data_loss_or_duplicates(
    lake, runner, deliver, awkward_dir, monkeypatch, maintain, statement
):
    events = pq.read_table(input_path(awkward_dir, "raw_events")).to_pylist()
    random.Random(5).shuffle(events)
    target = lake.gold / "live"
    original_store = LiveTable.store

    def store_and_crash(self, df, batch_id):
        original_store(self, df, batch_id)
        raise RuntimeError("crash made up for the test")

    maintain(deliver(events[:600]), target, runner)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "store", store_and_crash)
        maintain(deliver(events[400:1_000]), target, runner)
    assert_matches_sql(
        maintain(deliver(events[900:] + events[:100]), target, runner),
        statement,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("memory", "times_counted"), [("1 hour", 1), ("1 millisecond", 2)]
)
def test_deduplication_state_expires_without_dropping_late_events(
    lake, deliver, memory, times_counted
):
    runner = StreamRunner(lake.ops / "checkpoint", memory=memory)
    duplicate_event = event(at(days=30))
    for events in (
        [duplicate_event, duplicate_event],
        [event(at())],
        [duplicate_event],
    ):
        counts_df = counters.hourly_counts(deliver(events), lake.gold / "live", runner)
    assert_rows(
        counts_df.drop("event_type"),
        [(make_timestamp(), 1), (make_timestamp(days=30), times_counted)],
    )


def test_late_push_merges_two_bursts(lake, runner, deliver):
    def process_pushes(*seconds):
        return patterns.push_bursts(
            deliver([event(at(second)) for second in seconds]),
            lake.gold / "bursts",
            runner,
        )

    assert process_pushes(600, 1_800, 2_401).count() == 3
    assert_rows(
        process_pushes(1_200, 0),
        [
            (1, make_timestamp(0), make_timestamp(1_800), 4),
            (1, make_timestamp(2_401), make_timestamp(2_401), 1),
        ],
    )


def test_pull_request_joins_late_arriving_fork_across_restarts(lake, runner, deliver):
    def process_events(events):
        return patterns.forks_with_pull_requests(
            deliver(events), lake.gold / "matches", runner
        ).select("delay_seconds")

    pr_opened_events = [
        event(at(second), PULL_REQUEST, action="opened")
        for second in (9, 10, 86_410, 86_411)
    ]
    assert_rows(process_events(pr_opened_events), [])
    assert_rows(process_events([event(at(10), FORK)]), [(0,), (86_400,)])
    assert_rows(
        process_events([event(at(10), FORK), *pr_opened_events]), [(0,), (86_400,)]
    )


@pytest.mark.parametrize("batches", [1, 6])
def test_late_routing_is_independent_of_batch_size(spark, awkward_dir, batches):
    late_df = jobs.stream_late_routing(spark, awkward_dir, batches=batches)
    assert_matches_sql(late_df, sql.STREAM_LATE_ROUTING, awkward_dir)


def test_records_are_routed_exactly_once_despite_split_hours_duplicates_and_a_crash(
    lake, runner, deliver, monkeypatch
):
    router = LateEventRouter(lake.silver / "routed", lake.ops / "hours")
    original_route = LateEventRouter._route
    first_event = event(at(7_201), id="first")
    late_event, on_time_event = (
        event(at(i), id=event_id, file="2025-01-01-3.json")
        for i, event_id in enumerate(["late", "just in time"])
    )
    future_event = event(at(days=9), id="ahead", file="2025-01-01-3.json")

    def route_and_crash(self, df, batch_id):
        original_route(self, df, batch_id)
        raise RuntimeError("crash made up for the test")

    router.run(deliver([first_event, late_event, late_event, future_event]), runner)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LateEventRouter, "_route", route_and_crash)
        router.run(deliver([late_event, on_time_event]), runner)
    router.run(deliver([on_time_event]), runner)
    assert_rows(
        router.late_rows().select("event_id", "cutoff"), [("late", make_timestamp(1))]
    )
    assert_rows(
        router.on_time_rows().select("event_id"),
        [("first",), ("just in time",), ("ahead",)],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_stream_silver_ingest_keeps_one_intact_record_per_event(
    spark, lake, request, data
):
    data_dir = request.getfixturevalue(data)
    source_rows = run_duckdb_query(
        f"""WITH {RECORDS}
        SELECT * EXCLUDE (file_name) REPLACE (lower(actor_login) AS actor_login, lower(repo_name) AS repo_name)
        FROM records WHERE event_time IS NOT NULL""",
        data_dir,
    )
    rows = collect_rows(jobs.stream_silver_ingest(spark, data_dir, lake))
    assert set(rows) <= set(source_rows)
    assert (
        len(rows)
        == len({row[0] for row in rows})
        == len({row[0] for row in source_rows})
    )
    assert lake.ops.count_matches("streams/*/checkpoint/commits/[0-9]*") > 1
    assert_rows(jobs.stream_silver_ingest(spark, data_dir, lake), rows)


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_silver_ingest,
        jobs.stream_fork_to_pull_request,
        jobs.stream_late_routing,
    ],
)
def test_replaying_uncommitted_last_batch_is_idempotent(spark, lake, awkward_dir, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, lake))
    (commits_dir,) = Path(lake.ops.path).glob("streams/*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()
    assert_rows(job(spark, awkward_dir, lake), first_run_rows)


def test_job_runs_in_multiple_micro_batches_and_is_idempotent(spark, lake, awkward_dir):
    conf_before = spark.conf.getAll
    jobs.stream_hourly_counts(spark, awkward_dir, lake)
    assert lake.ops.count_matches("streams/*/checkpoint/commits/[0-9]*") > 1
    assert_matches_sql(
        jobs.stream_hourly_counts(spark, awkward_dir, lake),
        sql.STREAM_HOURLY_COUNTS,
        awkward_dir,
    )
    assert spark.conf.getAll == conf_before
    assert lake.ops.count_matches("streams/*/checkpoint/state") == 0


def test_multi_file_table_is_streamed_in_place(spark, lake, awkward_dir, tmp_path):
    events_df = spark.read.parquet(input_path(awkward_dir, "raw_events"))
    events_df.repartition(5).write.parquet(input_path(tmp_path, "raw_events"))
    assert_matches_sql(
        jobs.stream_dim_repo(spark, str(tmp_path), lake),
        sql.STREAM_DIM_REPO,
        awkward_dir,
    )
    assert lake.ops.count_matches("streams/*/inbox") == 0


def test_live_table_compacts_batches_into_full_snapshots(spark, lake):
    table = LiveTable(
        lake.gold / "live",
        StructType.fromDDL("key int, value int"),
        ["key"],
        full_every=3,
    )
    expected = {}
    for batch_id in range(8):
        changes = [
            (batch_id % 4, batch_id, False),
            (batch_id % 3 + 10, batch_id, batch_id > 3),
        ]
        table.upsert(
            spark.createDataFrame(changes, "key int, value int, is_removed boolean"),
            batch_id,
        )
        expected.update(
            {key: None if is_removed else value for key, value, is_removed in changes}
        )
        assert_rows(
            table.read(), [item for item in expected.items() if item[1] is not None]
        )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_id=6",
        "batch_id=7",
    }
    assert table.location.glob("*") == ["batch_id=6", "batch_id=7"]


def test_ordered_files_in_daily_directories_are_routed_in_place_in_few_batches(
    spark, lake, tmp_path
):
    for hour in range(12):
        path = Path(
            input_path(tmp_path, "raw_events"), f"day{hour // 4}", f"{hour}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        events = [
            event(
                at(3_600 * event_hour),
                id=f"{hour}:{event_hour}",
                file=f"2025-01-01-{hour}.json",
            )
            for event_hour in {0, hour}
        ]
        pq.write_table(make_arrow_table("raw_events", events), path)
        os.utime(path, (time.time() - 100 + hour,) * 2)
    late_df = jobs.stream_late_routing(spark, str(tmp_path), lake)
    assert_rows(late_df.select("event_id"), [(f"{hour}:0",) for hour in range(4, 12)])
    assert lake.ops.count_matches("streams/*/inbox") == 0
    assert lake.ops.count_matches("streams/*/checkpoint/commits/[0-9]*") == 3
