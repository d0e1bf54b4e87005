"""Check physical plan properties that affect performance at scale."""

import re

import pytest

from forgelake.gold import summaries
from forgelake.silver.by_day import clean_by_day
from forgelake.silver.cleaning import clean
from forgelake.silver.loads import load_events
from forgelake.sources.event_files import parse_events
from forgelake.sources.inputs import read_input
from tests.support import get_executed_plan


@pytest.fixture
def final_plan(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda df: get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_cleaning_partially_deduplicates_before_single_shuffle(
    spark, sample_dir, final_plan
):
    plan = final_plan(load_events(spark, sample_dir).select("event_id"))
    assert plan.count("Exchange") == 1
    assert re.search("WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


def test_clean_by_day_scans_and_shuffles_full_rows_once(spark, sample_dir, final_plan):
    plan = final_plan(clean_by_day(read_input(spark, sample_dir, "raw_events")))
    plan_above_scan, _ = re.split("ReadSchema.*commits", plan)
    assert plan_above_scan.count("Exchange") == 1


def test_events_per_day_pushes_down_filter_and_prunes_unused_columns(
    spark, sample_dir, final_plan
):
    plan = final_plan(summaries.events_per_day(load_events(spark, sample_dir)))
    assert "PushedFilters: [IsNotNull(created_at)]" in plan
    assert not re.search("ReadSchema.*(commits|login|name)", plan)


def test_cleaning_column_subset_uses_partial_aggregation_and_prunes_tie_breakers(
    spark, sample_dir, final_plan
):
    plan = final_plan(clean(read_input(spark, sample_dir, "raw_events"), ["actor_id"]))
    assert (
        plan.count("Exchange") == 1 and "partial_min" in plan.partition("Exchange")[2]
    )
    assert (
        "ReadSchema: struct<id:string,actor:struct<id:bigint>,created_at:string>"
        in plan
    )


def test_commit_count_prunes_sha_and_message_fields(spark, sample_dir, final_plan):
    plan = final_plan(summaries.avg_commits_per_push(load_events(spark, sample_dir)))
    assert re.search("ReadSchema.*commits", plan) and not re.search(
        "ReadSchema.*(sha|message)", plan
    )


def test_top_actors_avoids_single_partition_shuffle(spark, sample_dir, final_plan):
    plan = final_plan(summaries.top_actors(load_events(spark, sample_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange SinglePartition" not in plan


def test_cleaning_does_not_reparse_json(spark, sample_dir, final_plan):
    events_df = parse_events(
        read_input(spark, sample_dir, "bronze_lines").select("line_text")
    )
    assert final_plan(clean(events_df)).count("from_json") == final_plan(
        events_df
    ).count("from_json")
