from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, struct, when

from forgelake.silver.sql import EVENTS
from forgelake.sketches import estimates, jobs
from forgelake.sources.tables import Table
from tests.support import assert_rows, run_duckdb_query, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count, scale=None):
    return pytest.approx(
        exact_count, abs=max(2, 0.05 * (exact_count if scale is None else scale))
    )


def test_active_counts_are_estimated_from_stored_sketches(spark, lake, data_dir):
    exact_rows = run_duckdb_query(
        f"""WITH {EVENTS}
        SELECT grain, CASE grain WHEN 'day' THEN event_date WHEN 'week' THEN date_trunc('week', event_date)::DATE END,
               count(*), count(DISTINCT actor_id), count(DISTINCT repo_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM timed) GROUP BY 1, 2""",
        data_dir,
    )
    rows = collect_rows(jobs.approx_active_actors(spark, data_dir, lake))
    assert {row[:3]: row[3:] for row in rows} == {
        row[:3]: (approx_count(row[3]), approx_count(row[4])) for row in exact_rows
    }
    assert_rows(
        estimates.active_counts(Table(lake.gold / "daily_sketches").read()), rows
    )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    rows = collect_rows(jobs.approx_heavy_hitters(spark, data_dir))
    for entity_type in ("actor", "repo"):
        exact_counts = dict(
            run_duckdb_query(
                f"SELECT {entity_type}.id AS k, count(*) FROM raw_events WHERE k IS NOT NULL GROUP BY k",
                data_dir,
            )
        )
        total = sum(exact_counts.values())
        heavy_hitters = {
            key: (estimate, total_rows)
            for key_type, key, estimate, total_rows in rows
            if key_type == entity_type
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        } <= heavy_hitters.keys()
        assert all(exact_counts[key] >= 0.004 * total for key in heavy_hitters)
        assert heavy_hitters == {
            key: (pytest.approx(exact_counts[key], abs=0.001 * total), total)
            for key in heavy_hitters
        }


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key_col = struct(
        when(id_col % 200 == 0, -1)
        .when(id_col % 260 == 1, -2)
        .otherwise(id_col)
        .alias("id")
    )
    rows = collect_rows(
        estimates.heavy_hitters(
            spark.range(1_000_000).select(key_col.alias("actor"), key_col.alias("repo"))
        )
    )
    assert rows == [
        (entity_type, -1, pytest.approx(5_000, abs=1_000), 1_000_000)
        for entity_type in ("actor", "repo")
    ]


def test_gap_quantiles_are_observed_values_within_rank_error_bounds(
    spark, data_dir, spread_out
):
    gaps_by_type = dict(
        run_duckdb_query(
            f"""WITH {EVENTS}
            SELECT event_type, list(gap) FROM (
                SELECT event_type, date_sub('second', lag(event_at) OVER series, event_at) AS gap
                FROM timed WHERE repo_id IS NOT NULL AND event_type IS NOT NULL
                WINDOW series AS (PARTITION BY repo_id, event_type ORDER BY event_at)
            ) WHERE gap IS NOT NULL GROUP BY event_type""",
            data_dir,
        )
    )
    rows = collect_rows(jobs.approx_gap_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (event_type, p) for event_type in gaps_by_type for p in (25, 50, 75, 90, 99)
    )
    for event_type, percentile, count, value in rows:
        assert (
            count == len(gaps_by_type[event_type]) and value in gaps_by_type[event_type]
        )
        assert (
            100 * sum(gap < value for gap in gaps_by_type[event_type])
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(gap <= value for gap in gaps_by_type[event_type])
            >= (percentile - 0.5) * count
        )


def test_audience_overlap_is_within_error_bounds(spark, data_dir):
    repo_actor_pairs = [
        row
        for row in run_duckdb_query(
            f"WITH {EVENTS} SELECT repo_id, actor_id FROM clean", data_dir
        )
        if None not in row
    ]
    event_counts = Counter(repo for repo, _ in repo_actor_pairs)
    actors_by_repo = defaultdict(set)
    for repo, actor in repo_actor_pairs:
        actors_by_repo[repo].add(actor)
    expected = {}
    for repo_a, repo_b in combinations(
        sorted(sorted(event_counts, key=lambda repo: (-event_counts[repo], repo))[:20]),
        2,
    ):
        union_size = len(actors_by_repo[repo_a] | actors_by_repo[repo_b])
        expected[repo_a, repo_b] = (
            approx_count(union_size),
            approx_count(
                len(actors_by_repo[repo_a] & actors_by_repo[repo_b]), union_size
            ),
        )
    assert {
        row[:2]: row[2:]
        for row in collect_rows(jobs.approx_audience_overlap(spark, data_dir))
    } == expected


def test_audience_overlap_when_cardinality_far_exceeds_sketch_capacity(spark):
    audience_dfs = [
        spark.range(start, start + 400_000).selectExpr(
            "id AS actor_id", f"{start} AS repo_id"
        )
        for start in (0, 300_000)
    ]
    rows = collect_rows(
        estimates.audience_overlap(audience_dfs[0].union(audience_dfs[1]))
    )
    assert rows == [(0, 300_000, approx_count(700_000), approx_count(100_000))]
