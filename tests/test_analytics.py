"""Check that hot-key optimizations return exactly the same results as the naive computation."""

import random

import pytest

from forgelake.analytics import actors, coincidences, jobs, similarity, sql
from forgelake.operators.pairs import match_members, match_sides
from forgelake.silver.loads import load_events
from forgelake.sources.schemas import STAR
from tests.samples import (
    at,
    commit,
    event,
    make_timestamp,
    build_timestamped_df,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def matched_pairs(monkeypatch):
    """Record the number of pairs each matching step produces."""
    pair_counts = []

    def make_spy(match_fn):
        def spy(*args, **kwargs):
            pairs = match_fn(*args, **kwargs)
            pair_counts.append(pairs.count())
            return pairs

        return spy

    monkeypatch.setattr(coincidences, "match_members", make_spy(match_members))
    monkeypatch.setattr(similarity, "match_sides", make_spy(match_sides))
    return pair_counts


def test_session_spans_midnight_and_gap_equal_to_timeout(spark):
    seconds = [*range(0, 2 * 86_400, 1_800), 2 * 86_400 + 1]
    result = actors.sessionize_events(
        build_timestamped_df(
            spark, [event(at(second), repo=second % 7) for second in seconds]
        )
    )
    last_timestamp = make_timestamp(seconds[-1])
    assert_rows(
        result,
        [
            (1, 1, make_timestamp(0), make_timestamp(seconds[-2]), 96, 7, 0),
            (1, 2, last_timestamp, last_timestamp, 1, 1, 0),
        ],
    )


def test_peak_rate_window_spans_midnight_and_excludes_hour_old_events(spark):
    seconds = [82_800, 82_801, 86_399, 86_400, 86_400]
    events = build_timestamped_df(spark, [event(at(second)) for second in seconds])
    assert_rows(actors.compute_peak_rate(events), [(1, 5, 4, make_timestamp(86_400))])


@pytest.mark.parametrize("prolific_fans", [0, 200])
def test_related_repos_match_sql_regardless_of_high_degree_actor_count(
    spark, tmp_path, prolific_fans
):
    rng = random.Random(3)
    stars_per_actor = [
        60,
        55,
        40,
        30,
        *[36] * prolific_fans,
        *(rng.randrange(2, 14) for _ in range(70)),
    ]
    stars = [
        event(at(), STAR, actor, repo)
        for actor, count in enumerate(stars_per_actor)
        for repo in rng.sample(range(120), count)
    ]
    stars += [
        event(at(), STAR, actor, repo) for actor in (0, 1) for repo in range(200, 220)
    ]
    data_dir = write_tables(tmp_path, raw_events=stars)
    related = similarity.find_related_repos(load_events(spark, data_dir))
    assert_matches_sql(related, sql.RELATED_REPOS, data_dir)


def test_high_degree_actors_do_not_cause_pair_explosion(spark, tmp_path, matched_pairs):
    stars = [
        event(at(), STAR, actor, repo)
        for actor in (1, 2, 3)
        for repo in range(0, 1_800, actor)
    ]
    data_dir = write_tables(tmp_path, raw_events=stars)
    assert_matches_sql(jobs.related_repos(spark, data_dir), sql.RELATED_REPOS, data_dir)
    assert sum(matched_pairs) < len(stars)


def test_many_high_degree_actors_produce_far_fewer_pairs_than_self_join(
    spark, tmp_path, matched_pairs
):
    rng = random.Random(4)
    stars = [
        event(at(), STAR, -1 - repo // 8 * 20 - actor_offset, repo)
        for repo in range(1_600)
        for actor_offset in range(20)
    ]
    stars += [
        event(at(), STAR, actor, repo)
        for actor in range(200)
        for repo in rng.sample(range(1_600), 60)
    ]
    stars += [
        event(at(), STAR, actor, repo)
        for actor in range(200, 203)
        for repo in rng.sample(range(1_600), 1_200)
    ]
    data_dir = write_tables(tmp_path, raw_events=stars)
    assert_matches_sql(jobs.related_repos(spark, data_dir), sql.RELATED_REPOS, data_dir)
    assert sum(matched_pairs) < (3 * 1_200**2 + 200 * 60**2) / 10


def test_star_burst_on_low_traffic_repo_does_not_cause_pair_explosion(
    spark, tmp_path, matched_pairs
):
    baseline_stars = [
        event(at(actor // 2 * 2_000), STAR, actor, repo)
        for actor in range(400)
        for repo in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_events=baseline_stars
        + [event(at(450 + n), STAR, n, 3) for n in range(300)],
    )
    assert_matches_sql(
        jobs.lockstep_stars(spark, data_dir), sql.LOCKSTEP_STARS, data_dir
    )
    assert sum(matched_pairs) < len(baseline_stars)


def test_star_burst_on_popular_repos_does_not_cause_pair_explosion(
    spark, tmp_path, matched_pairs
):
    stars = [
        event(at(actor), STAR, actor, repo)
        for actor in range(900)
        for repo in (-1, -2, actor % 450)
    ]
    data_dir = write_tables(tmp_path, raw_events=stars)
    result = jobs.lockstep_stars(spark, data_dir)
    assert_matches_sql(result, sql.LOCKSTEP_STARS, data_dir)
    assert result.count() == 450
    assert sum(matched_pairs) < len(stars)


def test_mirror_repos_are_paired_once_regardless_of_commit_count(
    spark, tmp_path, matched_pairs
):
    commits = [commit(f"c{i}") for i in range(300)]
    data_dir = write_tables(
        tmp_path, raw_events=[event(repo=repo, commits=commits) for repo in range(10)]
    )
    assert_matches_sql(
        jobs.shared_commit_repos(spark, data_dir), sql.SHARED_COMMIT_REPOS, data_dir
    )
    assert matched_pairs == [45]
