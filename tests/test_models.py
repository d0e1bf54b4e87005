from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import LDA

from forgelake.models import jobs, scoring, topics
from forgelake.models.behaviour import behaviour_profiles
from forgelake.models.recommendations import Recommender
from forgelake.silver.loads import load_timed_events
from forgelake.silver.sql import EVENTS
from forgelake.sources.inputs import input_path
from forgelake.sources.schemas import PUSH, STAR
from forgelake.sources.tables import Table
from tests.brute_force import area_under_curve
from tests.samples import (
    at,
    commit,
    event,
    make_timestamp,
    build_timestamped_df,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    collect_rows,
)

HISTORY_FILTER = "event_date < DATE '2025-02-05'"


def read_table_rows(data_dir, table):
    return pq.read_table(input_path(data_dir, table)).to_pylist()


@pytest.fixture(scope="module")
def altered_future_dir(spark, sample_dir, tmp_path_factory):
    """Return a data directory with the sample events plus many extra events in the holdout week."""
    events = read_table_rows(sample_dir, "raw_events")
    extra_events = [
        {**row, "id": f"x{n}", "created_at": at(n, days=36), "line_no": -n}
        for n, row in enumerate(events[:3_000], 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("future"), raw_events=events + extra_events
    )


def test_classifier_detects_bots_in_test_split_and_saved_model_reproduces_scores(
    spark, lake, large_dir
):
    rows = collect_rows(jobs.automation_classifier(spark, large_dir, lake))
    labels = dict(
        run_duckdb_query("SELECT login, is_automated FROM login_labels", large_dir)
    )
    test_rows = [
        (score, labels[login], event_count)
        for login, event_count, split, score in rows
        if split == "test"
    ]
    assert area_under_curve([row[:2] for row in test_rows if row[2] >= 5]) > 0.85
    reported_auc = lake.last_report("automation_classifier")["auc"]
    assert reported_auc == pytest.approx(
        area_under_curve([row[:2] for row in test_rows]), abs=1e-3
    )

    profiles_df = behaviour_profiles(load_timed_events(spark, large_dir), "actor_login")
    rescored_df = scoring.with_probability(
        profiles_df, scoring.load_model(lake.models / "automation"), "score"
    )
    assert_rows(
        rescored_df.select("actor_login", "score"), [(row[0], row[3]) for row in rows]
    )


def test_classifier_ignores_test_labels_and_login_text(spark, sample_dir, tmp_path):
    events, labels = (
        read_table_rows(sample_dir, table) for table in ("raw_events", "login_labels")
    )
    for actor in (
        row["actor"] for row in events if row["actor"] and row["actor"]["login"]
    ):
        actor["login"] = actor["login"][::-1]
    for label in labels:
        label["login"] = label["login"][::-1]
        if label["labelled_at"] >= make_timestamp(days=59):
            label["is_automated"] = not label["is_automated"]
    altered = collect_rows(
        jobs.automation_classifier(
            spark, write_tables(tmp_path, raw_events=events, login_labels=labels)
        )
    )
    original = collect_rows(jobs.automation_classifier(spark, sample_dir))
    assert {row[0][::-1]: row[3] for row in altered} == pytest.approx(
        {row[0]: row[3] for row in original}, abs=1e-5
    )


def test_classifier_scores_all_logins_with_single_class_labels(spark, awkward_dir):
    result_df = jobs.automation_classifier(spark, awkward_dir)
    expected_sql = f"""WITH {EVENTS}
        SELECT actor_login, count(*) AS event_count,
               CASE actor_login WHEN 'ada' THEN 'train' WHEN 'run[bot]' THEN 'test' ELSE 'none' END AS split
        FROM timed WHERE actor_login IS NOT NULL GROUP BY actor_login"""
    assert_matches_sql(
        result_df.where("score BETWEEN 0 AND 1").drop("score"),
        expected_sql,
        awkward_dir,
    )


def test_return_model_beats_random_baseline_on_holdout_week(spark, lake, large_dir):
    result_df = jobs.actor_return_model(spark, large_dir, lake)
    expected_sql = f"""WITH {EVENTS}
        SELECT actor_id, count(*) FILTER ({HISTORY_FILTER}) AS history_events,
               bool_or(event_date BETWEEN DATE '2025-02-05' AND DATE '2025-02-11') AS returned
        FROM timed WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING history_events > 0"""
    assert_matches_sql(result_df.drop("probability"), expected_sql, large_dir)
    auc = area_under_curve(collect_rows(result_df.select("probability", "returned")))
    assert auc > 0.75
    assert lake.last_report("actor_return_model")["auc"] == pytest.approx(auc, abs=1e-3)
    assert scoring.load_model(lake.models / "actor_return").stages


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (jobs.actor_return_model, ["actor_id", "probability"]),
        (jobs.repo_recommendations, ["actor_id", "rank", "repo_id"]),
        (jobs.hourly_volume_forecast, ["event_type", "hour_start", "forecast"]),
    ],
)
def test_holdout_week_does_not_leak_into_predictions(
    spark, sample_dir, altered_future_dir, job, columns
):
    assert_rows(
        job(spark, altered_future_dir).select(columns),
        collect_rows(job(spark, sample_dir).select(columns)),
    )


def test_recommendations_exclude_seen_repos_and_beat_popularity_baseline(
    spark, lake, large_dir
):
    seen, holdout = defaultdict(set), defaultdict(set)
    interactions = run_duckdb_query(
        f"WITH {EVENTS} SELECT DISTINCT actor_id, repo_id, {HISTORY_FILTER} FROM timed",
        large_dir,
    )
    for actor, repo, is_history in interactions:
        if None not in (actor, repo):
            (seen if is_history else holdout)[actor].add(repo)
    popularity = Counter(repo for repos in seen.values() for repo in repos)
    recommendations = defaultdict(dict)
    for actor, rank, repo in collect_rows(
        jobs.repo_recommendations(spark, large_dir, lake)
    ):
        recommendations[actor][repo] = rank

    assert recommendations.keys() == seen.keys()
    for actor, ranks in recommendations.items():
        assert sorted(ranks.values()) == list(range(1, 11))
        assert all(repo in popularity and repo not in seen[actor] for repo in ranks)

    popular_repos = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    ground_truth = {
        actor: new_repos
        for actor in seen
        if (new_repos := popularity.keys() & (holdout[actor] - seen[actor]))
    }
    hits = sum(
        bool(new_repos & recommendations[actor].keys())
        for actor, new_repos in ground_truth.items()
    )
    baseline_repos = {
        actor: set([repo for repo in popular_repos if repo not in seen[actor]][:10])
        for actor in ground_truth
    }
    baseline_hits = sum(
        bool(new_repos & baseline_repos[actor])
        for actor, new_repos in ground_truth.items()
    )
    assert hits > 1.5 * baseline_hits
    report = lake.last_report("repo_recommendations")
    assert (report["tested_actors"], report["hits"], report["popularity_hits"]) == (
        len(ground_truth),
        hits,
        baseline_hits,
    )


def test_recommends_remaining_repos_when_actor_has_seen_nearly_all(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr("forgelake.models.recommendations.PLACES_PER_BLOCK", 7)
    history = [event(at(), PUSH, 1, repo, name=f"org/{repo}") for repo in range(60)]
    history += [
        event(at(), PUSH, 2, repo, name=name)
        for repo, name in [(60, None), (61, "org/61")]
    ]
    recommendations_df = Recommender(build_timestamped_df(spark, history)).recommend()
    assert_rows(
        recommendations_df,
        [(1, 1, 61), (1, 2, 60), *((2, repo + 1, repo) for repo in range(10))],
    )


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_segments_have_low_within_cluster_variance(spark, lake, request, data):
    data_dir = request.getfixturevalue(data)
    event_types = [
        "PushEvent",
        "WatchEvent",
        "PullRequestEvent",
        "IssuesEvent",
        "IssueCommentEvent",
    ]
    query = f"WITH {EVENTS} SELECT actor_id, list(event_type) FROM clean WHERE actor_id IS NOT NULL GROUP BY 1"
    types_by_actor = {
        actor: types
        for actor, types in run_duckdb_query(query, data_dir)
        if len(types) >= 5
    }
    rows = collect_rows(jobs.actor_segments(spark, data_dir, lake))
    assert sorted(row[:2] for row in rows) == sorted(
        (actor, len(types)) for actor, types in types_by_actor.items()
    )

    shares = np.array(
        [
            [
                types_by_actor[actor].count(event_type) / total
                for event_type in event_types
            ]
            for actor, total, _ in rows
        ]
    )
    profiles = np.column_stack([shares, 1 - shares.sum(axis=1)])
    assignments = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
    assert ((profiles - centroids[assignments]) ** 2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    expected = [
        (segment, int((assignments == segment).sum()), *centroids[segment].tolist())
        for segment in range(5)
    ]
    assert_rows(Table(lake.gold / "segment_centres").read(), expected)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    events = [
        event(at(), STAR if actor == 3 else PUSH, actor)
        for actor in (1, 2, 3)
        for _ in range(5)
    ]
    result_df = jobs.actor_segments(spark, write_tables(tmp_path, raw_events=events))
    segment_by_actor = {row.actor_id: row.segment for row in result_df.collect()}
    assert segment_by_actor[1] == segment_by_actor[2] != segment_by_actor[3]


def test_forecast_beats_previous_week_and_constant_baselines(spark, lake, large_dir):
    result_df = jobs.hourly_volume_forecast(spark, large_dir, lake)
    expected_sql = f"""WITH {EVENTS},
        volumes AS (
            SELECT event_type, date_trunc('hour', event_at) AS hour_start, count(*) AS n FROM timed GROUP BY ALL
        ),
        grid AS (
            SELECT event_type, TIMESTAMP '2025-02-05' + to_hours(unnest(range(168))) AS hour_start
            FROM (SELECT DISTINCT event_type FROM timed WHERE event_type IS NOT NULL AND {HISTORY_FILTER})
        )
        SELECT g.*, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS week_before
        FROM grid g LEFT JOIN volumes a USING (event_type, hour_start)
        LEFT JOIN volumes b ON b.event_type = g.event_type AND b.hour_start = g.hour_start - INTERVAL 7 DAY"""
    assert_matches_sql(
        result_df.where("forecast >= 0").drop("forecast"), expected_sql, large_dir
    )

    pdf = result_df.drop("hour_start").toPandas()
    predictions = [
        pdf.forecast,
        pdf.week_before,
        pdf.groupby("event_type").actual.transform("mean"),
    ]
    rmse, *baseline_rmses = (
        float(np.sqrt(((predicted - pdf.actual) ** 2).mean()))
        for predicted in predictions
    )
    assert rmse <= 0.9 * min(baseline_rmses)
    report = lake.last_report("hourly_volume_forecast")
    assert report == pytest.approx(
        {"forecast_rmse": rmse, "week_before_rmse": baseline_rmses[0]}
    )


def test_injected_bot_ranks_among_top_anomalies(spark, sample_dir, tmp_path):
    bot_events = [event(at(3_600 * hour), STAR, -5, hour) for hour in range(400)]
    data_dir = write_tables(
        tmp_path, raw_events=read_table_rows(sample_dir, "raw_events") + bot_events
    )
    ranked_actors = jobs.unusual_actors(spark, data_dir).collect()
    assert -5 in [row.actor_id for row in ranked_actors[:3]]
    assert [(len(ranked_actors),)] == run_duckdb_query(
        f"WITH {EVENTS} SELECT count(DISTINCT actor_id) FROM timed", data_dir
    )


def test_topics_separate_repos_with_distinct_vocabularies(spark, lake, tmp_path):
    rng = np.random.default_rng(1)
    vocabularies = [
        ["kernel", "interrupt", "scheduler", "memory"],
        ["button", "colour", "layout", "diseño"],
    ]

    def make_push_event(repo):
        # Put the topic terms at the end of each message, after a long run of stop words.
        messages = [
            "the and of\n" * 500 + " ".join(rng.choice(vocabularies[repo % 2], 2))
            for _ in range(8)
        ]
        return event(
            repo=repo,
            commits=[
                commit(f"{repo}-{n}", message=message)
                for n, message in enumerate(messages)
            ],
        )

    data_dir = write_tables(
        tmp_path / "data", raw_events=[make_push_event(repo) for repo in range(40)]
    )
    rows = jobs.commit_message_topics(spark, data_dir, lake, count=2).collect()
    assert len(rows) == 40
    for row in rows:
        assert (
            set(row.topic_terms.split()[:4]) == set(vocabularies[row.repo_id % 2])
            and row.topic_share > 0.8
        )
    assert scoring.load_model(lake.models / "commit_topics").stages


def test_topics_include_all_repos_and_words_with_large_vocabulary(spark, tmp_path):
    messages = [" ".join(f"w{repo}x{n}" for n in range(100)) for repo in range(300)]
    pushes = [
        event(repo=repo, commits=[commit("a", message=message)])
        for repo, message in enumerate(messages)
    ]
    result_df = jobs.commit_message_topics(
        spark, write_tables(tmp_path, raw_events=pushes), count=2
    )
    assert_rows(
        result_df.dropna().select("repo_id", "word_count"),
        [(repo, 100) for repo in range(300)],
    )


def build_synthetic_documents(spark, num_repos):
    """Build one synthetic bag-of-words document per repository. The first is long and the rest are short."""
    rng = np.random.default_rng(2)
    sizes = [400, *rng.integers(1, 30, num_repos - 1)]
    word_counts = [
        (repo, f"w{word + 300 * (repo % 3)}", int(rng.integers(1, 9)))
        for repo, size in enumerate(sizes)
        for word in rng.choice(max(size, 40), size, replace=False)
    ]
    return topics.build_document_vectors(
        spark.createDataFrame(
            word_counts, "repo_id bigint, word string, commits bigint"
        )
    )


def assert_matches_reference_lda(model, documents_df):
    vectorizer, lda_model = model.stages
    reference_lda = LDA(
        k=3,
        maxIter=15,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.1,
        seed=1,
    )
    expected = reference_lda.fit(vectorizer.transform(documents_df))
    np.testing.assert_allclose(
        lda_model.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-5
    )
    np.testing.assert_allclose(
        lda_model.estimatedDocConcentration(),
        expected.estimatedDocConcentration(),
        rtol=1e-5,
    )
    for param, value in expected.extractParamMap().items():
        assert lda_model.getOrDefault(param.name) == value


# With a single repository, some iterations sample no documents.
@pytest.mark.parametrize("repos", [1, 150])
def test_topics_match_mllib_lda_without_running_its_per_document_iterations(
    spark, lake, monkeypatch, repos
):
    documents_df = build_synthetic_documents(spark, repos)
    mllib_iterations = []
    original_fit = LDA.fit
    monkeypatch.setattr(
        LDA,
        "fit",
        lambda lda, df: mllib_iterations.append(lda.getMaxIter())
        or original_fit(lda, df),
    )
    scoring.save_model(topics.train_topics(documents_df, 3), lake.models / "topics")
    assert sum(mllib_iterations) == 0
    assert_matches_reference_lda(
        scoring.load_model(lake.models / "topics"), documents_df
    )


def test_topics_are_independent_of_batch_size(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    monkeypatch.setattr("forgelake.models.topic_training._BATCH_BYTES", 1_000)
    monkeypatch.setattr("forgelake.models.topic_training._BLOCK_WORDS", 50)
    documents_df = build_synthetic_documents(spark, 150)
    assert_matches_reference_lda(topics.train_topics(documents_df, 3), documents_df)


def test_forecast_learns_daily_seasonality_from_stale_history(spark, tmp_path):
    events = [
        event(at(3_600 * 9 + n, days=-day)) for day in range(30, 44) for n in range(20)
    ]
    forecast_df = jobs.hourly_volume_forecast(
        spark, write_tables(tmp_path, raw_events=[*events, event(at(days=-20_000))])
    )
    for hour_start, forecast in collect_rows(
        forecast_df.select("hour_start", "forecast")
    ):
        assert forecast == pytest.approx(20 * (hour_start.hour == 9), abs=0.01)
