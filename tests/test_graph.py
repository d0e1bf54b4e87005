from collections import Counter

import pytest

from forgelake.graph import connectivity, jobs
from forgelake.graph.forks import trace_fork_lineage
from forgelake.silver.sql import EVENTS
from forgelake.sources.schemas import FORK
from forgelake.sources.scratch import materialize
from tests.brute_force import find_components, build_adjacency, shortest_path_lengths
from tests.samples import at, build_clean_df, event
from tests.support import assert_rows, run_duckdb_query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def links(data_dir, condition="true"):
    pairs = run_duckdb_query(
        f"WITH {EVENTS} SELECT DISTINCT actor_id, repo_id FROM clean WHERE {condition}",
        data_dir,
    )
    return [
        (("actor", actor), ("repo", repo))
        for actor, repo in pairs
        if None not in (actor, repo)
    ]


def test_connected_components_match_brute_force(spark, data_dir, spread_out):
    expected = []
    for component in find_components(links(data_dir, "event_type = 'PushEvent'")):
        repos = [node_id for node_type, node_id in component if node_type == "repo"]
        summary = (min(repos), len(component) - len(repos), len(repos))
        expected += [(*node, *summary) for node in component]
    assert_rows(jobs.collaboration_components(spark, data_dir), expected)


def test_author_identities_match_brute_force(spark, data_dir, spread_out):
    commits = run_duckdb_query(
        f"""WITH {EVENTS}
        SELECT trim(lower(c.author.email), ' ') AS email, trim(lower(c.author.name), ' ') AS name, c.sha
        FROM (SELECT unnest(commits) AS c FROM clean WHERE event_type = 'PushEvent') WHERE email <> ''""",
        data_dir,
    )
    commit_counts = Counter(
        email
        for email, sha in {(email, sha) for email, _, sha in commits if sha is not None}
    )
    expected = []
    edges = [
        (("email", email), ("name", name) if name else ("email", email))
        for email, name, _ in commits
    ]
    for component in find_components(edges):
        emails = [value for node_type, value in component if node_type == "email"]
        identity = min(emails)
        expected += [
            (email, identity, len(emails), commit_counts[email]) for email in emails
        ]
    assert_rows(jobs.author_identities(spark, data_dir), expected)


def test_k_core_matches_brute_force(spark, data_dir):
    adjacency = build_adjacency(links(data_dir))
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < 3
    }:
        core -= low_degree_nodes
    expected = [
        (*node, len(adjacency[node] & core), len(adjacency[node])) for node in core
    ]
    assert_rows(jobs.collaboration_core(spark, data_dir), expected)


def test_hub_distances_match_brute_force(spark, data_dir):
    adjacency = build_adjacency(links(data_dir, "event_type = 'PushEvent'"))
    repos = [node for node in adjacency if node[0] == "repo"]
    hub = min(repos, key=lambda node: (-len(adjacency[node]), node))
    distances = shortest_path_lengths(hub, adjacency)
    expected = [
        (repo[1], hub[1], distances[repo] // 2 if repo in distances else None)
        for repo in repos
    ]
    assert_rows(jobs.collaboration_distance(spark, data_dir), expected)


def test_pagerank_scores_are_within_one_percent_of_reference(spark, data_dir):
    adjacency = build_adjacency(links(data_dir))
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(150):
        contribs = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(contribs[other] for other in neighbours)
            for node, neighbours in adjacency.items()
        }
    actual = {
        repo: (actor_count, score)
        for repo, actor_count, score in collect_rows(
            jobs.repo_influence(spark, data_dir)
        )
    }
    assert actual == {
        node[1]: (len(neighbours), pytest.approx(scores[node], rel=0.01))
        for node, neighbours in adjacency.items()
        if node[0] == "repo"
    }


def test_communities_have_high_modularity_and_are_independent_of_partitioning(
    spark, sample_dir, configure
):
    edges = links(sample_dir)
    rows = collect_rows(jobs.repo_communities(spark, sample_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*node, len(neighbours)) for node, neighbours in build_adjacency(edges).items()
    )

    community = {row[:2]: row[3] for row in rows}
    internal_edge_ratio = sum(community[a] == community[b] for a, b in edges) / len(
        edges
    )
    degree_sums = Counter(community[node] for edge in edges for node in edge)
    assert (
        internal_edge_ratio
        - sum((count / 2 / len(edges)) ** 2 for count in degree_sums.values())
        > 0.5
    )

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert_rows(jobs.repo_communities(spark, sample_dir), rows)


def test_fork_lineage_resolves_long_chains_and_returns_null_root_for_cycles(spark):
    chain = {fork: fork - 1 for fork in range(1, 70)}
    cyclic = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 105: 104}
    forks = [
        event(at(), FORK, repo=parent, forkee={"id": fork})
        for fork, parent in (chain | cyclic).items()
    ]
    expected = [(fork, parent, 0, fork) for fork, parent in chain.items()]
    expected += [(fork, parent, None, None) for fork, parent in cyclic.items()]
    assert_rows(trace_fork_lineage(build_clean_df(spark, forks)), expected)


@pytest.fixture
def few_passes(monkeypatch):
    """Fail the test if a graph search or k-core pruning takes too many iterations, measured by snapshot count."""
    snapshots = []
    original_snapshot = connectivity.snapshot

    def counting_snapshot(df, **metrics):
        snapshots.append(original_snapshot(df, **metrics))
        assert len(snapshots) < 15
        return snapshots[-1]

    monkeypatch.setattr(connectivity, "snapshot", counting_snapshot)


def test_hub_distances_converge_in_few_iterations_on_long_chains(spark, few_passes):
    paths = [
        range(2_001),
        [2_000, *range(3_000, 3_050), 2_000],
        [0, *range(4_000, 4_300), 1_000],
        [7_000, 7_001, 7_002, 7_000],
    ]
    hops = [hop for path in paths for hop in zip(path, path[1:])]
    edges = [(actor, repo) for actor, hop in enumerate(hops) for repo in hop] + [
        (-n, 0) for n in range(1, 9)
    ]
    edges += [(-9, 500), (-10, 2_000), (-10, 5_000), (-10, 5_001)]
    distances = shortest_path_lengths(
        ("repo", 0),
        build_adjacency((("actor", actor), ("repo", repo)) for actor, repo in edges),
    )
    expected = {
        (repo, 0, distances["repo", repo] // 2 if ("repo", repo) in distances else None)
        for _, repo in edges
    }
    assert_rows(
        connectivity.compute_distances_from_hub(
            spark.createDataFrame(edges, "actor_id long, repo_id long")
        ),
        expected,
    )


def test_k_core_prunes_long_tail_in_few_iterations(spark, few_passes):
    tail = [(node, node + offset) for node in range(1_000) for offset in (-1, 0, 1)]
    core = [(actor, repo) for actor in (-1, -2, -3) for repo in (-1, -2, -3)]
    result_df = connectivity.find_k_core(
        materialize(spark.createDataFrame(tail + core, "actor_id long, repo_id long"))
    )
    assert_rows(
        result_df.drop("all_links"),
        [
            (node_type, -node, 3)
            for node_type in ("actor", "repo")
            for node in (1, 2, 3)
        ],
    )
