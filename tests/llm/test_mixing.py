import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from forgelake.llm import jobs
from forgelake.llm.expressions import word_count
from forgelake.llm.mixing import plan_mix
from tests.llm.corpus import stored, table
from tests.support import assert_rows, collect_rows


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_matches_targets(report, rows):
    sizes_by_source = defaultdict(dict)
    for doc_id, text, _, source in rows:
        sizes_by_source[source][doc_id] = len((text or "").encode().split())
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )
    report_by_id = {doc_id: metrics for doc_id, *metrics in report}
    assert len(report) == len(rows)
    for source, sizes in sizes_by_source.items():
        for doc_id, size in sizes.items():
            assert report_by_id[doc_id][:3] == [
                size,
                sum(sizes.values()),
                pytest.approx(targets[source]),
            ]
            assert report_by_id[doc_id][3] in (0, size, 2 * size)
        assert abs(
            sum(report_by_id[doc_id][3] for doc_id in sizes) - targets[source]
        ) <= max(sizes.values())
    assert (
        sum(sampled_size for *_, sampled_size in report) <= sum(targets.values()) + 1e-6
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    sources = ["hot"] * 6 + ["B", "a", "a", "", "\uffff", "😀", None, None]
    random_rows = [
        (doc_id, "w\u00a0w " * rng.randint(0, 20), None, rng.choice(sources))
        for doc_id in range(2000)
    ]
    return [
        *random_rows,
        (-1, None, None, "wordless"),
        (-2, "", None, "a"),
        (-3, "w\n" * 30, None, "tiny"),
    ]


def test_job_meets_source_targets(spark, sample_dir):
    assert_matches_targets(
        collect_rows(jobs.source_mix(spark, sample_dir)),
        stored(sample_dir, "documents", "doc_id", "text", "lang", "source"),
    )


def test_mix_is_evenly_interleaved_and_independent_of_partitioning(
    spark, spread_out, rows
):
    report = collect_rows(
        plan_mix(table(spark, rows), word_count("text"), [5, 2, 1], 1.5, 2).report()
    )
    assert_matches_targets(report, rows)

    documents_df = table(spark, rows[::-1]).repartition(3)
    mixed_df = (
        plan_mix(documents_df, word_count("text"), [5, 2, 1], 1.5, 2)
        .rows("at")
        .orderBy("at")
    )
    assert mixed_df.columns == [*documents_df.columns, "at"]
    sampled = [
        (row[0], len(row[1].encode().split()), row[3], row[-1])
        for row in collect_rows(mixed_df)
    ]
    assert Counter(doc_id for doc_id, *_ in sampled) == {
        row[0]: row[4] // row[1] for row in report if row[4]
    }
    assert [offset for *_, offset in sampled] == list(
        accumulate((size for _, size, *_ in sampled[:-1]), initial=0)
    )

    def hot_source_fraction(window):
        return sum(size for _, size, source, _ in window if source == "hot") / sum(
            size for _, size, *_ in window
        )

    assert all(
        hot_source_fraction(sampled[start : start + 400])
        == pytest.approx(hot_source_fraction(sampled), abs=0.02)
        for start in (0, 1000, 2000)
    )


def test_per_source_weights_with_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "w " * 500_000, None, None),
        (2, "a", None, "unnamed"),
    ]
    weights_df = spark.createDataFrame(
        [("x", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double"
    )
    report_df = plan_mix(
        table(spark, rows),
        word_count("text"),
        weights_df,
        budget_share=5.0,
        max_epochs=3,
    ).report()
    assert_rows(
        report_df,
        [
            *[(1, 2, 4, 12.0, 6)] * 2,
            (None, 500_000, 500_000, 1.5e6, 1_500_000),
            (2, 1, 1, 0.0, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(plan_mix(table(spark, []), word_count("text"), [1]).report()) == []
    )
