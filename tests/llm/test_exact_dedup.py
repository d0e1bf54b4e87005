from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import asc

from forgelake.llm import exact_dedup
from forgelake.llm.exact_dedup import (
    deduplicate_documents,
    find_duplicates,
    fold_case_and_spacing,
)
from tests.llm.corpus import random_text, sha256, table
from tests.support import assert_rows, get_physical_plan, collect_rows

LONG_TEXT = random_text(0, 200_000)
# Skewed input: a third of the rows have the same text, and most others share a prefix longer than any range boundary.
ROWS = [
    *(
        (doc_id, "the same" if doc_id % 3 == 0 else "x" * 400 + str(doc_id % 170))
        for doc_id in range(900)
    ),
    *enumerate(
        [
            None,
            "",
            " ",
            "a",
            "A",
            "a ",
            "a\0",
            "é",
            "e\u0301",
            "😀",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ],
        1000,
    ),
    (2000, "repeated row"),
    (2000, "repeated row"),
    (2000, "the same"),
    (2000, "a"),
]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force_across_ranges(spark, keep, best):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (n, best(ids), len(ids), n == best(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for n in ids
    ]
    assert_rows(find_duplicates(table(spark, ROWS), keep=keep), expected)


def test_splits_hot_key_across_ranges_with_single_shuffle(spark):
    content_df = table(spark, ROWS[:900]).selectExpr(
        "doc_id AS id", "binary(text) AS content"
    )
    runs_df = exact_dedup._find_duplicate_runs(content_df, asc("id"))
    assert get_physical_plan(runs_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(runs_df)
    assert max(Counter(collect_rows(runs_df.select("range"))).values()) < 200


def test_deduplicate_keeps_one_full_row_per_text(spark):
    documents_df = table(spark, ROWS)
    deduplicated_df = deduplicate_documents(documents_df, keep="largest")
    expected_by_text = {
        row[1] or "": row
        for row in sorted(collect_rows(documents_df), key=lambda row: row[0])
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(deduplicated_df, expected_by_text.values())


def test_groups_by_normalized_text_and_ranks_null_ids_last(spark):
    rows = [(None, "One  Two"), (7, " one\u00a0two\n"), (None, "alone")]
    result_df = find_duplicates(table(spark, rows), fold_case_and_spacing).drop(
        "text_sha256"
    )
    assert_rows(
        result_df, [(None, 7, 2, False), (7, 7, 2, True), (None, None, 1, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_duplicates(table(spark, []))) == []
