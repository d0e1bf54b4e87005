import random
import re

import pyarrow as pa
import pytest

from forgelake.llm import jobs, substring_dedup
from forgelake.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpus import random_text, stored, table
from tests.support import assert_rows, collect_rows

UNIT_PATTERNS = {
    "line": r"\S[^\n]*\s*",
    "paragraph": r"(?s)\S.*?(?:\n[^\S\n]*\n\s*|\Z)",
}


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_whole_unit_dedup_matches_brute_force(spark, spread_out, unit):
    rng = random.Random(6)
    lines = [
        "Hot  line",
        "hot LINE ",
        "\tÉ 😀",
        "é\u00a0😀",
        "",
        "",
        " ",
        *(random_text(seed, 3) for seed in range(12)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=8)), rng.choice(["a", "b", None]))
        for doc_id in range(200)
    ]
    seen = set()

    def keep_first_occurrence(match):
        words = tuple(match[0].lower().split())
        is_new = words not in seen
        seen.add(words)
        return match[0] if is_new else ""

    ranked = sorted(rows, key=lambda row: (row[2] or "z", row[0]))
    expected = {
        doc_id: re.sub(UNIT_PATTERNS[unit], keep_first_occurrence, text)
        for doc_id, text, _ in ranked
    }
    actual = collect_rows(
        remove_duplicate_spans(
            table(spark, rows).repartition(5), unit, None, 1, rank_column="lang"
        )
    )
    assert {doc_id: text for doc_id, text, _ in actual} == expected
    assert all(
        remove_spans(rows[doc_id][1], spans) == text for doc_id, text, spans in actual
    )


def test_detects_embedded_duplicate_passages_over_fifty_words(spark):
    rows = []
    for seed in range(300):
        words = random_text(seed, 51).split()
        split_at = 1 + seed % 49
        passage = (
            " ".join(words[:split_at]) + " \n"[seed % 2] + " ".join(words[split_at:])
        )
        for doc_id in (2 * seed, 2 * seed + 1):
            rows.append(
                (
                    doc_id,
                    f"A short footer.\n{random_text(f'a{doc_id}', 30)} {passage} {random_text(f'b{doc_id}', 30)}",
                )
            )
    for doc_id, text, spans in collect_rows(remove_duplicate_spans(table(spark, rows))):
        assert len(spans) == doc_id % 2 and all(
            25 <= span["words"] <= 51 for span in spans
        )
        assert text.startswith(
            f"A short footer.\n{random_text(f'a{doc_id}', 30)}"
        ) and text.endswith(random_text(f"b{doc_id}", 30))


def test_keeps_unique_text_when_all_its_short_ngrams_are_in_corpus(spark):
    words = random_text(7, 120).split()
    ngrams = [
        " ".join(words[start : start + size])
        for start in range(len(words))
        for size in range(1, 13)
    ]
    rows = [(1, "\n".join(ngrams)), (2, " ".join(words))]
    assert collect_rows(
        remove_duplicate_spans(table(spark, rows)).filter("doc_id = 2")
    ) == [(*rows[1], [])]


def test_job_flags_only_sample_documents_with_duplicate_passages(spark, sample_dir):
    def find_docs_with_duplicate_ngrams(ngram_size):
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(texts.items()):
            words = text.lower().split()
            for ngram in zip(*(words[offset:] for offset in range(ngram_size))):
                if hash(ngram) in seen:
                    doc_ids.add(doc_id)
                seen.add(hash(ngram))
        return doc_ids

    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    result = jobs.substring_dedup(spark, sample_dir).collect()
    assert (
        find_docs_with_duplicate_ngrams(51)
        <= {row.doc_id for row in result if row.has_repeats}
        <= find_docs_with_duplicate_ngrams(13)
    )
    assert all(
        len(row.text) + row.removed_chars == len(texts[row.doc_id]) for row in result
    )


def test_task_emits_one_unsalted_copy_of_hot_line():
    batches = (
        pa.record_batch(
            {"id": [doc_id], "text": [f"hot line\n{random_text(doc_id, 5)}"]}
        )
        for doc_id in range(50)
    )
    units = pa.Table.from_batches(
        substring_dedup._extract_units(1, None, batches)
    ).to_pylist()
    assert [
        unit["id"] for unit in units if unit["start"] == 0 and unit["salt"] == 0
    ] == [0]
    assert all(unit["salt"] == 0 for unit in units if unit["start"] > 0)


def test_result_is_independent_of_row_order_and_batch_size(spark, configure):
    rng = random.Random(8)
    lines = [random_text(seed, 4) for seed in range(30)]
    rows = [
        (doc_id or None, "\n".join(rng.choices(lines, k=doc_id % 9)))
        for doc_id in range(40)
    ]
    expected = collect_rows(
        remove_duplicate_spans(table(spark, rows * 2).coalesce(1), min_words=1)
    )
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "100"})
    shuffled_duplicates = [row for row in rng.sample(rows, len(rows)) for _ in range(2)]
    assert_rows(
        remove_duplicate_spans(
            table(spark, shuffled_duplicates).coalesce(1), min_words=1
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    line = random_text(1, 40)
    other_line = random_text(2, 40)
    long_line = random_text(3, 400_000)
    rows = [
        (1, line),
        (1, line),
        (1, other_line),
        (None, line),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, f"{long_line}\n{long_line}"),
    ]
    expected = [*rows[:3], (None, ""), *rows[4:7], (5, f"{long_line}\n")]
    assert_rows(
        remove_duplicate_spans(table(spark, rows).coalesce(1)).drop("removed"), expected
    )


def test_handles_empty_input_and_null_text(spark):
    assert collect_rows(remove_duplicate_spans(table(spark, []))) == []
    assert collect_rows(remove_duplicate_spans(table(spark, [(1, None)]))) == [
        (1, None, [])
    ]
