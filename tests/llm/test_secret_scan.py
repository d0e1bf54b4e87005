"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from forgelake.llm import jobs
from forgelake.llm.secret_scan import peak_entropy, scan_secrets
from forgelake.sources.inputs import input_path
from tests.llm.corpus import sha256, stored, table
from tests.support import get_physical_plan, collect_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
RANDOM_KEY = "q7Zp2LxV9bTn4KdW8sYh3MfR6cJg"


def find_known_secret_spans(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_known_secret_patterns_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        ": ",
        *"='\" 😀\n",
        "AKIA",
        "Q7ZP2LXV",
        "0f1e2d3c",
        "abcdef",
    ]
    texts = [text for (text,) in stored(sample_dir, "documents", "text")]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "token: secret: abcdefghijklmnop",
        "é 00112233445566ff " * 20_000,
        "f" * 1_000_000,
    ]
    rows = [*enumerate(texts), (1200, texts[1200])]
    table(spark, rows).write.parquet(input_path(tmp_path, "documents"))

    result_df = jobs.secret_scan(spark, str(tmp_path))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    actual = collect_rows(result_df)
    assert len(actual) == len(rows)
    for doc_id, *counts, digest, spans in actual:
        expected = find_known_secret_spans(texts[doc_id] or "")
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(",".join(expected))
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == expected


@pytest.mark.parametrize("window", [2, 20, 127])
def test_incremental_entropy_matches_brute_force(spark, window):
    def entropy(substring):
        return -sum(
            count / window * math.log2(count / window)
            for count in Counter(substring).values()
        )

    rng = random.Random(window)
    texts = [
        "".join(rng.choices(string.printable[: 1 + n], k=window + n % 7 * 30))
        for n in range(60)
    ]
    for text, peak in collect_rows(
        table(spark, enumerate(texts)).select("text", peak_entropy(col("text"), window))
    ):
        assert peak == pytest.approx(
            max(
                entropy(text[start : start + window])
                for start in range(len(text) - window + 1)
            ),
            abs=1e-9,
        )


def test_flags_high_entropy_strings_unless_allow_listed(spark):
    secret_texts = [
        f"😀 {RANDOM_KEY} x",
        "a" * 4_990 + RANDOM_KEY + "a" * 5_000_000,
        "id 9F3A7C1E5B2D8046AE7B91C3",
    ]
    benign_texts = [
        "subdermatoglyphicwizardry",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "src/main/java/org/quick_fox/2024/README",
        "9f3a7c1e-5b2d-8046-ae7b-91c3d5e8f204",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    documents_df = table(spark, enumerate([*secret_texts, *benign_texts]))
    spans_by_id = dict(collect_rows(scan_secrets(documents_df)))
    assert spans_by_id[0] == [{"kind": "entropy_base64", "start": 2, "end": 30}]
    assert spans_by_id[2][0] == {"kind": "entropy_hex", "start": 3, "end": 27}
    assert [doc_id for doc_id, spans in sorted(spans_by_id.items()) if spans] == [
        0,
        1,
        2,
    ]
    assert all(
        spans for _, spans in collect_rows(scan_secrets(documents_df, allow_list=()))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_secrets(table(spark, []))) == []
