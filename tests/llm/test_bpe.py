import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forgelake.llm import bpe, jobs, settings
from forgelake.llm.lexicon import Lexicon, compile_lexicon
from forgelake.llm.vocabulary import Vocabulary
from tests.llm.corpus import random_text, sha256, stored, table
from tests.support import assert_rows, collect_rows

TEXT_FRAGMENTS = [
    *(
        "the",
        "Ing",
        "aaa",
        "'s",
        "'LL",
        "'",
        "!",
        "12",
        "²",
        "<",
        "|>",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u200b",
        "\ufeff",
        "\0",
    ),
    *(
        "É",
        "e\u0301",
        "\u0338",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "Да",
        "漢字",
        "각",
        "\u1100\u1161",
        "😀",
        "’",
        "<|startoftext|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return str(Path(settings.vocabulary_path()).with_name(request.param))


def make_lexicon(entries, directory):
    (directory / "lexicon").write_bytes(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    return Lexicon(str(directory / "lexicon"))


def test_lexicon_lookup_matches_only_compiled_words(tmp_path):
    rng = random.Random(8)
    words = sorted(
        {"".join(rng.choices("abé\0", k=rng.randint(1, 6))) for _ in range(3000)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[::2]}
    is_known, ids = make_lexicon(entries, tmp_path).look_up(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == list(entries.values())


def test_common_suffixes_share_lexicon_states(tmp_path):
    suffixes = {"alk": [], "alks": [7], "alking": [8]}
    entries = {
        prefix + suffix: [ord(prefix), *ids]
        for prefix in "bctw"
        for suffix, ids in suffixes.items()
    }
    # Expected states: start, one before each of a, l, k, n and g, the branch after k, end-of-word, and final.
    assert make_lexicon(entries, tmp_path).state_count == 9


def test_edge_case_texts_match_reference_tokenizer(path, tmp_path):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    texts += [
        f"A{chr(codepoint)}b {chr(codepoint)}1 .{chr(codepoint)}"
        for codepoint in [*range(0x2100), *range(0xE000, 0x20000, 37)]
    ]
    texts += [
        "a" * 5001,
        random_text(0, 2000).replace(" ", ""),
        *("ab" * length for length in range(20, 30)),
    ]
    vocabulary = Vocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    entries = {token: [token_id] for token, token_id in vocabulary.special_ids.items()}
    entries["the"] = tokenizer.encode("the").ids

    ids = bpe.encode_texts(pa.array(texts), vocabulary, make_lexicon(entries, tmp_path))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert vocabulary.decode(ids).to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected
    ]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(settings.vocabulary_path())
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded))
        )
    assert_rows(jobs.bpe_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    vocabulary = Vocabulary(
        str(Path(settings.vocabulary_path()).with_name("byte_bpe_50k.json"))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "".join(TEXT_FRAGMENTS)),
        (3, "".join(TEXT_FRAGMENTS)),
        (None, " "),
        (4, random_text(1, 1000) * 800),
    ]
    documents_df = table(spark, rows)
    encoded_df = bpe.encode(
        documents_df,
        bpe.build_encoder(documents_df, vocabulary, lexicon_words=50),
        packed,
    )
    with_null_df = encoded_df.unionByName(
        spark.sql("SELECT 5L AS doc_id"), allowMissingColumns=True
    )
    decoded_df = with_null_df.select("doc_id", bpe.decode("token_ids", vocabulary))
    assert_rows(decoded_df, [*((doc_id, text or "") for doc_id, text in rows), (5, "")])


def test_empty_input_returns_no_rows(spark):
    documents_df = table(spark, [])
    assert (
        collect_rows(
            bpe.encode(
                documents_df,
                bpe.build_encoder(documents_df, Vocabulary(settings.vocabulary_path())),
            )
        )
        == []
    )


def test_rejects_vocabulary_with_unsupported_normalizer(path, tmp_path):
    modified_path = tmp_path / "altered.json"
    modified_path.write_text(
        json.dumps(
            json.loads(Path(path).read_text()) | {"normalizer": {"type": "NFKC"}}
        )
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(str(modified_path))
