"""Operator settings shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

import os

from forgelake.llm.url_filter import ALLOW, BLOCK

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Among exact duplicates, keep the latest document, which has the largest id.
DEDUP_KEEP_POLICY = "largest"

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

VOCABULARY_FILE = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """Return the default vocabulary's path, in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
