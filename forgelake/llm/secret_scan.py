"""Detect credentials in text by pattern and by entropy, using only DataFrame operations and no shuffle.

Regular expressions match well-known formats. In addition, every long run of one character class is a candidate. A
candidate is flagged as a secret if the Shannon entropy of any sliding window reaches the class's threshold, unless
the candidate matches the allow-list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    char,
    col,
    concat,
    exists,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from forgelake.llm.expressions import bind, prefix_sums, sanitize_text

_ASCII_SIZE = 128
_WINDOWS_PER_CHUNK = 1_000


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Leftmost, non-overlapping matches are kept if ``group`` has at least ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of these ASCII ``characters`` if any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not 2 <= self.window < _ASCII_SIZE:
            raise ValueError(f"A window must have 2 to {_ASCII_SIZE - 1} characters.")


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is slightly below the mean entropy of a random window over its alphabet.
CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
)

# Known false positives: strings that have high character entropy but aren't secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)$",  # a single word or number
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9])|[/_-])++$",  # identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # documentation placeholders
)


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and a ``secrets`` array of (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Spans of different kinds may overlap. The regular expressions in ``allow_list`` only suppress entropy-based
    findings. Null and empty texts produce an empty array. Every row is scanned, including duplicates.
    """
    text = col("text")
    findings = [
        *(_pattern_spans(text, pattern) for pattern in patterns),
        *(_entropy_spans(text, char_class, allow_list) for char_class in classes),
    ]

    def label_spans(spans: Column, rule_index: int, kind: str) -> Column:
        labels = [lit(rule_index).alias("order"), lit(kind).alias("kind")]
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), *labels, span["end"].alias("end")
            ),
        )

    kinds = [rule.kind for rule in (*patterns, *classes)]
    sorted_spans = sort_array(
        concat(*map(label_spans, findings, range(len(kinds)), kinds))
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return texts.select(col("id").alias(id_column), secrets.alias("secrets"))


def peak_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of an ASCII string at least ``window`` long.

    A window's entropy is log2(window) - sum(n * log2(n)) / window, where n ranges over its character counts. Each step
    changes two counts, and therefore only two terms of the sum. The counts are encoded as the characters of a short
    string, so one can be updated without iterating over the others.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    n_log_n = lit(terms)

    def update_count(state: Column, code: Column, delta: int) -> Column:
        def apply_delta(count: Column) -> Column:
            counts = overlay(state["counts"], char(count + delta), code + 1)
            return _window_state(
                counts,
                state["total"] - n_log_n[count] + n_log_n[count + delta],
                state["least"],
            )

        return bind(F.ascii(substring(state["counts"], code + 1, 1)), apply_delta)

    def scan_windows(codes: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            def update_min(next_state: Column) -> Column:
                min_total = when(
                    index >= window - 1, least(next_state["least"], next_state["total"])
                )
                return _window_state(
                    next_state["counts"], next_state["total"], min_total
                )

            trimmed_state = when(index < window, state).otherwise(
                update_count(state, get(codes, index - window), -1)
            )
            return bind(
                bind(trimmed_state, lambda acc: update_count(acc, codes[index], 1)),
                update_min,
            )

        initial_state = _window_state(
            repeat(char(lit(0)), _ASCII_SIZE), lit(0.0), lit(None).cast("double")
        )
        min_total = aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, advance_window
        )["least"]
        return math.log2(window) - min_total / window

    return bind(
        transform(split(candidate, ""), lambda character: F.ascii(character)),
        scan_windows,
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _pattern_spans(text: Column, rule: SecretPattern) -> Column:
    matches = _find_matches(text, rule.pattern)
    if not rule.min_chars:
        return matches
    return F.filter(
        matches,
        lambda match: length(regexp_extract(match["text"], rule.pattern, rule.group))
        >= rule.min_chars,
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    # Entropy is at most log2 of the distinct character count, so runs such as padding can skip the window scan.
    min_distinct_chars = math.floor(2**char_class.min_bits)

    def has_high_entropy_window(chunk: Column) -> Column:
        has_enough_distinct = (
            size(array_distinct(split(chunk, ""))) >= min_distinct_chars
        )
        return has_enough_distinct & (
            peak_entropy(chunk, char_class.window) >= char_class.min_bits
        )

    def is_high_entropy(candidate: Column) -> Column:
        # Overlapping chunks cover every window, bound memory for very long runs, and short-circuit on the first hit.
        def reaches_threshold(start: Column) -> Column:
            chunk = substring(
                candidate, start, _WINDOWS_PER_CHUNK + char_class.window - 1
            ).cast("string")
            return bind(chunk, has_high_entropy_window)

        last_start = length(candidate) - char_class.window + 1
        return exists(
            sequence(lit(1), last_start, lit(_WINDOWS_PER_CHUNK)), reaches_threshold
        )

    def is_secret(run: Column) -> Column:
        return ~run["text"].rlike(allow_regex) & bind(
            run["text"].cast("binary"), is_high_entropy
        )

    return F.filter(
        _find_matches(text, f"[{char_class.characters}]{{{char_class.window},}}"),
        is_secret,
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of each match.

    Spark doesn't expose match offsets, so they are derived from the gaps between matches.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda match, end: struct(
                match.alias("text"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)
