"""Span-level language identification.

Each word's script restricts its candidate languages, which are then scored on the word's character n-grams. Viterbi
decoding selects the best label sequence with a penalty for each language switch, so a loanword keeps the language of
its sentence while a quoted paragraph gets its own span. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from forgelake.llm.arrays import lengths_to_offsets
from forgelake.llm.expressions import sanitize_text
from forgelake.llm.memory import iter_blocks, limit_arrow_batch_size
from forgelake.llm.scripts import SCRIPT_COUNT, TokenizedTexts, build_script_table
from forgelake.llm.viterbi import viterbi_decode
from forgelake.operators.tasks import Batches, map_batches

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
SWITCH_PENALTY = 12.0

# The model is serialized with every task; these two limits cap its size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Maximum penalty, in nats, that a single word can contribute to a language's score.
_WORD_SCORE_LIMIT = 8.0
_STEPS_PER_NAT = 32
_BLOCK_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = pa.schema(
    [("language", pa.int64()), ("feature", pa.int64()), ("count", pa.float64())]
)
_PREDICTION_SCHEMA = "lang string, score double, letters long, spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and a mask of the scripts in use (``writes``), with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of about ``documents_per_language`` documents per label, sampled by id hash.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    label = col("label")
    df = labelled_df.select(
        id_column, text_column, col(label_column).cast("string")
    ).toDF("id", "text", "label")
    label_counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .orderBy(desc("count"), label)
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_column} holds more than {MAX_LANGUAGES} languages."
        )

    counts = np.zeros((len(label_counts), _BUCKETS + SCRIPT_COUNT))
    if label_counts:
        names, doc_counts = (lit(list(column)) for column in zip(*label_counts))
        label_index = array_position(names, label) - 1
        sample_df = df.filter(
            pmod(xxhash64("id"), get(doc_counts, label_index.cast("int")))
            < documents_per_language
        )
        counts_df = map_batches(
            sample_df.select(
                label_index.alias("language"), sanitize_text("text").alias("text")
            ),
            _count_features,
            _COUNTS_SCHEMA,
        )
        totals = counts_df.groupBy("language", "feature").sum("count").toArrow()
        language, feature, total = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = total

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[nonempty_rows], [_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        [label_counts[row][0] for row in nonempty_rows],
        log_probabilities,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def detect_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct with the primary ``lang``, its ``score``, the count of ``letters`` and the language ``spans``.

    The primary language covers the most letters; ties go to the language with more labelled documents. The score,
    from 0 to 1, is its fraction of the letters times its probability relative to the other languages on its spans.
    Spans in a script that no language uses are 'und'. A text with only such spans gets the most frequent training
    label with score 0. The result is 'und' with score 0 if the text is null or has no letters, or the model is empty.
    """
    limit_arrow_batch_size(SparkSession.active())
    predict = partial(_predict, model, round(switch_penalty * _STEPS_PER_NAT))
    # The memory used by a block's scores is proportional to the number of languages.
    block_bytes = _BLOCK_BYTES * 16 // max(len(model.languages), 16)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_table = build_script_table()
        for texts in batches:
            for block in iter_blocks(texts, block_bytes):
                yield predict(
                    TokenizedTexts.of(texts[block], script_table), len(texts[block])
                )

    return identify(sanitize_text(text))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows with letters whose primary language scores at least ``min_score`` and is in ``languages``, if given.

    Rows are evaluated independently, including duplicates. ``min_score`` is ignored if the model has no languages.
    """
    prediction = detect_language(text_column, model)
    is_valid = (prediction["letters"] > 0) & (
        prediction["score"] >= (min_score if model.languages else 0)
    )
    return documents.filter(
        is_valid if languages is None else is_valid & prediction["lang"].isin(languages)
    )


def _hash_ngrams(words: TokenizedTexts) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each letter and at the trailing space of each distinct word.

    N-grams never extend past a word's leading space. Returns the buckets for each length and each word's offsets.
    """
    # Setting this bit lowercases Latin-1. Other uppercase letters are treated as distinct characters.
    symbols = np.insert(
        np.where(words.letters < 0x100, words.letters | 0x20, words.letters),
        words.form_bounds[1:],
        0,
    )
    offsets = words.form_bounds + np.arange(len(words.form_bounds))
    buckets, hashes = [], np.zeros_like(symbols)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[offsets[:-1]] = length - 1
        hashes = (
            (prev_hashes ^ prev_hashes >> 15) * np.uint32(0x10001)
            + symbols
            + np.uint32(1)
        ) * _GOLDEN_RATIO
        buckets.append((hashes >> 32 - _BUCKET_BITS).astype(np.intp))
    return buckets, offsets


def _count_features(batches: Batches) -> Batches:
    """Aggregate feature counts per language within a task. N-gram features are indexed before script features."""
    script_table = build_script_table()
    counts_by_language = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(batch["language"].to_numpy() == language)
            counts = counts_by_language.setdefault(
                language, np.zeros(_BUCKETS + SCRIPT_COUNT)
            )
            for block in iter_blocks(texts, _BLOCK_BYTES):
                words = TokenizedTexts.of(texts[block], script_table)
                word_counts, (ngrams, offsets) = np.bincount(words.form), _hash_ngrams(
                    words
                )
                for buckets in ngrams:
                    counts[:_BUCKETS] += np.bincount(
                        buckets, np.repeat(word_counts, np.diff(offsets)), _BUCKETS
                    )
                counts[_BUCKETS:] += np.bincount(
                    words.form_scripts, word_counts, SCRIPT_COUNT
                )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [np.full(len(feature_ids), language), feature_ids, counts[feature_ids]],
            _COUNTS_SCHEMA,
        )


def _score_words(
    model: LanguageModel, penalty: int, words: TokenizedTexts
) -> np.ndarray:
    """Return word scores with one row per language and a final row for 'und'. A word's best candidate scores 0."""
    ngrams, offsets = _hash_ngrams(words)
    log_probs = np.zeros(
        (len(model.languages) + 1, len(words.form_scripts)), np.float32
    )
    for row, weights in zip(log_probs, model.log_probabilities):
        # N-grams of different lengths cover the same letters, so average their scores instead of summing them.
        row[:] = np.add.reduceat(
            sum(weights.take(buckets) for buckets in ngrams), offsets[:-1]
        ) / len(ngrams)
    is_candidate = np.vstack([model.writes, ~model.writes.any(axis=0)])[
        :, words.form_scripts
    ]
    relative_scores = np.maximum(
        log_probs - np.where(is_candidate, log_probs, -np.inf).max(axis=0),
        -_WORD_SCORE_LIMIT,
    )
    # Switching away and back must always score higher than staying in a non-candidate language.
    excluded_score = -2 * penalty - round(_WORD_SCORE_LIMIT * _STEPS_PER_NAT)
    return (
        np.where(
            is_candidate, np.rint(relative_scores * _STEPS_PER_NAT), excluded_score
        )
        .astype(np.int32)
        .take(words.form, axis=1)
    )


def _predict(
    model: LanguageModel, penalty: int, words: TokenizedTexts, text_count: int
) -> pa.StructArray:
    names = pa.array([*model.languages, UNDETERMINED])
    scores = _score_words(model, penalty, words)
    is_text_start = np.diff(words.text, prepend=-1) > 0
    labels = viterbi_decode(scores, is_text_start, penalty)

    first_word = np.flatnonzero(is_text_start | (labels != np.roll(labels, 1)))
    last_word = np.append(first_word, len(labels))[1:] - 1
    text_ids = words.text[first_word]
    span_labels = labels[first_word]
    spans = _build_struct_array(
        lang=names.take(span_labels),
        start=words.start[first_word],
        end=words.end[last_word],
    )

    letter_counts = np.zeros((text_count, len(names)), np.int64)
    np.add.at(
        letter_counts,
        (text_ids, span_labels),
        np.add.reduceat(words.end - words.start, first_word),
    )
    primary = letter_counts[:, : max(len(model.languages), 1)].argmax(axis=1)
    logits = np.zeros(letter_counts.shape)
    span_scores = np.add.reduceat(scores, first_word, axis=1, dtype=np.int64).T
    np.add.at(
        logits,
        text_ids[span_labels == primary[text_ids]],
        span_scores[span_labels == primary[text_ids]] / _STEPS_PER_NAT,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))

    primary_index = (np.arange(text_count), primary)
    total_letters = letter_counts.sum(axis=1)
    score = (
        letter_counts[primary_index]
        / np.maximum(total_letters, 1)
        * odds[primary_index]
        / odds.sum(axis=1)
        * bool(model.languages)
    )
    span_offsets = lengths_to_offsets(
        np.bincount(text_ids, minlength=text_count)
    ).astype(np.int32)
    return _build_struct_array(
        lang=names.take(np.where(total_letters > 0, primary, len(names) - 1)),
        score=score,
        letters=total_letters,
        spans=pa.ListArray.from_arrays(span_offsets, spans),
    )


def _build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
