"""Remove duplicate passages by hashing lines or paragraphs.

Each unit of text is normalised, hashed and grouped by digest across the corpus. The first occurrence is kept, and the
others are removed from their documents.

A passage is often pasted into the middle of a long line, where whole-line matching misses it. Long lines are therefore
split by content-defined chunking: a chunk ends at the word boundary with the minimum hash in each sliding window. This
depends only on nearby words, so identical lines produce identical chunks, as does a passage in a different context,
except at its two ends. Almost every short phrase occurs somewhere in a large corpus, so even the shortest chunk is
hashed over a full window of words.
"""

from __future__ import annotations

from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    rank,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from forgelake.llm.arrays import (
    lengths_to_offsets,
    flatten_code_points,
    split_at_offsets,
    positions_within_segments,
)
from forgelake.llm.expressions import sanitize_text
from forgelake.llm.memory import iter_blocks, limit_arrow_batch_size
from forgelake.operators.tasks import Batches, map_batches

_SEPARATOR_NEWLINES = {"line": 1, "paragraph": 2}
_UNIT_SCHEMA = "digest long, start int, length int, words int, salt int"
_BLOCK_BYTES = 2 << 20
# There are no cased letters or whitespace characters above this code point.
_CASE_FOLD_TABLE_SIZE = 0x20000


def remove_duplicate_spans(
    documents: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    piece_words: int | None = 13,
    min_words: int = 25,
    rank_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, cleaned ``text`` and ``removed`` spans (``start``, ``end`` and ``words``).

    Units are compared by 64-bit digest, ignoring case and whitespace. Unless ``piece_words`` is None, longer units are
    split into chunks of at most that many words, and a chunk only counts as a duplicate within a repeated passage of
    that length. The first occurrence by ``rank_column``, id and offset (nulls last) is kept. Later occurrences are
    removed with their trailing whitespace if adjacent ones total at least ``min_words``, which preserves common
    phrases. With the defaults, every duplicate passage over 50 words is detected, and at most 13 words remain at each
    end.

    Offsets refer to the original text. Texts without duplicates, including nulls, are returned unchanged. Rows with the
    same id, rank and text are treated as one document and all get the same result. Empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    rank_columns = [col(rank_column).alias("rank")] if rank_column else []
    # The version column distinguishes different texts that share an id.
    texts = documents.select(
        *rank_columns,
        col(id_column).alias("id"),
        F.hash(text_column).alias("version"),
        col(text_column).alias("text"),
    )
    key_columns = texts.columns[:-1]
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(_UNIT_SCHEMA)])
    extract_units = partial(_extract_units, _SEPARATOR_NEWLINES[unit], piece_words)
    units = map_batches(
        texts.withColumn("text", sanitize_text("text")), extract_units, schema
    )

    # Duplicates found within a task are salted to avoid skew: for a hot digest, only each task's earliest occurrences
    # are ranked against each other.
    digest_window = Window.partitionBy("digest", "salt").orderBy(
        *map(asc_nulls_last, key_columns), "start"
    )
    duplicates = units.withColumn("place", rank().over(digest_window)).where(
        "place > 1 OR salt > 0"
    )
    spans = _find_removal_spans(
        duplicates.select(
            struct(*key_columns).alias("document"), "start", "length", "words"
        ),
        min_words,
    )

    has_removals = col("removed").isNotNull()
    cleaned = _remove_spans(when(has_removals, sanitize_text("text")), col("removed"))
    return (
        texts.select(struct(*key_columns).alias("document"), "text")
        .join(spans, "document", "left")
        .select(
            col("document.id").alias(id_column),
            when(has_removals, cleaned).otherwise(col("text")).alias("text"),
            coalesce("removed", array()).alias("removed"),
        )
    )


def _find_removal_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent duplicate units and collect each document's spans of at least ``min_words`` into ``removed``."""
    end = col("start") + col("length")
    cumulative_window = (
        Window.partitionBy("document")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: all units in a contiguous run have the same number of non-duplicate characters before them.
    return (
        duplicates.repartition("document")
        .distinct()
        .withColumn("kept_before", end - F.sum("length").over(cumulative_window))
        .groupBy("document", "kept_before")
        .agg(
            F.min("start").alias("start"),
            F.max(end).alias("end"),
            F.sum("words").alias("words"),
        )
        .where(col("words") >= min_words)
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end", "words"))).alias("removed"))
    )


def _remove_spans(text: Column, removal_spans: Column) -> Column:
    def remove_from_text(original: str, spans: list[dict[str, int]]) -> str:
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(original),
        ]
        return "".join(
            original[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                original and remove_from_text(original, row_spans)
                for original, row_spans in rows
            ],
            texts.type,
        )

    return remove_spans_udf(text, removal_spans)


def _extract_units(
    line_feeds: int, piece_words: int | None, batches: Batches
) -> Batches:
    """Yield each document's units, with a positive ``salt`` on those the task already knows to be duplicates.

    A digest is cached only while it appears in every block, which bounds memory use and still covers hot keys.
    """
    case_fold_table = np.arange(0x110000, dtype=np.uint32)
    characters = map(chr, range(_CASE_FOLD_TABLE_SIZE))
    case_fold_table[:_CASE_FOLD_TABLE_SIZE] = [
        ord(" " if char.isspace() else char.lower()[0]) for char in characters
    ]
    first_occurrences = None
    for batch in batches:
        for rows in iter_blocks(batch["text"], _BLOCK_BYTES):
            block = _sort_and_deduplicate(batch[rows])
            text_indices, digests, *span_columns = _split_into_units(
                block["text"], case_fold_table, line_feeds, piece_words
            )
            document_keys = block.drop_columns("text").take(text_indices)
            columns = [
                *document_keys.columns,
                digests.view(np.int64),
                *(column.astype(np.int32) for column in span_columns),
            ]
            units = pa.table(
                columns,
                [*document_keys.schema.names, "digest", "start", "length", "words"],
            )
            is_duplicate, first_occurrences = _mark_duplicate_units(
                units, first_occurrences, document_keys.schema.names
            )
            salt = np.where(
                is_duplicate, np.arange(1, len(units) + 1, dtype=np.int32), 0
            )
            yield from units.append_column("salt", pa.array(salt)).to_batches()


def _mark_duplicate_units(
    units: pa.Table, first_occurrences: pa.Table | None, key_columns: list[str]
) -> tuple[np.ndarray, pa.Table]:
    """Return a duplicate mask for ``units`` and the first occurrence of each of their digests, counting cached ones."""
    candidates = units
    if first_occurrences is not None:
        candidates = pa.concat_tables(
            [
                units,
                first_occurrences.filter(
                    pc.is_in(first_occurrences["digest"], units["digest"])
                ),
            ]
        )
    # The sort is stable, so a document's units stay in order and a repeated row is never marked as its own duplicate.
    order = pc.sort_indices(
        candidates, [(name, "ascending") for name in key_columns]
    ).to_numpy()
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = pd.Index(candidates["digest"].to_numpy()[order]).duplicated()
    return is_duplicate[: len(units)], candidates.filter(~is_duplicate)


def _sort_and_deduplicate(block: pa.RecordBatch) -> pa.RecordBatch:
    key_columns = block.schema.names[:-1]
    block = block.sort_by([(name, "ascending") for name in key_columns])
    keys = list(map(repr, block.select(key_columns).to_pylist()))
    return block.filter([key != prev_key for key, prev_key in zip(keys, [None, *keys])])


def _split_into_units(
    texts: pa.Array,
    case_fold_table: np.ndarray,
    line_feeds: int,
    piece_words: int | None,
) -> tuple[np.ndarray, ...]:
    """Split texts into units and return each unit's text index, digest, start offset, length and word count."""
    code_points, text_offsets = flatten_code_points(texts)
    folded = case_fold_table.take(code_points)
    word_bounds = np.flatnonzero(np.diff(folded != ord(" "), prepend=False))
    word_starts = word_bounds[::2]
    words = (
        split_at_offsets(folded, np.append(word_bounds, len(code_points)))
        .take(np.arange(0, len(word_bounds), 2))
        .dictionary_encode()
    )
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_words), np.uint64)[
        words.indices.to_numpy()
    ]

    word_after_newline = np.searchsorted(
        word_starts, np.flatnonzero(code_points == ord("\n"))
    )
    is_unit_start = (
        np.bincount(word_after_newline, minlength=len(word_starts) + 1) >= line_feeds
    )
    is_unit_start[np.searchsorted(word_starts, text_offsets)] = True
    line_offsets = np.flatnonzero(is_unit_start)
    if piece_words:
        is_unit_start[_chunk_boundaries(hashes, is_unit_start[:-1], piece_words)] = True

    unit_offsets = np.flatnonzero(is_unit_start)
    first_words = unit_offsets[:-1]
    word_counts = np.diff(unit_offsets)
    digests = _window_digests(
        hashes, first_words, line_offsets, piece_words or len(hashes)
    )
    unit_starts = word_starts[first_words]
    text_indices = np.searchsorted(text_offsets, unit_starts, "right") - 1
    unit_ends = np.minimum(
        np.append(unit_starts, len(code_points))[1:], text_offsets[text_indices + 1] - 1
    )
    return (
        text_indices,
        digests,
        unit_starts - text_offsets[text_indices],
        unit_ends - unit_starts,
        word_counts,
    )


def _window_digests(
    hashes: np.ndarray,
    first_words: np.ndarray,
    line_offsets: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Hash ``window_size`` words starting at each index in ``first_words``.

    A window that would overrun its line or paragraph uses the last words of it instead, combined with the unit's offset
    within that window.
    """
    line_indices = np.searchsorted(line_offsets, first_words, "right") - 1
    sizes = np.minimum(np.diff(line_offsets)[line_indices], window_size)
    window_starts = np.minimum(first_words, line_offsets[line_indices + 1] - sizes)
    positions = positions_within_segments(sizes)
    terms = _hash_array(
        hashes[np.repeat(window_starts, sizes) + positions]
        + positions.astype(np.uint64)
    )
    return np.add.reduceat(terms, lengths_to_offsets(sizes)[:-1]) + (
        first_words - window_starts
    ).astype(np.uint64)


def _chunk_boundaries(
    hashes: np.ndarray, is_unit_start: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the word after the minimum-hash word boundary in each sliding window within a unit."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    # Pack the boundary hash into the high 32 bits and the word index into the low 32 bits. A window that spans two
    # units yields 0, the first word.
    min_hashes = np.where(
        is_unit_start,
        0,
        _hash_array(3 * np.roll(hashes, 1) + hashes) >> 32 << 32 | positions,
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return (min_hashes & 0xFFFFFFFF).astype(np.int64)


def _hash_array(values: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(values)
