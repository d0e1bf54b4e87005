"""Byte-pair encoding (BPE) and decoding of a corpus, with the same results as the ``tokenizers`` library.

The first pass counts word frequencies. The most frequent words are encoded once and compiled into a transducer (the
lexicon), which every executor fetches from the shared folder and memory-maps. A second, shuffle-free pass looks words
up in the lexicon and falls back to exact BPE merges, so lexicon size affects speed but never the token ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length, sha2
from pyspark.sql.types import StructType

from forgelake.llm.arrays import (
    flatten_bytes,
    split_at_offsets,
    merge_by_mask,
    concat_lists,
)
from forgelake.llm.expressions import sanitize_text
from forgelake.llm.lexicon import Lexicon, compile_lexicon
from forgelake.llm.memory import BATCH_BYTES, iter_blocks, limit_arrow_batch_size
from forgelake.llm.vocabulary import Vocabulary
from forgelake.operators.tasks import Batches, map_batches
from forgelake.sources.scratch import WorkFolder, shared_folder, snapshot

MAX_LEXICON_WORDS = 100_000

_ID_BYTES = 4
_MAX_LEXICON_WORD_LENGTH = 64
_BLOCK_BYTES = BATCH_BYTES // 2
_WORD_COUNTS_SCHEMA = pa.schema([("word", pa.string()), ("count", pa.int64())])


@dataclass(frozen=True)
class Encoder:
    """A vocabulary and the ``SparkFiles`` name of its lexicon, valid for the lifetime of the application."""

    vocabulary: Vocabulary
    lexicon_file: str


def build_encoder(
    documents: DataFrame,
    vocabulary: Vocabulary,
    lexicon_words: int = MAX_LEXICON_WORDS,
    text_column: str = "text",
) -> Encoder:
    """Build an encoder whose lexicon holds up to ``lexicon_words`` of the most frequent short words in ``documents``.

    Only those words are collected to the driver. The encoder also produces correct token ids for unseen text.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(sanitize_text(text_column).alias("text"))
    counts = map_batches(texts, partial(_count_words, vocabulary), _WORD_COUNTS_SCHEMA)
    words = _get_most_frequent_words(
        counts.filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH), lexicon_words
    )
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    entries |= {token: [token_id] for token, token_id in vocabulary.special_ids.items()}

    folder = WorkFolder(shared_folder(documents.sparkSession))
    lexicon_path = folder.location / f"{folder.location.name}.lexicon"
    lexicon_path.write_bytes(
        compile_lexicon({word.encode(): ids for word, ids in entries.items()})
    )
    folder.remove_on_exit()
    documents.sparkSession.sparkContext.addFile(
        lexicon_path.hadoop()[1].toUri().toString()
    )
    return Encoder(vocabulary, lexicon_path.name)


def encode(
    documents: DataFrame,
    encoder: Encoder,
    packed: bool = False,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full text, plus the ``decoded`` text if ``round_trip`` is set.

    Token ids are an array or, if ``packed``, one binary value of little-endian uint32s. No special tokens are added,
    but any that appear literally in the text are mapped to their ids. Null and empty texts produce no tokens. Every
    row is encoded, including duplicates, and empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    output_ddl = f"token_ids {'binary' if packed else 'array<int>'}{', decoded string' if round_trip else ''}"
    schema = StructType([texts.schema["id"], *StructType.fromDDL(output_ddl)])

    def encode_batches(batches: Batches) -> Batches:
        lexicon = Lexicon(SparkFiles.get(encoder.lexicon_file))
        for batch in batches:
            for block in iter_blocks(batch["text"], _BLOCK_BYTES):
                ids = encode_texts(batch["text"][block], encoder.vocabulary, lexicon)
                encoded = (
                    split_at_offsets(
                        ids.values.to_numpy(), ids.offsets.to_numpy()
                    ).cast(pa.binary())
                    if packed
                    else ids
                )
                decoded = [encoder.vocabulary.decode(ids)] if round_trip else []
                yield pa.record_batch(
                    [batch["id"][block], encoded, *decoded], schema.names
                )

    return map_batches(texts, encode_batches, schema).withColumnRenamed("id", id_column)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode array or packed token ids from :func:`encode`. Null decodes to empty text; unknown ids are skipped."""

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        if not pa.types.is_list(ids.type):
            data, offsets = flatten_bytes(ids)
            ids = pa.ListArray.from_arrays(
                (offsets // _ID_BYTES).astype(np.int32), data.view("<i4")
            )
        return vocabulary.decode(ids)

    return decode_ids(token_ids)


def round_trip_digests() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for a packed round trip, to compare two encoders."""
    return [
        (octet_length("token_ids") / _ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon
) -> pa.ListArray:
    """Return each text's token ids. Each distinct chunk is split once, and each distinct word is encoded once."""
    chunks, text_offsets = vocabulary.chunks(texts)
    chunks = chunks.dictionary_encode()
    chunk_words = vocabulary.words(chunks.dictionary)
    words = chunk_words.values.dictionary_encode()

    in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
    word_ids = merge_by_mask(
        in_lexicon, lexicon_ids, vocabulary.merge(words.dictionary.filter(~in_lexicon))
    )

    chunk_ids = concat_lists(word_ids.take(words.indices), chunk_words.offsets)
    return concat_lists(chunk_ids.take(chunks.indices), text_offsets)


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Collect the most frequent words, using the lowest frequency threshold that selects at most ``max_words``.

    A sort with a limit would send that many words from every task to a single task. There are far fewer distinct
    counts than words (at most the square root of twice their sum), so the counts are ranked instead.
    """
    totals = snapshot(counts.groupBy("word").agg(F.sum("count").alias("uses")))
    histogram = (
        totals.rows.groupBy("uses")
        .count()
        .withColumn("words", F.sum("count").over(Window.orderBy(desc("uses"))))
    )
    min_frequency = (
        histogram.filter(col("words") <= max_words).select(F.min("uses")).scalar()
    )
    words = (
        totals.rows.filter(col("uses") >= min_frequency)
        .toArrow()["word"]
        .combine_chunks()
    )
    totals.discard()
    return words


def _count_words(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        for block in iter_blocks(batch["text"], BATCH_BYTES):
            chunks, chunk_counts = (
                vocabulary.chunks(batch["text"][block])[0].value_counts().flatten()
            )
            words = vocabulary.words(chunks)
            counts = pa.table(
                [words.values, chunk_counts.take(words.value_parent_indices())],
                _WORD_COUNTS_SCHEMA,
            )
            totals = counts.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from totals.rename_columns(_WORD_COUNTS_SCHEMA.names).to_batches()
