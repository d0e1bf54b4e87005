"""Pre-tokenization, BPE merging and decoding for a vocabulary loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from forgelake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    split_at_offsets,
    merge_by_mask,
)

# Default word pattern for a byte-level pre-tokenizer that does not define its own.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word pattern (drops whitespace) and matching normalisers for vocabularies with an end-of-word suffix.
SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Characters that never compose, and whose category and lowercase mapping are the same in every Unicode version.
_STABLE_CHAR_RANGES = (
    r"\t\n\r\x20-\x7e\xa0-\x{24f}\x{400}-\x{481}\x{2010}-\x{2027}\x{4e00}-\x{9fa5}"
)
# UTF-8 leading bytes of all whitespace characters.
_SPACE_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Bytes that map to themselves in a byte-level token. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SHORT_WORD_BYTES = 48
_CHUNKS_PER_BATCH = 1_000


class Vocabulary:
    """A BPE vocabulary, either byte-level or lowercasing with an end-of-word suffix. Other kinds are rejected."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        self._pattern, self._lowers = _parse_tokenizer_rules(config)
        self._front_end = json.dumps(
            {
                **config,
                "model": {**model, "vocab": {}, "merges": []},
                "added_tokens": [],
            }
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        symbols = [
            chr(256 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]
        self._byte_of = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        token_to_id = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([token_to_id[symbol] for symbol in symbols], np.int64)
        self._last_byte_ids = np.array(
            [token_to_id[symbol + word_suffix] for symbol in symbols], np.int64
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )

        id_to_token = {
            token_id: token
            for token, token_id in {**token_to_id, **self.special_ids}.items()
        }
        to_bytes, self._separator = (
            (self._bytes_of, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._spellings = pa.array(
            [to_bytes(id_to_token[token_id]) for token_id in range(len(id_to_token))],
            pa.binary(),
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks and return the chunks with each text's offset into them.

        Splits are made only before spaces that no word, special token or normalisation can span.
        """
        data, offsets = flatten_bytes(texts)
        can_start_word = np.ones(256, bool)
        can_start_word[
            [*_SPACE_BYTES, *(token.encode()[0] for token in self.special_ids)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = can_start_word[data[spaces + 1]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return split_at_offsets(data, chunk_offsets), np.searchsorted(
            chunk_offsets, offsets
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into normalised words and special tokens.

        Outside ``_STABLE_CHAR_RANGES``, results depend on the Unicode version. Chunks with such characters fall back to
        the tokenizer file's own normaliser and pre-tokenizer, which is slower but guaranteed to match its output.
        """
        chunks = chunks.cast(pa.large_string())
        fallback_pattern = "|".join(
            [f"[^{_STABLE_CHAR_RANGES}]", *map(regex.escape, self.special_ids)]
        )
        needs_fallback = pc.match_substring_regex(chunks, fallback_pattern).to_numpy(
            zero_copy_only=False
        )
        fast_split = regex.compile(self._pattern).findall
        fallback_split = self._careful_splitter()
        normalize = str.lower if self._lowers else str
        return merge_by_mask(
            needs_fallback,
            _split_in_batches(
                chunks.filter(needs_fallback), lambda texts: map(fallback_split, texts)
            ),
            _split_in_batches(
                chunks.filter(~needs_fallback),
                lambda texts: map(fast_split, map(normalize, texts)),
            ),
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by merging its lowest-ranked pair (leftmost on ties) until no merge applies."""
        data, offsets = flatten_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]

        # Each word's token ids are written at the start of its own byte range.
        ids = np.full(len(data), -1, np.int32)
        self._merge_short(symbols, starts, lengths, ids)
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            merged = self._merge_long(
                symbols[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            ids[offsets[word_index] : offsets[word_index] + len(merged)] = merged
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets].astype(np.int32), ids[ids >= 0]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Null and unknown ids are skipped."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        ]
        token_bytes = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._spellings.take(flat_ids[is_known])
        )
        texts = pc.binary_join(token_bytes, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _bytes_of(self, token: str) -> bytes:
        return (
            token.encode()
            if token in self.special_ids
            else token.translate(self._byte_of).encode("latin-1")
        )

    def _careful_splitter(self) -> Callable[[str], list[str]]:
        tokenizer = Tokenizer.from_str(self._front_end)
        normalize = tokenizer.normalizer.normalize_str if self._lowers else str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_token_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        def split(chunk: str) -> list[str]:
            words = []
            for part in special_token_pattern.split(chunk):
                if part in self.special_ids:
                    words.append(part)
                else:
                    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                        normalize(part)
                    )
                    words += [self._bytes_of(word).decode() for word, _ in pre_tokens]
            return words

        return split

    def _merge_short(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Apply one vectorised merge to all words of equal length, then batch them with words one symbol shorter."""
        offsets, batch = np.empty(0, np.int64), np.empty(
            (0, _SHORT_WORD_BYTES), np.int64
        )
        for width in range(_SHORT_WORD_BYTES, 0, -1):
            new_offsets = starts[lengths == width]
            columns = np.arange(width)
            offsets, batch = np.concatenate([offsets, new_offsets]), np.concatenate(
                [batch, symbols[new_offsets[:, None] + columns]]
            )
            if width == 1:
                ids[offsets] = batch[:, 0]
                return
            pairs = batch[:, :-1] << 32 | batch[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # A pair with no merge rule has rank -1, which is the maximum value when viewed as unsigned.
            merge_pos = ranks.view(np.uintp).argmin(axis=1)
            best_rank = ranks[np.arange(len(batch)), merge_pos]
            ids[offsets[best_rank < 0, None] + columns] = batch[best_rank < 0]
            offsets, batch, merge_pos, best_rank = (
                values[best_rank >= 0]
                for values in (offsets, batch, merge_pos, best_rank)
            )
            batch = np.where(
                columns[:-1] < merge_pos[:, None], batch[:, :-1], batch[:, 1:]
            )
            batch[np.arange(len(batch)), merge_pos] = self._merged[best_rank]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one word using a priority queue, which runs in near-linear time for any word length."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or next_pos[left] == end or symbols[left] < 0:
                return None
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        def push_pair(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for pos in range(end):
            push_pair(pos)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol >= 0]


def _split_in_batches(
    chunks: pa.Array, split: Callable[[Iterable[str]], Iterable[list[str]]]
) -> pa.ListArray:
    """Split chunks in small batches, since words take ten times as much memory as Python objects."""
    batches = (
        chunks.slice(start, _CHUNKS_PER_BATCH)
        for start in range(0, len(chunks) + 1, _CHUNKS_PER_BATCH)
    )
    texts = (batch.to_numpy(zero_copy_only=False) for batch in batches)
    return pa.concat_arrays(
        [pa.array(split(batch), pa.list_(pa.string())) for batch in texts]
    )


def _parse_tokenizer_rules(config: dict[str, Any]) -> tuple[str, bool]:
    """Validate that the tokenizer config is supported, and return its word pattern and whether it lowercases text."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    patterns = [step.get("pattern", {}).get("Regex") for step in split_steps]
    if last_step.get("use_regex"):
        patterns.append(BYTE_LEVEL_WORD_PATTERN)
    lowercase = config["normalizer"] == {
        "type": "Sequence",
        "normalizers": _LOWERCASE_NORMALIZERS,
    }

    def is_supported_added_token(token: dict[str, Any]) -> bool:
        is_word = regex.fullmatch(patterns[0], token["content"]) or regex.search(
            r"\s", token["content"]
        )
        return not (
            is_word
            or token["normalized"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        )

    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (lowercase or config["normalizer"] is None)
        and patterns
        == [SPACELESS_WORD_PATTERN if lowercase else BYTE_LEVEL_WORD_PATTERN]
        and (last_step["type"], last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
        and all(map(is_supported_added_token, config["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE vocabularies and lower-casing ones with word ends are supported."
        )
    return patterns[0], lowercase
