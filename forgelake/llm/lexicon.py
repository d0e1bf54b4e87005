"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mappable format.

Words with a common prefix share states, as in a trie. Each id is emitted as soon as the bytes read determine it, so
words with a common suffix have the same remaining output and share those states too (Mihov and Maurel, "Direct
construction of minimal acyclic subsequential transducers", 2001).

The file is a sequence of 32-bit integers: the start state, the arc count, the sorted arc keys (state and label), the
arc targets, the output offsets for each arc, and the outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate, chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import flatten_bytes, concat_lists

_WORD_END = 256
_LABEL_COUNT = _WORD_END + 1
_FINAL_STATE = 0

_TokenIds = tuple[int, ...]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST mapping exactly these words to their ids. Words must be reasonably short."""
    states: dict[tuple[tuple[int, _TokenIds, int], ...], int] = {(): _FINAL_STATE}

    def build_state(words: list[bytes], depth: int) -> tuple[_TokenIds, int]:
        """For words that share a prefix, return their common leading ids and the state that emits the rest."""
        arcs = []
        for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            if byte:
                arcs.append((byte[0], *build_state(list(group), depth + 1)))
            else:
                arcs.append((_WORD_END, tuple(entries[next(group)]), _FINAL_STATE))
        prefix_ids = commonprefix([ids for _, ids, _ in arcs]) if depth else ()
        signature = tuple(
            sorted(
                (label, ids[len(prefix_ids) :], target) for label, ids, target in arcs
            )
        )
        return prefix_ids, states.setdefault(signature, len(states))

    _, start = build_state(sorted(entries), 0)
    arcs = [
        (state * _LABEL_COUNT + label, target, ids)
        for out_arcs, state in states.items()
        for label, ids, target in out_arcs
    ]
    # Append a sentinel arc that never matches, so binary search results stay in bounds.
    keys, targets, outputs = zip(*arcs, (len(states) * _LABEL_COUNT, _FINAL_STATE, ()))
    values = chain(
        (start, len(keys)),
        keys,
        targets,
        accumulate(map(len, outputs), initial=0),
        *outputs,
    )
    return np.array(list(values), "<i4").tobytes()


class Lexicon:
    """A compiled lexicon file, memory-mapped so that all tasks on a host share its pages."""

    def __init__(self, path: str):
        values = np.asarray(np.memmap(path, "<i4", "r"))
        self._start, arc_count = values[:2]
        self._keys, self._targets, offsets, outputs = np.split(
            values[2:], [arc_count, 2 * arc_count, 3 * arc_count + 1]
        )
        self._outputs = pa.ListArray.from_arrays(offsets, outputs)

    @property
    def state_count(self) -> int:
        return int(self._keys[-1]) // _LABEL_COUNT

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. Vectorized across words, one byte per step."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _WORD_END)
        offsets = offsets + np.arange(len(offsets))

        matched_arcs = np.full(len(labels), len(self._keys) - 1)
        positions = offsets[:-1]
        states = np.full(len(words), self._start)
        while len(positions):
            keys = states * _LABEL_COUNT + labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            exists = self._keys[arcs] == keys
            matched_arcs[positions[exists]] = arcs[exists]
            is_active = exists & (labels[positions] != _WORD_END)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        is_known = matched_arcs[offsets[1:] - 1] != len(self._keys) - 1
        return is_known, concat_lists(self._outputs.take(matched_arcs), offsets).filter(
            is_known
        )
