"""Unicode script lookup, and tokenization of text into runs of letters from the same script."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import flatten_bytes, flatten_code_points, split_at_offsets

# Inclusive code point ranges of the most common scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    table = np.full(0x110000, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    return table


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order, each with its ``text`` index, offsets in that text and ``form`` index.

    Forms are dictionary-encoded, with code points in ``letters``, offsets in ``form_bounds`` and script ids in
    ``form_scripts``.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    letters: np.ndarray
    form_bounds: np.ndarray
    form_scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, script_table: np.ndarray) -> TokenizedTexts:
        """Tokenize texts at script boundaries, using the table from :func:`build_script_table`."""
        code_points, text_offsets = flatten_code_points(texts)
        script_ids = script_table.take(code_points)
        run_offsets = np.concatenate(
            [
                [0],
                np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1,
                [len(code_points)],
            ]
        )
        letter_runs = np.flatnonzero(script_ids[run_offsets[:-1]] != NO_LETTER)
        forms = (
            split_at_offsets(code_points, run_offsets)
            .take(letter_runs)
            .dictionary_encode()
        )
        form_bytes, byte_offsets = flatten_bytes(forms.dictionary)
        letters = form_bytes.view(np.uint32)
        form_bounds = byte_offsets // code_points.itemsize

        start = run_offsets[letter_runs]
        end = run_offsets[letter_runs + 1]
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
        )
        text_start = text_offsets[text_ids]
        form_scripts = script_table[letters[form_bounds[:-1]]]
        return cls(
            text_ids,
            start - text_start,
            end - text_start,
            forms.indices.to_numpy(),
            letters,
            form_bounds,
            form_scripts,
        )
