"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cuadre.llm.batches import lengths_to_offsets, to_binary

# Standard byte-level BPE pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile("'s|'t|'re|'ve|'m|'ll|'d")
_OTHER, _LETTER, _DIGIT, _WHITE = range(4)

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str) -> Splitter:
    """Build a function that returns all pattern matches as bytes, and the match count per text.

    The standard pattern depends only on the classes of adjacent characters, so it is vectorized
    over whole arrays. Any other pattern falls back to regex matching one text at a time.
    """
    if pattern == SPLIT_PATTERN:
        char_class_table = _build_char_class_table()
        return lambda strings: _split_by_char_class(strings, char_class_table)
    compiled = regex.compile(pattern)

    def split_by_regex(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matches = [
            [match[0] for match in compiled.finditer(text)]
            for text in strings.to_pylist()
        ]
        match_lists = pa.array(matches, pa.list_(pa.binary()))
        return match_lists.flatten(), match_lists.value_lengths().to_numpy()

    return split_by_regex


def _split_by_char_class(
    strings: pa.Array, char_class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    joined = "".join(strings.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True

    # Split where the character class changes, except that a space attaches to the next word. Also
    # split before the last character of a whitespace run that is followed by non-whitespace.
    classes = char_class_table[code_points]
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_split[:-2] |= (
        (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_text_boundary[1:-1]
    )
    for match in _CONTRACTION.finditer(joined):
        start, end = match.span()
        if is_split[start] and not is_text_boundary[start + 1 : end].any():
            is_split[start + 1], is_split[end] = False, True

    utf8_bytes = np.frombuffer(joined.encode() + b" ", np.uint8)
    char_offsets = np.flatnonzero(is_split)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[char_offsets]
    return to_binary(utf8_bytes, np.diff(byte_offsets)), np.diff(
        np.searchsorted(char_offsets, text_offsets)
    )


def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_class_table[match.start() : match.end()] = char_class
    return char_class_table
