"""Pre-tokenize texts into the words that BPE encodes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shoplake.llm.arrays import concat_bytes, concat_ranges

# The pre-tokenization pattern used by GPT-2 and GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of the distinct matches of ``pattern`` as bytes, and each text's indices into it.

    As a fast path, ``SPLIT_PATTERN`` runs only on distinct pre-split segments, and skips segments that
    consist of letters with an optional leading space.
    """
    if pattern != SPLIT_PATTERN:
        matches = _matches(texts, pattern)
        words = matches.values.dictionary_encode()
        return words.dictionary.cast(pa.binary()), pa.ListArray.from_arrays(
            matches.offsets, words.indices
        )

    segments = _split_at_safe_boundaries(texts)
    encoded = segments.values.dictionary_encode()
    is_single_word = pc.match_substring_regex(encoded.dictionary, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    matches = _matches(encoded.dictionary.filter(~is_single_word), pattern)
    words = pa.concat_arrays(
        [matches.values, encoded.dictionary.filter(is_single_word)]
    ).dictionary_encode()

    starts = len(matches.values) - 1 + np.cumsum(is_single_word)
    counts = np.ones(len(is_single_word), np.int32)
    starts[~is_single_word], counts[~is_single_word] = (
        matches.offsets[:-1],
        matches.value_lengths(),
    )
    starts = starts[encoded.indices]
    counts = counts[encoded.indices]
    offsets = np.append(0, np.cumsum(counts))[segments.offsets].astype(np.int32)
    codes = pa.ListArray.from_arrays(
        offsets, words.indices.take(concat_ranges(starts, counts))
    )
    return words.dictionary.cast(pa.binary()), codes


def _matches(texts: pa.Array, pattern: str) -> pa.ListArray:
    matches = map(regex.compile(pattern).findall, texts.to_numpy(zero_copy_only=False))
    return pa.array(matches, pa.list_(pa.string()), size=len(texts))


def _split_at_safe_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split texts at positions that are always ``SPLIT_PATTERN`` match boundaries.

    These are before each space adjacent to a printable ASCII character, and between an ASCII letter and
    a following ASCII non-letter.
    """
    data, offsets = concat_bytes(texts)
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:]
    )
    # The byte after a text's trailing space belongs to the next text, so it must not trigger a split.
    is_boundary[offsets[1:] - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), segments
    )
