"""NumPy and Arrow utilities for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

BLOCK_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BLOCK_BYTES`` unless the session already sets a limit.

    Spark's default batch is much larger, and several copies of it are held off-heap. The setting is not
    restored, because results are evaluated lazily, after the operator has returned.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in pairwise(
            [*find_run_starts((np.cumsum(sizes) - sizes) // block_bytes), len(batch)]
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would retain its peak allocation on top of NumPy's.
        pa.default_memory_pool().release_unused()


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, computed by repeatedly doubling the window size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixing function."""
    values = values.view(np.uint64) * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    values ^= values >> 29
    return values


def hash_bytes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value's bytes."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order: ``text`` is each word's text index, ``code`` its index in ``distinct``."""

    text: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def split_on_whitespace(texts: pa.Array) -> TokenizedWords:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    return TokenizedWords(
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
