"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at each local minimum. A boundary
therefore depends only on the few dozen bytes around it. Copies of a passage are chunked identically
at any offset, and an insertion affects only the chunks it touches. Chunks are then deduplicated by
digest. Unlike a suffix sort, this finds duplicates without shuffling any text, at the cost of leaving
the partial chunk at either end of a passage.

In text with a short period, such as a single repeated word, the minimum hash recurs once per period.
These regions are split at every few tied minima, which yields identical chunks regardless of phase.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shoplake.llm.arrays import (
    split_into_blocks,
    concat_bytes,
    hash_int64,
    sliding_minima,
)
from shoplake.llm.bundles import BundleConfig, KeyedShuffle
from shoplake.llm.documents import ROW_KEY_COLUMNS, measure_corpus
from shoplake.llm.spans import (
    SPAN_SCHEMA,
    remove_spans,
    build_pieces,
    settle_copies,
    get_duplicate_spans,
)

# A random 32-bit value for each byte.
GEAR_TABLE = (hash_int64(np.arange(1, 257)) >> 32).astype(np.uint32)
# Each new byte shifts the hash by this many bits, giving a 16-byte rolling window.
GEAR_SHIFT = 2

_NO_BOUNDARY = np.iinfo(np.uint32).max
_PIECE_BYTES = 32


def remove_repeated_chunks(
    docs: DataFrame,
    chunk_bytes: int = 32,
    min_bytes: int = 96,
    bundling: BundleConfig = BundleConfig(),
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` whose chunks all occur earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Duplicate rows do not precede each other. Chunks average ``chunk_bytes``, never split a character, and are
    compared by a 64-bit digest. Shorter spans are kept, since common phrases repeat by chance. Null text is
    treated as empty. Returns the output of :func:`~shoplake.llm.spans.remove_spans` for each row.
    Other columns are ignored, and empty input yields empty output.
    """
    if chunk_bytes < 2:
        raise ValueError("chunk_bytes must be at least 2")
    corpus = measure_corpus(docs)
    resolve_duplicates = partial(settle_copies, content="key", order=["id", "start"])
    digest_shuffle = KeyedShuffle(
        docs.sparkSession,
        bundling,
        resolve_duplicates,
        corpus.text_bytes / chunk_bytes * _PIECE_BYTES,
    )
    bundles = digest_shuffle.send(
        corpus.rows.select(*ROW_KEY_COLUMNS, "text"),
        partial(_chunks, chunk_bytes=chunk_bytes),
    )
    spans = digest_shuffle.receive(
        bundles,
        lambda chunks: get_duplicate_spans(resolve_duplicates(chunks)),
        SPAN_SCHEMA,
    )
    return remove_spans(corpus.rows, spans, min_bytes)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` at each byte by repeatedly doubling the window."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size * GEAR_SHIFT < 32:
        hashes[window_size:] += hashes[:-window_size] << window_size * GEAR_SHIFT
        window_size *= 2
    return hashes


def find_chunk_starts(data: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Return the chunk start offsets of a UTF-8 text: 0, and each character whose hash is a local minimum."""
    if not len(data):
        return np.empty(0, np.int64)
    radius = chunk_bytes // 2
    padded_hashes = np.full(len(data) + 2 * radius, _NO_BOUNDARY, np.uint32)
    hashes = padded_hashes[radius:-radius]
    np.copyto(hashes, compute_gear_hashes(data), where=(data & 0xC0) != 0x80)
    window_minima = sliding_minima(padded_hashes, radius)
    is_local_min = (
        (hashes <= window_minima[: len(data)])
        & (hashes <= window_minima[radius + 1 :])
        & (hashes != _NO_BOUNDARY)
    )
    boundaries = _thin_tied_minima(np.flatnonzero(is_local_min), radius)
    return np.append(0, boundaries[boundaries > 0])


def _thin_tied_minima(positions: np.ndarray, radius: int) -> np.ndarray:
    """Downsample each run of tied minima, with a stride of the smallest multiple of its period above ``radius``.

    The first and last minima of a run are kept, so that adjacent chunks do not depend on its length.
    """
    gaps = np.diff(positions, prepend=-radius - 1)
    indices = np.arange(len(positions))
    is_run_start = gaps > radius
    indices_in_run = indices - np.maximum.accumulate(indices * is_run_start)
    return positions[
        (indices_in_run % (radius // gaps + 1) == 0) | np.roll(is_run_start, -1)
    ]


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """Split texts into chunk records keyed by content digest."""
    for block in split_into_blocks(batches):
        data, offsets = concat_bytes(block["text"])
        starts = np.concatenate(
            [
                start + find_chunk_starts(data[start:stop], chunk_bytes)
                for start, stop in pairwise(offsets.tolist())
            ]
        )
        text = data.tobytes()
        digests = (
            xxhash.xxh3_64_intdigest(text[start:stop])
            for start, stop in pairwise([*starts.tolist(), len(text)])
        )
        lengths = np.diff(starts, append=len(text))
        yield build_pieces(
            block,
            offsets,
            starts,
            lengths,
            np.fromiter(digests, np.uint64, len(starts)),
        )
