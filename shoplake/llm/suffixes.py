"""Exact substring deduplication using a suffix sort truncated at the minimum match length.

Suffixes are sorted by most-significant-digit (MSD) radix sort on only their first ``min_bytes`` bytes,
called their *window*. The groups that remain tied are exactly the duplicate windows.

The first digit is the partition key: the window's *anchor* (minimizer), the minimum hash of its short
fixed-length substrings. Equal windows share an anchor, and adjacent windows usually do too, so a run of
suffixes with the same anchor is shuffled as one text snippet rather than one window per suffix. The
remaining digits are the raw bytes, so hashes affect only partitioning, not correctness.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lit, pmod, xxhash64

from shoplake.llm.arrays import (
    split_into_blocks,
    hash_bytes,
    concat_bytes,
    concat_ranges,
    find_run_starts,
    hash_int64,
    sliding_minima,
)
from shoplake.llm.bundles import BundleConfig, KeyedShuffle
from shoplake.llm.documents import ROW_KEY_COLUMNS, measure_corpus
from shoplake.llm.spans import (
    SPAN_SCHEMA,
    remove_spans,
    get_unmatched_pieces,
    build_pieces,
    settle_copies,
    get_duplicate_spans,
)
from shoplake.sources.scratch import materialize, release

# Batch size for snippet extraction and suffix sorting, chosen so that the arrays fit in the CPU cache.
_SUFFIXES_PER_BATCH = 2**17
_SNIPPET_OVERHEAD_BYTES = 40
# Within a bucket, anchors that match on this many bits are sorted together.
_ANCHOR_BITS = 22
# Hot anchors are detected by sampling one in this many documents.
_SAMPLE_STEP = 32
# Any anchor beyond this limit accounts for less than a millionth of all snippets.
_MAX_HOT_ANCHORS = 2**20


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    bundling: BundleConfig = BundleConfig(),
    waves: int = 2,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a lower ``doc_id``.

    Matching uses the UTF-8 bytes of the original input. Matches never cross document boundaries, and
    duplicates within one document, or among rows with the same ``doc_id``, are retained. Null text is
    treated as empty, and text shorter than ``min_bytes`` is unchanged. See
    :func:`~shoplake.llm.spans.remove_spans` for the columns returned per row. Other columns are ignored,
    and empty input gives empty output.

    The snippets total more than twice the size of the texts, so anchors are processed in ``waves``
    passes. Each pass rereads the texts and releases its shuffle data before the next begins.
    """
    if min_bytes < 2 or waves < 1:
        raise ValueError("min_bytes must be at least 2, and waves at least 1")
    corpus = measure_corpus(docs)
    texts = corpus.rows.select(*ROW_KEY_COLUMNS, "text")
    suffixes_per_snippet = (min_bytes - _anchor_length(min_bytes)) / 2 + 1
    snippet_bytes = min_bytes + suffixes_per_snippet + _SNIPPET_OVERHEAD_BYTES
    hot_anchors = _find_hot_anchors(
        texts, min_bytes, bundling.bucket_bytes / snippet_bytes / 4
    )
    flag_duplicates = partial(settle_copies, content="snippet", order=["id"])
    record_bytes = corpus.text_bytes / suffixes_per_snippet * snippet_bytes / waves
    anchor_shuffle = KeyedShuffle(
        docs.sparkSession, bundling, flag_duplicates, record_bytes, _ANCHOR_BITS
    )

    def find_spans_in_wave(wave: int) -> DataFrame:
        bundles = anchor_shuffle.send(
            texts,
            partial(
                _extract_snippets,
                window=min_bytes,
                crowded=hot_anchors,
                wave=wave,
                waves=waves,
            ),
        )
        return anchor_shuffle.receive(
            bundles, partial(_find_duplicate_spans, window=min_bytes), SPAN_SCHEMA
        )

    spans_by_wave = [
        materialize(find_spans_in_wave(wave), "repeated-windows")
        for wave in range(waves)
    ]
    deduplicated = remove_spans(corpus.rows, reduce(DataFrame.union, spans_by_wave))
    release(*spans_by_wave)
    return deduplicated


def find_duplicate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return indices into ``starts`` of suffixes whose group and first ``depth`` bytes match one with a lower id.

    ``groups`` must be small integers in ascending order. Each pass sorts by a 64-bit key that packs the
    group with as many of the next bytes as fit. Groups with only one distinct id skip further passes.
    """
    words = _to_uint64_words(data, ">")
    suffixes = np.arange(len(starts))
    groups = groups.astype(np.uint64)
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        width = min((63 - int(groups[-1]).bit_length()) // 8, depth - sorted_bytes)
        keys = (groups << 8 * width) | (
            words[starts[suffixes] + sorted_bytes] >> 64 - 8 * width
        )
        # Few groups split after the first pass, and the stable sort is fast on nearly sorted input.
        order = np.argsort(keys, stable=sorted_bytes > 0)
        suffixes = suffixes[order]
        groups, has_multiple_ids = _group_sorted_keys(keys[order], ids[suffixes])
        suffixes = suffixes[has_multiple_ids]
        groups = groups[has_multiple_ids].astype(np.uint64)
        sorted_bytes += width
    if not len(suffixes):
        return suffixes
    group_starts = find_run_starts(groups)
    min_ids = np.repeat(
        np.minimum.reduceat(ids[suffixes], group_starts),
        np.diff(group_starts, append=len(suffixes)),
    )
    return np.sort(suffixes[ids[suffixes] > min_ids])


def _group_sorted_keys(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal sorted keys, returning each key's group index and whether that group has multiple distinct ids."""
    group_starts = find_run_starts(keys)
    groups = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(keys))
    )
    has_multiple_ids = np.zeros(len(group_starts), bool)
    has_multiple_ids[groups[ids != ids[group_starts][groups]]] = True
    return groups, has_multiple_ids[groups]


def _anchor_length(window: int) -> int:
    """Return the anchor length in bytes. Shorter anchors give fewer snippets; longer ones reduce skew."""
    return max(window // 3, 1)


def _to_uint64_words(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the eight bytes starting at each offset as a uint64, zero-padded past the end."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )


def _find_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of each window of ``data``."""
    length = _anchor_length(window)
    words = _to_uint64_words(data, "<")
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, length, 8):
        excess_bytes = max(offset + 8 - length, 0)
        hashes = hash_int64(
            hashes ^ (words[offset : offset + count] << 8 * excess_bytes)
        )
    return sliding_minima(hashes, window - length + 1)


def _extract_snippets(
    batches: Iterator[pa.RecordBatch],
    window: int,
    crowded: np.ndarray,
    wave: int = 0,
    waves: int = 1,
) -> Iterator[pa.Table]:
    """Yield pieces for one wave's anchors, each with a ``snippet`` covering a run of windows that share an anchor.

    ``crowded`` holds the sorted keys of hot anchors. To avoid skew, their windows are emitted individually
    and keyed by a hash of the whole window.
    """
    for block in split_into_blocks(batches):
        data, offsets = concat_bytes(block["text"])
        sizes = np.diff(offsets)
        window_counts = np.maximum(sizes - window + 1, 0)
        run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
        is_full_window = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        for chunk_start in range(0, len(data) - window + 1, _SUFFIXES_PER_BATCH):
            chunk = data[chunk_start : chunk_start + _SUFFIXES_PER_BATCH + window - 1]
            anchors = _find_anchors(chunk, window)
            is_valid = is_full_window[chunk_start : chunk_start + len(anchors)]
            starts = find_run_starts(anchors, is_valid)
            counts = np.diff(starts, append=len(anchors))
            keys = hash_int64(anchors[starts])
            is_selected = is_valid[starts] & ((keys >> 48) % waves == wave)
            starts, counts, keys = (
                starts[is_selected],
                counts[is_selected],
                keys[is_selected],
            )

            is_hot = np.searchsorted(crowded, keys, "right") > np.searchsorted(
                crowded, keys, "left"
            )
            hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
            starts = np.append(starts[~is_hot], hot_starts)
            lengths = np.append(counts[~is_hot], np.ones_like(hot_starts)) + (
                window - 1
            )
            chunk_bytes = chunk.tobytes()
            snippets = pa.array(
                [
                    chunk_bytes[start:stop]
                    for start, stop in zip(starts.tolist(), (starts + lengths).tolist())
                ],
                pa.binary(),
            )
            keys = np.append(
                keys[~is_hot], hash_bytes(snippets[len(starts) - len(hot_starts) :])
            )
            yield build_pieces(
                block, offsets, chunk_start + starts, lengths, keys
            ).append_column("snippet", snippets)


def _find_hot_anchors(
    texts: DataFrame, window: int, most_snippets: float
) -> np.ndarray:
    """Return the sorted keys of anchors with too many distinct snippets for one bucket, e.g. from boilerplate.

    Counts are estimated from a sample. The choice of hot anchors never affects the deduplication result.
    """

    def emit_keyed_snippets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in _extract_snippets(batches, window, np.empty(0, np.uint64)):
            keys = pieces["key"].to_numpy().view(np.int64)
            yield pa.record_batch(
                {"key": keys, "snippet": pieces["snippet"].combine_chunks()}
            )

    hot_anchors = (
        texts.where(pmod(xxhash64(*ROW_KEY_COLUMNS), lit(_SAMPLE_STEP)) == 0)
        .mapInArrow(emit_keyed_snippets, "key bigint, snippet binary")
        .groupBy("key")
        .agg(count_distinct(xxhash64("snippet")).alias("snippets"))
        .where(col("snippets") > max(most_snippets / _SAMPLE_STEP, 1))
        .orderBy(desc("snippets"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["key"].to_numpy().view(np.uint64))


def _find_duplicate_spans(pieces: pa.Table, window: int) -> pa.Table:
    """Sort one bucket's suffixes in chunks of anchors and return the spans of the duplicate windows."""
    span_tables, snippets = [get_duplicate_spans(pieces)], get_unmatched_pieces(pieces)
    keys = snippets["key"].to_numpy()
    order = np.argsort(keys)
    _, has_multiple_ids = _group_sorted_keys(
        keys[order], snippets["id"].to_numpy()[order]
    )
    snippets = snippets.take(order[has_multiple_ids])

    group_starts = find_run_starts(snippets["key"].to_numpy())
    cumulative_suffixes = np.cumsum(
        snippets["length"].to_numpy() - (window - 1), dtype=np.int64
    )
    chunk_starts = group_starts[
        find_run_starts(cumulative_suffixes[group_starts] // _SUFFIXES_PER_BATCH)
    ]
    span_tables += [
        _find_duplicate_spans_in_chunk(snippets[start:stop], window)
        for start, stop in pairwise([*chunk_starts, len(snippets)])
    ]
    return pa.concat_tables(span_tables)


def _find_duplicate_spans_in_chunk(snippets: pa.Table, window: int) -> pa.Table:
    data, offsets = concat_bytes(snippets["snippet"].combine_chunks())
    counts = np.diff(offsets) - (window - 1)
    snippet_indices, starts = np.repeat(
        np.arange(len(snippets)), counts
    ), concat_ranges(offsets[:-1], counts)
    anchor_groups = np.unique_inverse(snippets["key"].to_numpy()).inverse_indices
    duplicate_indices = find_duplicate_suffixes(
        data,
        starts,
        anchor_groups[snippet_indices],
        snippets["id"].to_numpy()[snippet_indices],
        window,
    )

    snippet_indices, starts = (
        snippet_indices[duplicate_indices],
        starts[duplicate_indices],
    )
    run_starts = find_run_starts(snippet_indices, starts - np.arange(len(starts)))
    lengths = np.diff(run_starts, append=len(starts)) + (window - 1)
    snippet_indices, starts = snippet_indices[run_starts], starts[run_starts]
    return pa.table(
        {
            **{name: snippets[name].take(snippet_indices) for name in ROW_KEY_COLUMNS},
            "start": (
                snippets["start"].to_numpy()[snippet_indices]
                + starts
                - offsets[snippet_indices]
            ).astype(np.int32),
            "length": lengths.astype(np.int32),
        }
    )
