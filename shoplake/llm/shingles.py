"""Build document shingle sets and prefilter documents that cannot be similar to any other.

Text is ASCII-lowercased and tokenized on ASCII whitespace. A shingle set holds the 64-bit hashes of a
text's distinct word n-grams of length ``size``. A text with fewer words has a single shingle made of
all of them, and a text with no words has an empty set.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shoplake.llm.arrays import (
    split_into_blocks,
    hash_bytes,
    concat_ranges,
    find_run_starts,
    hash_int64,
    split_on_whitespace,
)
from shoplake.llm.bundles import BUNDLE_SCHEMA, BundleConfig, KeyedShuffle
from shoplake.llm.documents import ROW_KEY_COLUMNS, Corpus, join_annotations
from shoplake.sources.scratch import materialize, materialize_and_release

_RECORD_BYTES_PER_TEXT_BYTE = 4
# Shingles in a bucket that match on this many bits count as shared. Collisions only add false-positive candidates.
_KEY_BITS = 32


def build_shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return each text's distinct shingle hashes as bigints in ascending order."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    counts = np.bincount(words.text, minlength=len(texts))
    # Zero-pad after each text's words so that a short text still forms one full-length shingle.
    padded = np.zeros(len(words.code) + size * len(texts), np.uint64)
    text_starts = np.cumsum(counts + size) - (counts + size)
    padded[concat_ranges(text_starts, counts)] = hash_bytes(words.distinct)[words.code]

    counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    shingle_starts = concat_ranges(text_starts, counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(size):
        hashes = hash_int64(hashes + padded[shingle_starts + offset])
    shingles = hashes.view(np.int64)
    offsets = np.append(0, np.cumsum(counts))
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = find_run_starts(
        shingles, np.repeat(np.arange(len(texts)), counts)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(distinct_indices, offsets).astype(np.int32),
        shingles[distinct_indices],
    )


def build_candidate_sets(
    corpus: Corpus, size: int, threshold: Fraction, bundling: BundleConfig
) -> DataFrame:
    """Return ``doc_id``, row key and ``n_shingles`` per row, plus ``shingles`` and their ``digest`` for candidates.

    A set can only reach the similarity ``threshold`` if at least that fraction of its shingles occurs in
    other rows. This filter prunes most documents with one compact shuffle and no pairwise comparisons.
    The result is materialized.
    """

    def prefilter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            sets = build_shingle_sets(block["text"], size)
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            shared_counts = sizes - block["unshared"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                shared_counts * threshold.denominator >= sizes * threshold.numerator
            )
            sets = sets.take(pa.array(np.arange(len(sets)), mask=~is_candidate))
            digests = [
                (
                    xxhash.xxh3_128_digest(shingle_set.values.to_numpy())
                    if shingle_set.is_valid
                    else None
                )
                for shingle_set in sets
            ]
            results = {
                "n_shingles": sizes,
                "shingles": sets,
                "digest": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(
                {name: block[name] for name in ("doc_id", *ROW_KEY_COLUMNS)} | results
            )

    unshared_counts = materialize(
        _count_unshared_shingles(corpus, size, bundling), "unshared-shingles"
    )
    schema = "doc_id bigint, id bigint, variant bigint, n_shingles bigint, shingles array<bigint>, digest binary"
    return materialize_and_release(
        unshared_counts,
        join_annotations(corpus.rows, unshared_counts).mapInArrow(
            prefilter_candidates, schema
        ),
        "shingles",
    )


def _count_unshared_shingles(
    corpus: Corpus, size: int, bundling: BundleConfig
) -> DataFrame:
    """Return ``unshared`` per document: a lower bound on the number of its shingles that occur in no other row."""

    def emit_shingle_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for block in split_into_blocks(batches):
            sets = build_shingle_sets(block["text"], size)
            doc_indices = pc.list_parent_indices(sets)
            shingles = {
                "key": sets.values.view(pa.uint64()),
                "alone": np.ones(len(doc_indices), bool),
            }
            yield pa.table(
                {name: block[name].take(doc_indices) for name in ROW_KEY_COLUMNS}
                | shingles
            )

    spark = corpus.rows.sparkSession
    record_bytes = corpus.text_bytes * _RECORD_BYTES_PER_TEXT_BYTE
    shingle_shuffle = KeyedShuffle(
        spark, bundling, _deduplicate_shingles, record_bytes, _KEY_BITS
    )
    doc_shuffle = KeyedShuffle(
        spark, bundling, _sum_unshared_counts, record_bytes / 2, key_bits=0
    )

    def rekey_unshared_by_doc(shingles: pa.Table) -> pa.Table:
        shingles = _deduplicate_shingles(shingles)
        row_keys = shingles.select(ROW_KEY_COLUMNS).filter(shingles["alone"])
        shuffle_keys = hash_int64(
            row_keys["id"].to_numpy() ^ row_keys["variant"].to_numpy()
        )
        ones = pa.repeat(1, len(row_keys))
        return doc_shuffle.bundle(
            row_keys.append_column("key", pa.array(shuffle_keys)).append_column(
                "unshared", ones
            )
        )

    shingle_bundles = shingle_shuffle.send(
        corpus.rows.select(*ROW_KEY_COLUMNS, "text"), emit_shingle_records
    )
    count_bundles = shingle_shuffle.receive(
        shingle_bundles, rekey_unshared_by_doc, BUNDLE_SCHEMA
    )
    schema = "id bigint, variant bigint, unshared bigint"
    return doc_shuffle.receive(
        count_bundles,
        lambda counts: _sum_unshared_counts(counts).drop_columns("key"),
        schema,
    )


def _sum_unshared_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by([*ROW_KEY_COLUMNS, "key"], use_threads=False).aggregate(
        [("unshared", "sum")]
    )
    return sums.rename_columns({"unshared_sum": "unshared"})


def _deduplicate_shingles(shingles: pa.Table) -> pa.Table:
    """Keep one record per shingle key, clearing its ``alone`` flag if it had duplicates."""
    keys = shingles["key"].to_numpy()
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    counts = np.zeros(len(keys), np.int64)
    counts[order[run_starts]] = np.diff(run_starts, append=len(keys))
    is_unique = pc.and_(shingles["alone"], pa.array(counts == 1))
    return (
        shingles.drop_columns("alone")
        .append_column("alone", is_unique)
        .filter(counts > 0)
    )
