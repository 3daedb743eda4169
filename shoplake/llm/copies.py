"""Exact deduplication with Patricia tries.

Texts are duplicates if they are identical after removing the ``ignored`` ASCII characters. Rows are
partitioned by normalized length and content hash. Each partition inserts the full bytes into a trie, so
a hash collision can never drop a document. The canonical row of a duplicate group is the one with the
most code points, with ties broken by smallest ``doc_id``, then by lexicographically smallest text.

Each trie key is prefixed with two bytes of its hash, which identify a subtree. Spark sorts each partition
by subtree, spilling as needed, and the task releases each subtree once it is complete, so memory use does
not grow with partition size. Input is also deduplicated map-side, so a heavily duplicated text is
shuffled only once per input block.

Null texts, empty texts and texts with only ignored characters are all equal. Empty input yields empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, replace, sha2, shiftright, struct

from shoplake.llm.arrays import split_into_blocks
from shoplake.llm.documents import (
    WHITESPACE,
    doc_id,
    ordering_id,
    variant,
    text_or_empty,
)
from shoplake.llm.trie import PatriciaTrie
from shoplake.operators.joins import lookup_join

TRIE_BYTES = 16 * 2**20

_SUBTREE_BYTES = 2
_BITS_BELOW_SUBTREE = 32 - 8 * _SUBTREE_BYTES


def drop_exact_duplicates(
    docs: DataFrame, ignored: str = WHITESPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the canonical row, unchanged, for each distinct text. Identical rows are also deduplicated."""
    canonical_rows = _select_canonical_rows(docs, ignored, trie_bytes)
    return canonical_rows.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_exact_duplicates(
    docs: DataFrame, ignored: str = WHITESPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the id of the group's canonical row, and the digest excludes the ignored characters.
    Duplicate rows all count toward ``group_size``, and every copy of the canonical row is marked as ``kept``.
    """
    docs = docs.select(doc_id(), text_or_empty())
    groups = _select_canonical_rows(docs, ignored, trie_bytes).select(
        _text_digest(ignored),
        col("rest.doc_id").alias("keep_id"),
        variant().alias("keep_variant"),
        "group_size",
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("variant") == col("keep_variant")
    )
    members = lookup_join(
        docs.select("doc_id", variant(), _text_digest(ignored)), groups, ["text_sha256"]
    )
    return members.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )


def _text_digest(ignored: str) -> Column:
    text = col("text")
    for character in ignored:
        text = replace(text, lit(character))
    return sha2(text, 256).alias("text_sha256")


def _select_canonical_rows(docs: DataFrame, ignored: str, trie_bytes: int) -> DataFrame:
    """Return each canonical row's ``text``, its other columns in the ``rest`` struct, and its ``group_size``."""
    ignored_bytes = ignored.encode("ascii")
    rows = docs.select(
        col("text").cast("string"),
        struct("*").withField("text", lit("")).alias("rest"),
        ordering_id(),
        length(text_or_empty()).alias("code_points"),
        lit(1).cast("bigint").alias("group_size"),
    )
    schema = rows.withColumns(
        dict.fromkeys(("length", "hash"), lit(None).cast("bigint"))
    ).schema

    def deduplicate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _deduplicate_batch(block, ignored_bytes)
            for block in split_into_blocks(batches, trie_bytes)
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in split_into_blocks(batches, trie_bytes):
            canonical_rows = _deduplicate_batch(
                pa.concat_batches([*pending, block]), ignored_bytes
            ).cast(block.schema)
            subtree_ids = canonical_rows["hash"].to_numpy() >> _BITS_BELOW_SUBTREE
            last_subtree_start = np.searchsorted(subtree_ids, subtree_ids[-1])
            yield canonical_rows[:last_subtree_start]
            pending = [canonical_rows[last_subtree_start:]]
        yield from pending

    return (
        rows.mapInArrow(deduplicate_blocks, schema)
        .repartition("length", "hash")
        .sortWithinPartitions(shiftright("hash", _BITS_BELOW_SUBTREE))
        .mapInArrow(deduplicate_partition, schema)
    )


def _deduplicate_batch(batch: pa.RecordBatch, ignored_bytes: bytes) -> pa.RecordBatch:
    """Return the canonical row for each distinct text, ordered by subtree, with ``group_size`` summed per group."""
    trie, lengths, hashes = PatriciaTrie(), [], []
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
    columns = (
        column.tolist()
        for column in (texts, batch["code_points"], batch["id"], batch["group_size"])
    )
    for index, (text, code_points, row_id, count) in enumerate(zip(*columns)):
        normalized = text.translate(None, ignored_bytes)
        digest = xxhash.xxh32_digest(normalized)
        trie.insert(
            digest[:_SUBTREE_BYTES] + normalized,
            (-code_points, row_id, text, index),
            count,
        )
        lengths.append(len(normalized))
        hashes.append(int.from_bytes(digest))

    canonical_indices, counts = np.array(
        [(sort_key[-1], count) for sort_key, count in trie.terminals()], np.int64
    ).T
    passthrough = {
        name: batch[name].take(canonical_indices)
        for name in ("text", "rest", "id", "code_points")
    }
    return pa.record_batch(
        {
            **passthrough,
            "group_size": counts,
            "length": np.take(lengths, canonical_indices),
            "hash": np.take(hashes, canonical_indices),
        }
    )
