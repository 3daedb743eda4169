"""Compute set overlaps using vertical partitioning (Rong, Lin, Silva, Wang, Lu and Du, ICDE 2017).

The shingle hash space is split into equal-width fragments, and each set into one segment per fragment.
Segments from different fragments are disjoint, so tasks count each fragment's partial overlaps
independently, and summing them per pair gives the exact overlap.

Pairs are batched into *tiles*: the cross product of a ``left`` chunk and a ``right`` chunk. Each segment is
shuffled once per tile rather than once per pair, and a tile's overlaps are a single matrix product.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from shoplake.operators.components import local_connected_components

# The set-by-shingle incidence matrix is built for this many shingles at a time.
_SHINGLES_PER_BATCH = 4096
# Count matrices above this size are flushed immediately, since they can be far larger than their input segments.
_SMALL_MATRIX_BYTES = 4096
_LINK_SCHEMA = "a bigint, b bigint, jaccard double"


def tile_links(
    members: DataFrame, threshold: Fraction, fragments: int, spanning: bool
) -> DataFrame:
    """Return the left-right set pairs ``(a, b)`` in each tile that meet ``threshold``, with their ``jaccard``.

    ``members`` has one row per ``tile`` and ``set``, with its ``shingles`` and the flags ``left`` and ``right``
    (both may be true). With ``spanning``, each tile emits only edges from component roots to their members,
    with a null similarity. This preserves connected components using fewer rows than the tile has sets.
    """
    segment = F.filter(
        "shingles",
        lambda shingle: _fragment_index(shingle, fragments) == col("fragment"),
    )
    member = struct(
        "set", size("shingles").alias("size"), "left", "right", segment.alias("segment")
    )
    partial_schema = "tile string, sets array<struct<set bigint, size int, left boolean, right boolean>>, counts binary"

    def compute_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tiles = zip(batch["sets"], batch["counts"])
            yield pa.concat_batches(
                [
                    _find_similar_pairs(sets.values, counts, threshold, spanning)
                    for sets, counts in tiles
                ]
            )

    return (
        members.withColumn("fragment", explode(sequence(lit(0), lit(fragments - 1))))
        .groupBy("tile", "fragment")
        .agg(sort_array(collect_list(member)).alias("members"))
        .mapInArrow(_compute_partial_overlaps, partial_schema)
        .groupBy("tile")
        .agg(first("sets").alias("sets"), collect_list("counts").alias("counts"))
        .mapInArrow(compute_links, _LINK_SCHEMA)
    )


def _fragment_index(shingle: Column, fragments: int) -> Column:
    return shiftright((shiftright(shingle, 32) + 2**31) * fragments, 32)


def _field_to_numpy(structs: pa.StructArray, field_name: str) -> np.ndarray:
    return structs.field(field_name).to_numpy(zero_copy_only=False)


def _compute_partial_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tile fragment's ``sets`` and its left-by-right matrix of shared shingle ``counts``."""
    for batch in filter(len, batches):
        members = batch["members"]
        field_names = ["set", "size", "left", "right"]
        sets = pa.StructArray.from_arrays(
            [members.values.field(name) for name in field_names], field_names
        )
        sets = pa.ListArray.from_arrays(members.offsets, sets)
        counts, start = [], 0
        for end, fragment_members in enumerate(members, 1):
            counts.append(_build_overlap_matrix(fragment_members.values).tobytes())
            if end == len(batch) or len(counts[-1]) > _SMALL_MATRIX_BYTES:
                columns = {
                    "tile": batch["tile"][start:end],
                    "sets": sets[start:end],
                    "counts": pa.array(counts),
                }
                yield pa.record_batch(columns)
                counts, start = [], end


def _build_overlap_matrix(members: pa.StructArray) -> np.ndarray:
    is_left = _field_to_numpy(members, "left")
    is_right = _field_to_numpy(members, "right")
    segments = members.field("segment")
    encoded = segments.flatten().dictionary_encode()
    rows = pc.list_parent_indices(segments).to_numpy()
    columns = encoded.indices.to_numpy()
    counts = np.zeros((is_left.sum(), is_right.sum()), np.int32)
    for start in range(0, len(encoded.dictionary), _SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(members), min(_SHINGLES_PER_BATCH, len(encoded.dictionary) - start)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence[is_left] @ incidence[is_right].T).astype(np.int32)
    return counts


def _find_similar_pairs(
    sets: pa.StructArray, counts: pa.ListScalar, threshold: Fraction, spanning: bool
) -> pa.RecordBatch:
    """Sum a tile's partial overlaps and filter pairs by the threshold using integer arithmetic."""
    set_ids = _field_to_numpy(sets, "set")
    sizes = _field_to_numpy(sets, "size").astype(np.int64)
    left, right = (
        np.flatnonzero(_field_to_numpy(sets, side)) for side in ("left", "right")
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for partial in counts:
        overlap += np.frombuffer(partial.as_buffer(), np.int32).reshape(overlap.shape)
    union = sizes[left, None] + sizes[right] - overlap
    is_match = overlap * threshold.denominator >= union * threshold.numerator
    if np.array_equal(left, right):
        is_match = np.triu(is_match, 1)
    rows, columns = np.nonzero(is_match)
    a = left[rows]
    b = right[columns]
    jaccard = pa.array(overlap[is_match] / union[is_match])
    if spanning:
        roots = local_connected_components(a, b, len(set_ids))
        b = np.flatnonzero(roots != np.arange(len(set_ids)))
        a = roots[b]
        jaccard = pa.nulls(len(b), pa.float64())
    return pa.record_batch({"a": set_ids[a], "b": set_ids[b], "jaccard": jaccard})
