"""Partition documents into balanced shards while co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, WSDM 2013). Linked documents start in random
shards. In each round they propose a move to the shard that holds most of their neighbours, and a quota
per shard pair limits the accepted moves so that all shards stay near their target size. Unlinked
documents skip label propagation and are assigned last, to even out the shard sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from shoplake.functions.columns import explode_rows
from shoplake.functions.measures import sum_or_zero, sum_if
from shoplake.llm.documents import doc_id, row_struct, text_or_empty
from shoplake.llm.expressions import count_below
from shoplake.llm.ordering import choose_block_count, with_exclusive_prefix_sum
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize, release, materialize_and_release

_DOC_SIGNATURE_COLUMNS = ["doc_id", "size", "text_crc32"]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return links ``(a, b)`` from each text's lowest ``doc_id`` to its duplicates, treating null text as empty."""
    digests = materialize(
        docs.select(
            doc_id().alias("b"), unhex(sha2(text_or_empty(), 256)).alias("digest")
        ),
        "digests",
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("b").alias("a"), F.count("*").alias("copies")
    )
    links = lookup_join(
        digests, digest_groups.where(col("copies") > 1), ["digest"]
    ).where(col("a") != col("b"))
    return materialize_and_release(digests, links.select("a", "b"), "equal-texts")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    slack: float = 0.01,
    max_rounds: int = 10,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous zero-based ``slot`` in it, with few cross-shard ``links``.

    ``links`` holds ``doc_id`` pairs ``(a, b)``; direction, duplicates, self-loops, nulls and unknown ids
    are ignored. Shards are balanced by bytes, to at most ``slack`` above the mean up to document
    granularity, so a connected component larger than a shard is split. Iteration stops early when no
    document moves.

    Returns ``doc_id``, ``size`` (UTF-8 byte length plus 1, treating null text as empty), ``text_crc32``,
    ``shard`` and ``slot``. The result is deterministic. Duplicate rows each get a slot, rows with a null
    id are unlinked, other columns are ignored, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    signatures = materialize(docs.select(_doc_signature()), "sizes")
    symmetric_links = links.where(col("a") != col("b")).select(
        explode_rows({"x": "a", "y": "b"}, {"x": "b", "y": "a"})
    )
    edges = materialize(symmetric_links.toDF("doc_id", "neighbour").distinct(), "edges")
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    nodes = materialize(
        signatures.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(degrees, "doc_id"),
        "nodes",
    )
    (total_bytes,), (linked_bytes,) = (
        df.agg(sum_or_zero("size")).first() for df in (signatures, nodes)
    )
    max_load = (1 + slack) * total_bytes / shards
    min_load = (1 - slack) * total_bytes / shards - (total_bytes - linked_bytes)

    assignments = materialize_and_release(
        nodes,
        _assign_random_shards(nodes, ["doc_id"], [linked_bytes / shards] * shards),
        "placement",
    )
    for _ in range(max_rounds):
        proposals = _propose_moves(assignments, edges)
        moves = (
            proposals
            if proposals.isEmpty()
            else _accept_moves_within_quota(
                proposals, _loads(assignments, shards), min_load, max_load
            )
        )
        if moves.isEmpty():
            release(moves)
            break
        updated = assignments.join(moves.select("doc_id", "target"), "doc_id", "left")
        updated = updated.withColumn("shard", coalesce("target", "shard")).drop(
            "target"
        )
        assignments = materialize_and_release(assignments, updated, "placement")
        release(moves)

    signatures_with_shard = lookup_join(
        signatures, assignments.select("doc_id", "shard"), ["doc_id"], "left"
    )
    signatures = materialize_and_release(signatures, signatures_with_shard, "sizes")
    capacities = _compute_shard_capacities(
        _loads(assignments, shards), total_bytes - linked_bytes
    )
    unlinked = _assign_random_shards(
        signatures.where(col("shard").isNull()), _DOC_SIGNATURE_COLUMNS, capacities
    )
    sharded = materialize_and_release(
        signatures,
        signatures.where(col("shard").isNotNull()).unionByName(unlinked),
        "shards",
    )
    release(edges, assignments)
    slots = with_exclusive_prefix_sum(
        sharded,
        "slot",
        lit(1),
        ["shard"],
        *_random_order(sharded, _DOC_SIGNATURE_COLUMNS, "slot")
    )
    return slots.select(*_DOC_SIGNATURE_COLUMNS, "shard", "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write rows to ``shard=N`` partitions of a new directory, using ``assignments`` from :func:`assign_shards`.

    A shard may span several Parquet files; reading them in filename order gives slot order. All columns
    are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    occurrence_number = row_number().over(
        Window.partitionBy(*_DOC_SIGNATURE_COLUMNS).orderBy("size")
    )
    keyed_docs = docs.select(row_struct(), *_doc_signature()).withColumn(
        "listing", occurrence_number
    )
    assigned_docs = lookup_join(
        keyed_docs,
        assignments.withColumn("listing", occurrence_number),
        [*_DOC_SIGNATURE_COLUMNS, "listing"],
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    sorted_docs = (
        assigned_docs.select(row.alias("row")).select("row.*").orderBy("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _doc_signature() -> list[Column]:
    size = octet_length(text_or_empty()).cast("bigint") + 1
    return [doc_id(), size.alias("size"), crc32(text_or_empty()).alias("text_crc32")]


def _random_order(
    df: DataFrame, key_columns: Sequence[str], salt: str
) -> tuple[Column, list]:
    """Return a block id and within-block sort keys for a pseudorandom order that is independent of the block count."""
    row_hash = shiftrightunsigned(xxhash64(lit(salt), *key_columns), 1)
    return shiftright(row_hash, 63 - choose_block_count(df).bit_length()), [
        row_hash,
        *key_columns,
    ]


def _assign_random_shards(
    df: DataFrame, key_columns: Sequence[str], capacities: Sequence[float]
) -> DataFrame:
    """Assign ``shard`` by ordering rows pseudorandomly and splitting them into ranges of ``capacities`` bytes."""
    with_offsets = with_exclusive_prefix_sum(
        df, "before", col("size"), [], *_random_order(df, key_columns, "shard")
    )
    boundaries = lit(
        [float(boundary) for boundary in accumulate(capacities[:-1])]
    ).cast("array<double>")
    midpoint = col("before") + col("size") / 2
    return with_offsets.withColumn(
        "shard", count_below(boundaries, len(capacities) - 1, midpoint)
    ).drop("before")


def _loads(assignments: DataFrame, shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _compute_shard_capacities(
    loads: Sequence[int], unassigned_bytes: int
) -> list[float]:
    """Allocate ``unassigned_bytes`` so that the least-loaded shards reach the same size (water-filling)."""
    target_load = min(
        (unassigned_bytes + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0) for load in loads]


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the documents that would have ``gain`` more co-located neighbours in another shard, ``target``.

    Simultaneous moves by neighbours can cancel out. When two neighbours have different targets, the one
    with the lower degree is deferred to the next round, so that every round reduces the edge cut.
    """
    neighbour_shards = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    neighbour_counts = (
        lookup_join(edges, neighbour_shards, ["neighbour"])
        .groupBy("doc_id", "target")
        .count()
    )
    best = F.max(struct("count", xxhash64("doc_id", "target"), "target"))
    gain = best["count"] - sum_if(col("target") == col("shard"), "count")
    proposals = (
        neighbour_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "degree", "shard")
        .agg(best["target"].alias("target"), gain.alias("gain"))
        .where(col("gain") > 0)
        .withColumn(
            "rank", struct("degree", xxhash64("doc_id").alias("draw"), "doc_id")
        )
    )
    proposals = materialize(proposals, "wishes")
    neighbour_proposals = proposals.select("doc_id", "target", "rank").toDF(
        "neighbour", "rival_target", "rival_rank"
    )
    deferred = (
        lookup_join(
            lookup_join(edges, neighbour_proposals, ["neighbour"]),
            proposals,
            ["doc_id"],
        )
        .where(
            (col("rival_target") != col("target")) & (col("rival_rank") > col("rank"))
        )
        .select("doc_id")
        .distinct()
    )
    return materialize_and_release(
        proposals,
        proposals.join(deferred, "doc_id", "left_anti").drop("rank"),
        "wishes",
    )


def _accept_moves_within_quota(
    proposals: DataFrame, loads: Sequence[int], min_load: float, max_load: float
) -> DataFrame:
    """Return the moves that fit their shard pair's quota, prioritizing higher gains. Releases ``proposals``.

    Bytes that two shards exchange evenly always fit the quota. Any net surplus gets a proportional share
    of the target's headroom up to ``max_load``, and of the source's spare bytes down to ``min_load``.
    """
    requested_bytes = col("wanted")
    shard_loads = lit(list(loads)).cast("array<bigint>")
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    surplus = greatest(
        2 * requested_bytes - F.sum(requested_bytes).over(pair_window), lit(0)
    )

    def get_allowed_fraction(available_bytes: Column, shard_column: str) -> Column:
        return try_divide(
            greatest(available_bytes, lit(0)),
            F.sum("surplus").over(Window.partitionBy(shard_column)),
        )

    headroom = max_load - shard_loads[col("target")]
    spare_bytes = shard_loads[col("shard")] - min_load
    accepted_fraction = least(
        lit(1.0),
        get_allowed_fraction(headroom, "target"),
        get_allowed_fraction(spare_bytes, "shard"),
    )
    quotas = (
        proposals.groupBy("shard", "target")
        .agg(F.sum("size").alias("wanted"))
        .withColumn("surplus", surplus)
        .select(
            "shard",
            "target",
            (requested_bytes - col("surplus") * (1 - accepted_fraction)).alias("quota"),
        )
    )
    block, sort_keys = _random_order(proposals, ["doc_id"], "move")
    block = struct((-floor(log2("gain"))).alias("urgency"), block.alias("block"))
    prioritized = with_exclusive_prefix_sum(
        proposals, "before", col("size"), ["shard", "target"], block, sort_keys
    )
    moves = lookup_join(prioritized, quotas, ["shard", "target"]).where(
        col("before") + col("size") <= col("quota")
    )
    return materialize_and_release(proposals, moves.select("doc_id", "target"), "moves")
