"""Exact top-k co-occurring items for each item, even when some groups contain nearly all items.

Generating a group's pairs is quadratic in its size, so only small groups are counted directly. Their
counts give each item a lower bound (``floor``) on the count that a partner needs to enter its top k. A
partner that reaches this bound must occur in a group other than the item's ``floor - 1`` largest ones.
Those groups are therefore never expanded into pairs, only probed for candidates found elsewhere (the
prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). The remaining large groups are joined in
tiles (hash buckets) of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoplake.functions.columns import explode_rows
from shoplake.operators.joins import lookup_join
from shoplake.operators.ranking import top_per_group
from shoplake.sources.scratch import materialize

MAX_SMALL_GROUP_SIZE = 128

# Probe at most this many of an item's largest groups; its other large groups use the tiled join.
_MAX_PROBES = 8


def with_group_sizes(members: DataFrame) -> DataFrame:
    """Deduplicate ``(group, item)`` rows, add each group's ``size`` and materialize the result for reuse."""
    members = members.distinct()
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    return materialize(lookup_join(members, sizes, ["group"]), "members")


def top_cooccurring_items(
    members: DataFrame,
    count: int,
    min_shared: int,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the top ``count`` partners of each ``item``, with their ``shared`` group count and ``rank``.

    ``members`` is the output of :func:`with_group_sizes`. A partner must share at least ``min_shared``
    groups with the item. Ties are broken by ascending ``partner``.
    """
    shared, probed = col("shared"), col("probed")
    large_members = members.where(col("size") > small_group)
    small_group_pairs = materialize(
        _count_small_group_pairs(members.where(col("size").between(2, small_group))),
        "partners",
    )
    probes = materialize(
        _select_probe_groups(large_members, small_group_pairs, count, min_shared),
        "probes",
    )

    is_unprobed = probed.isNull() | ~array_contains(probed, col("group"))
    unprobed = lookup_join(large_members, probes, ["item"], "left").where(is_unprobed)
    candidates = (
        small_group_pairs.unionByName(
            _generate_pairs_by_tile(unprobed, large_members, small_group)
        )
        .groupBy("item", "partner")
        .agg(F.sum(shared).alias("shared"))
    )
    may_reach_floor = coalesce(
        shared + array_size(probed) >= col("floor"), shared >= min_shared
    )
    membership = large_members.select(
        "group", col("item").alias("partner"), lit(True).alias("is_member")
    )
    exact_counts = (
        lookup_join(candidates, probes, ["item"], "left")
        .where(may_reach_floor)
        .select("item", "partner", shared, explode_outer(probed).alias("group"))
        .join(membership, ["group", "partner"], "left")
        .groupBy("item", "partner")
        .agg((F.max(shared) + F.count("is_member")).alias("shared"))
        .where(shared >= min_shared)
    )
    return top_per_group(
        exact_counts, ["item"], [shared.desc(), "partner"], count, "rank"
    )


def _count_small_group_pairs(small_members: DataFrame) -> DataFrame:
    return (
        small_members.groupBy("group")
        .agg(collect_list("item").alias("items"))
        .select(explode("items").alias("a"), "items")
        .select("a", explode("items").alias("b"))
        .where(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .select(
            explode_rows({"item": "a", "partner": "b"}, {"item": "b", "partner": "a"}),
            "shared",
        )
    )


def _select_probe_groups(
    large_members: DataFrame, small_group_pairs: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return each item's ``floor`` and ``probed``, the list of its largest groups to probe (fewer than ``floor``)."""
    floors = (
        top_per_group(
            small_group_pairs.where(col("shared") > min_shared),
            ["item"],
            [desc("shared")],
            count,
            "rank",
        )
        .where(col("rank") == count)
        .select("item", col("shared").alias("floor"))
    )
    return (
        top_per_group(
            large_members, ["item"], [desc("size"), "group"], _MAX_PROBES, "rank"
        )
        .join(floors, "item", "left")
        .fillna({"floor": min_shared})
        .where(col("rank") < col("floor"))
        .groupBy("item", "floor")
        .agg(collect_list("group").alias("probed"))
    )


def _generate_pairs_by_tile(
    unprobed: DataFrame, large_members: DataFrame, tile_size: int
) -> DataFrame:
    """Pair each ``unprobed`` item with every other item in its group, joining on ``(group, tile)`` to avoid skew."""
    num_tiles = ceil(col("size") / tile_size)
    tile = pmod(xxhash64("item"), num_tiles).alias("tile")
    tile_items = large_members.groupBy("group", tile).agg(
        collect_list("item").alias("items")
    )
    return (
        unprobed.select(
            "group", "item", explode(sequence(lit(0), num_tiles - 1)).alias("tile")
        )
        .join(tile_items, ["group", "tile"])
        .select("item", explode("items").alias("partner"), lit(1).alias("shared"))
        .where(col("item") != col("partner"))
    )
