"""Random walks on a graph of transition counts ``(origin, target, steps)`` with string node IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide, when, zeroifnull

from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import cached, materialize, materialize_and_release

_STEPS_PER_CHECK = 6


def with_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``steps`` count with ``share``, its fraction of the origin's outgoing total."""
    outgoing_totals = edges.groupBy("origin").agg(F.sum("steps").alias("leaving"))
    probability = zeroifnull(try_divide("steps", "leaving"))
    return (
        lookup_join(edges, outgoing_totals, ["origin"])
        .withColumn("share", probability)
        .drop("steps", "leaving")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 5e-4,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability under a random walk.

    The walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it teleports to a
    random node. Both cases are uniform, so the scores are proportional to the solution of
    ``weight = teleport + damping * inflow`` for any constant ``teleport``, and no iteration needs a global sum.

    Any weights solve that equation for some per-node teleport terms. Iteration stops once those terms agree
    to within ``relative_error``, which also bounds the relative error of every score.
    """
    # Zero-count self-loops keep every node in the result and give it access to its previous weight.
    self_loops = nodes.select(
        col("node").alias("origin"), col("node").alias("target"), lit(0).alias("steps")
    )
    weights = materialize(
        self_loops.select("origin", lit(1.0).alias("weight")).distinct(), "walk-weights"
    )
    teleport = 1 - damping
    convergence_aggs = (
        F.min("implied_jump"),
        avg("implied_jump"),
        F.max("implied_jump"),
        F.sum("weight"),
    )
    with cached(
        with_transition_probabilities(edges.unionByName(self_loops)).repartition(
            "origin"
        )
    ) as links:
        while True:
            next_weights = weights
            for _ in range(_STEPS_PER_CHECK):
                next_weights = _page_rank_step(links, next_weights, damping, teleport)
            weights = materialize_and_release(weights, next_weights, "walk-weights")
            # Continuing with the mean implied teleport term saves the iterations needed for the total weight to converge.
            min_teleport, teleport, max_teleport, total_weight = weights.agg(
                *convergence_aggs
            ).first()
            if total_weight is None or max_teleport <= min_teleport * (
                1 + relative_error
            ):
                return weights.select(
                    col("origin").alias("node"),
                    (col("weight") / total_weight).alias("score"),
                )


def _page_rank_step(
    links: DataFrame, weights: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Return the next weights and ``implied_jump``, the teleport term that makes the input weights a fixed point."""
    inflow = F.sum(col("weight") * col("share")) * damping
    previous_weight = F.max(when(col("origin") == col("target"), col("weight")))
    return (
        links.join(weights.hint("shuffle_hash"), "origin")
        .groupBy("target")
        .agg(
            (inflow + teleport).alias("weight"),
            (previous_weight - inflow).alias("implied_jump"),
        )
        .withColumnRenamed("target", "origin")
    )
