"""Absorbing Markov chains: the probability of ending in success, with and without each state.

A chain is given as transition counts ``(origin, target, success, steps)``. A null origin is the start
state, and a null target is an absorbing state whose outcome is given by ``success``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from shoplake.functions.measures import sum_if
from shoplake.operators.joins import lookup_join
from shoplake.operators.walks import with_transition_probabilities
from shoplake.sources.scratch import materialize, materialize_and_release

_CONVERGENCE_TOLERANCE = 1e-10
_STEPS_PER_CHECK = 4


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Return the ``base_probability`` of success and, for each ``state``, the ``probability_without`` entering it.

    Probability mass is propagated through the chain for all ``removed`` states at once (null is the
    baseline, with no state removed) until the baseline's unabsorbed mass is within the convergence tolerance.
    """
    target = col("target")
    has_succeeded = col("won")
    removed = col("removed")
    transitions = materialize(transitions, "chain")
    chain = materialize_and_release(
        transitions,
        with_transition_probabilities(transitions).withColumn("won", lit(False)),
        "chain-shares",
    )
    scenarios = chain.select(target.alias("removed")).distinct()
    initial_mass = scenarios.withColumns(
        {"origin": lit(None).cast("string"), "won": lit(False), "mass": lit(1.0)}
    )
    mass = materialize(initial_mass, "chain-mass")
    can_succeed = (
        has_succeeded
        | col("success")
        | (target.isNotNull() & ~target.eqNullSafe(removed))
    )
    unabsorbed_mass, base_probability = 1.0, 0.0
    while unabsorbed_mass > _CONVERGENCE_TOLERANCE * max(
        base_probability, _CONVERGENCE_TOLERANCE
    ):
        next_mass = mass
        for _ in range(_STEPS_PER_CHECK):
            next_mass = (
                lookup_join(next_mass, chain, ["origin", "won"], "left")
                .where(can_succeed)
                .groupBy(
                    removed,
                    target.alias("origin"),
                    (has_succeeded | col("success")).alias("won"),
                )
                .agg(F.sum(col("mass") * coalesce("share", lit(1.0))).alias("mass"))
            )
        mass = materialize_and_release(mass, next_mass, "chain-mass")
        unabsorbed_mass, base_probability = (
            mass.where(removed.isNull())
            .agg(sum_if(~has_succeeded, "mass"), sum_if(has_succeeded, "mass"))
            .first()
        )
    return (
        scenarios.where(removed.isNotNull())
        .join(mass.where(has_succeeded), "removed", "left")
        .select(
            removed.alias("state"),
            lit(base_probability).alias("base_probability"),
            zeroifnull("mass").alias("probability_without"),
        )
    )
