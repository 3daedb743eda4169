"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a fixed pseudorandom sample key (``ticket``). A source contributes a number of full
passes over its documents, plus one more copy of those whose key is below its threshold. Thresholds come
from histograms of word counts by key, so no source is ever sorted, and a larger budget selects a superset
of what a smaller one selects.

Sizes are measured in words. A null source is treated like any other, and a null or empty text has size 0.
Duplicate rows are each counted and share a sample key. Empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoplake.functions.measures import sum_if
from shoplake.llm.documents import doc_id, row_struct, text_or_empty, word_count
from shoplake.llm.ordering import KeyRanges, with_exclusive_prefix_sum
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize, release, materialize_and_release

_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, with sources in code point order, nulls last."""
    source = col("source")
    sources = materialize(docs.select(_source_column()).distinct(), "sources")
    ranges = KeyRanges(sources, "source")
    block_id = when(source.isNull(), len(ranges.tops)).otherwise(ranges.number(source))
    indexed_sources = with_exclusive_prefix_sum(
        sources, "number", lit(1), [], block_id, [source]
    )
    weight = get(
        lit([float(weight) for weight in weights]), col("number") % len(weights)
    )
    return indexed_sources.select(source, weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate ``budget_ratio`` times the total word count across sources in proportion to their ``weight``.

    Each target is capped at ``max_passes`` times the source size, and the excess is redistributed by
    weight. A source without a weight gets nothing. Returns one row per ``source`` with ``source_size``,
    ``target``, and the ``passes``, ``threshold`` and ``seed`` that meet the target to within half a document.
    """
    if budget_ratio < 0 or max_passes < 1:
        raise ValueError(
            "share must not be negative, and max_passes must be at least 1"
        )
    doc_sizes = docs.select(
        _source_column(),
        word_count().alias("size"),
        _sample_key(lit(seed), _document_hash()).alias("ticket"),
    )
    sample_keys = materialize(doc_sizes, "tickets")
    source_sizes = sample_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_column()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, weights, ["source"], "left").fillna({"weight": 0.0}),
        "source-sizes",
    )

    source_size = col("source_size")
    target = col("target")
    passes = zeroifnull(floor(try_divide(target, source_size)))
    remaining_words = target - passes * source_size
    initial_plan = sources.withColumn(
        "target", _compute_targets(sources, budget_ratio, max_passes)
    ).select(
        "source",
        source_size,
        target,
        passes.alias("passes"),
        lit(0).cast("bigint").alias("threshold"),
        greatest(remaining_words, lit(0.0)).alias("wanted"),
    )
    plan = materialize_and_release(sources, initial_plan, "mix-plan")
    for shift in range(_SAMPLE_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if plan.where(col("wanted") > 0).isEmpty():
            break
        plan = materialize_and_release(
            plan, _refine_thresholds(plan, sample_keys, shift), "mix-plan"
        )
    release(sample_keys)
    return plan.drop("wanted").withColumn("seed", lit(seed))


def compute_allocations(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each row's contribution under a mix plan.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the number of words sampled
    (``taken``), and the number of ``copies``.
    """
    copy_counts = _with_copy_counts(
        docs.select(
            doc_id(), word_count().alias("size"), _source_column(), _document_hash()
        ),
        plan,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` unchanged, as many times as the plan specifies. Sources not in the plan are dropped."""
    copy_counts = _with_copy_counts(
        docs.select(row_struct(), _source_column(), _document_hash()), plan
    )
    return copy_counts.select(inline(array_repeat("row", col("copies"))))


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _document_hash() -> Column:
    return xxhash64(doc_id(), text_or_empty()).alias("draw")


def _sample_key(seed: Column, doc_hash: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, doc_hash), 64 - _SAMPLE_KEY_BITS)


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    has_extra_copy = _sample_key(col("seed"), col("draw")) < col("threshold")
    copies = zeroifnull(col("passes") + has_extra_copy.cast("int")).cast("int")
    return lookup_join(df, plan, ["source"], "left").withColumn("copies", copies)


def _compute_targets(
    sources: DataFrame, budget_ratio: float, max_passes: int
) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    max_words = col("source_size") * max_passes
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        aggregates = (
            F.sum("source_size"),
            sum_if(is_capped, max_words),
            sum_if(~is_capped, weight),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if (
            not uncapped_weight
            or (
                next_estimate := (budget_ratio * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return least(max_words.cast("double"), weight * words_per_weight)
        words_per_weight = next_estimate


def _refine_thresholds(
    plan: DataFrame, sample_keys: DataFrame, shift: int
) -> DataFrame:
    """Resolve the next bits of the threshold for each source with a remaining word budget (``wanted``).

    Only keys in the previous boundary bucket, where the budget ran out, are aggregated into finer buckets.
    Once the boundary bucket holds a single key, it is included if that brings the total closer to the target.
    """
    sample_key = col("ticket")
    remaining_words = col("wanted")
    bucket_words = col("words")
    in_boundary_bucket = (
        shiftright(sample_key.bitwiseXOR(col("threshold")), shift + _BUCKET_BITS) == 0
    )
    histogram = (
        lookup_join(sample_keys, plan.where(remaining_words > 0), ["source"])
        .where(in_boundary_bucket)
        .groupBy(*plan.columns, shiftright(sample_key, shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min(sample_key).alias("least"),
            F.max(sample_key).alias("greatest"),
        )
    )
    words_before = (
        F.sum(bucket_words).over(Window.partitionBy("source").orderBy("bucket"))
        - bucket_words
    )
    boundary = histogram.withColumn("wanted", remaining_words - words_before).where(
        (remaining_words >= 0) & (remaining_words < bucket_words)
    )
    has_single_key = col("least") == col("greatest")
    final_threshold = col("least") + (2 * remaining_words >= bucket_words).cast("int")
    updates = {
        "threshold": when(has_single_key, final_threshold).otherwise(
            shiftleft("bucket", shift)
        ),
        "wanted": when(has_single_key, 0.0).otherwise(remaining_words),
    }
    return plan.where(remaining_words <= 0).unionByName(
        boundary.withColumns(updates).select(*plan.columns)
    )
