"""Deduplicate runs of lines, such as menus, footers and licences, by winnowing over line hashes.

The minimum hash of every ``min_run`` consecutive lines is a fingerprint, so two passages that share that
many lines are guaranteed to share a fingerprint. Only fingerprints are shuffled. Duplicate fingerprints
are joined back to their positions and extended in both directions to every ``min_run``-line window that
contains them. Windows that also occur at an earlier position are removed. These overlap to cover the
whole duplicate run, and each occurrence is only ever compared with the first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoplake.functions.columns import with_pushdown_barrier
from shoplake.llm.documents import (
    ROW_KEY_COLUMNS,
    WHITESPACE,
    doc_id,
    ordering_id,
    variant,
    text_or_empty,
    join_annotations,
)
from shoplake.llm.expressions import let, array_indices, window_minima
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize, materialize_and_release


def drop_repeated_lines(docs: DataFrame, min_run: int = 2) -> DataFrame:
    """Remove every run of at least ``min_run`` lines that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then line number. Runs are detected on the original input. Lines
    are split on line feeds, trimmed of whitespace and compared by a 64-bit hash. Blank lines neither
    break a run nor count towards its length, and are always kept.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (0-based line numbers) and the remaining
    ``text`` for each row. A null or empty text has no lines. Duplicate rows do not count as earlier
    occurrences of each other. Other columns are ignored, and empty input produces empty output.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    docs = docs.select(doc_id(), ordering_id(), variant(), text_or_empty())
    lines = when(col("text") != "", split("text", "\n")).otherwise(array())
    seeds = materialize(
        docs.select(*ROW_KEY_COLUMNS, inline(_line_fingerprints(lines, min_run))),
        "line-fingerprints",
    )
    matches = materialize_and_release(
        seeds, _extend_seeds(seeds, min_run), "line-matches"
    )

    position = struct("id", col("numbers")[0].alias("line"))
    occurrence_bounds = matches.groupBy("fingerprint", "run").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicate_lines = (
        lookup_join(
            matches,
            occurrence_bounds.where(col("first") != col("last")),
            ["fingerprint", "run"],
        )
        .where(position > col("first"))
        .select(*ROW_KEY_COLUMNS, explode("numbers").alias("number"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )
    removed_lines = coalesce("removed_lines", array())
    remaining_lines = transform(
        array_except(array_indices(col("lines")), removed_lines),
        lambda index: get("lines", index),
    )
    return (
        join_annotations(
            docs, materialize_and_release(matches, duplicate_lines, "removed-lines")
        )
        .select("doc_id", "removed_lines", with_pushdown_barrier(lines=lines))
        .select(
            "doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            size(removed_lines).cast("bigint").alias("n_removed"),
            removed_lines.alias("removed_lines"),
            array_join(remaining_lines, "\n").alias("text"),
        )
    )


def _line_fingerprints(lines: Column, min_run: int) -> Column:
    """Return each winnowed hash as ``fingerprint``, with the ``hash`` and ``number`` of its context lines in ``around``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    def winnow(hashed_lines: Column) -> Column:
        def with_context(position: Column) -> Column:
            start = greatest(position - (min_run - 1), lit(0))
            end = least(position + (min_run - 1), size(hashed_lines) - 1)
            context = transform(
                sequence(start, end), lambda index: get(hashed_lines, index)
            )
            return struct(
                get(hashed_lines, position)["hash"].alias("fingerprint"),
                context.alias("around"),
            )

        return when(
            size(hashed_lines) >= min_run,
            transform(window_minima(hashed_lines["hash"], min_run), with_context),
        )

    trimmed = transform(lines, lambda line: btrim(line, lit(WHITESPACE)))
    return let(array_compact(transform(trimmed, hash_line)), winnow)


def _extend_seeds(seeds: DataFrame, min_run: int) -> DataFrame:
    """Return the hash (``run``) and line ``numbers`` of each ``min_run``-line window containing a duplicate fingerprint."""
    context = col("around")
    duplicate_fingerprints = (
        seeds.groupBy("fingerprint").count().where(col("count") > 1).drop("count")
    )
    starts = sequence(lit(1), size(context) - (min_run - 1))
    extensions = explode(
        transform(starts, lambda start: F.slice(context, start, min_run))
    ).alias("lines")
    return (
        lookup_join(seeds, duplicate_fingerprints, ["fingerprint"])
        .select(*ROW_KEY_COLUMNS, "fingerprint", extensions)
        .select(
            *ROW_KEY_COLUMNS,
            "fingerprint",
            xxhash64("lines.hash").alias("run"),
            col("lines.number").alias("numbers")
        )
    )
