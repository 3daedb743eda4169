"""Readers and shared column expressions for document tables: text, words, ordering and row keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

from shoplake.llm.arrays import set_default_arrow_batch_size
from shoplake.operators.joins import lookup_join
from shoplake.sources.snapshot import table_path

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Key columns for joining results back to their documents.
ROW_KEY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a snapshot's documents: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(snapshot_dir, "documents"))


def read_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a snapshot's ``toxic`` labels (0 or 1), which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(table_path(snapshot_dir, "labels"))


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ordering_id() -> Column:
    """Return ``id``, the non-null sort key for documents. A null ``doc_id`` sorts last."""
    return coalesce(doc_id(), lit(_MAX_ID)).alias("id")


def variant() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return xxhash64(text_or_empty()).alias("variant")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which has at most one row per key, to the documents on ``ROW_KEY_COLUMNS``.

    Annotations grow with the corpus but are much smaller than the texts, so a shuffle hash join is used
    to avoid sorting the texts.
    """
    return lookup_join(docs, annotations.hint("shuffle_hash"), ROW_KEY_COLUMNS, "left")


class Corpus(NamedTuple):
    """Document ``rows`` (``doc_id``, ``ROW_KEY_COLUMNS``, ``text``), total text size and the ``variant`` expression."""

    rows: DataFrame
    text_bytes: int
    variant: Column


def measure_corpus(docs: DataFrame) -> Corpus:
    """Compute the corpus size in one pass and prepare its rows for operators that process text in Python.

    If ids are unique, as expected, ``variant`` is a constant and adds virtually no shuffle data.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    stats_by_id = docs.groupBy(ordering_id()).agg(
        count("*").alias("rows"), F.sum(octet_length(text_or_empty())).alias("bytes")
    )
    has_duplicate_ids, text_bytes = stats_by_id.agg(
        F.max("rows") > 1, F.sum("bytes")
    ).first()
    variant_col = (
        variant() if has_duplicate_ids else lit(0).cast("bigint").alias("variant")
    )
    return Corpus(
        docs.select(doc_id(), ordering_id(), variant_col, text_or_empty()),
        text_bytes or 0,
        variant_col,
    )
