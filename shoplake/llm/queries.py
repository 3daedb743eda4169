"""Queries that apply each operator to all documents in a snapshot and return one row per document."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from shoplake.llm import (
    bpe,
    chunks,
    copies,
    lines,
    mixing,
    sharding,
    suffixes,
    toxicity,
)
from shoplake.llm.documents import doc_id, read_documents, read_labels
from shoplake.llm.jaccard import JaccardJoin

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training to evaluate the toxicity model."""
    return (crc32(doc_id().cast("string")) % 4).eqNullSafe(2)


def train_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on a snapshot's labels, excluding the holdout set."""
    return toxicity.train(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir).where(~is_held_out())
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(tokenizer_dir)
    token_ids = col("token_ids")
    return bpe.encode(read_documents(spark, sf_dir), vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, sf_dir)
    return mixing.compute_allocations(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those whose texts differ only in whitespace."""
    return copies.find_exact_duplicates(read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scores = toxicity.score_documents(
        read_documents(spark, sf_dir), train_toxicity(spark, sf_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, whether individually or as part of a run."""
    return lines.drop_repeated_lines(read_documents(spark, sf_dir), min_run=1)


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of near-duplicates, using Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_documents(spark, sf_dir)
    )


def repeated_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each text duplicates 50-byte windows of earlier documents, with a digest of the remainder."""
    deduplicated = suffixes.remove_repeats(read_documents(spark, sf_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages whose content-defined chunks occur earlier in the corpus."""
    return chunks.remove_repeated_chunks(read_documents(spark, sf_dir)).drop(
        "kept_bytes"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, co-locating identical texts."""
    docs = read_documents(spark, sf_dir)
    return sharding.assign_shards(docs, sharding.link_exact_duplicates(docs)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
