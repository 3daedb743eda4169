"""Prepare training tokens from raw documents: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the snapshot directory. All but the
last return document rows. Usage: ``spark-submit corpus_pipeline.py SNAPSHOT OUTPUT``.

Texts are never truncated, and null text is treated as empty. Repeated rows and all blank texts count as
duplicates and are reduced to one row, with ties broken by longest text, then smallest id (nulls last). A null
source is treated as a separate source, and mixing emits one row each time a document is sampled. Other columns,
regardless of name, pass through unchanged until the last stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shoplake.llm import bpe, copies, mixing, toxicity
from shoplake.llm.documents import read_documents
from shoplake.llm.jaccard import JaccardJoin
from shoplake.llm.queries import SOURCE_WEIGHTS, load_vocabulary, train_toxicity
from shoplake.session import build_session
from shoplake.sources.scratch import materialize, materialize_and_release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the snapshot's labels."""
    return toxicity.drop_toxic(docs, train_toxicity(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates (5-word shingle Jaccard >= 0.8)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, load_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a snapshot's documents, materializing each stage's output as Parquet."""
    (name, stage), *remaining_stages = STAGES
    docs = materialize(stage(spark, read_documents(spark, sf_dir), sf_dir), name)
    for name, stage in remaining_stages:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args()
    run(build_session(), options.snapshot).write.parquet(options.output)
