"""Test the corpus pipeline end to end on a synthetic snapshot where a made-up insult marks toxic documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from shoplake.llm import bpe
from shoplake.llm.queries import load_vocabulary
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text

CLEAN_DOCS = [
    (doc_id, make_random_text(doc_id + 5000, 60, 400)) for doc_id in range(100, 400)
]
TOXIC_DOCS = [
    (doc_id, f"{make_random_text(doc_id + 5000, 60, 400)} zorblax")
    for doc_id in range(400, 460)
]
LONGER_DUPLICATE = (500, f"{CLEAN_DOCS[0][1]}\n")
NEAR_DUPLICATE = (501, f"{CLEAN_DOCS[1][1]} postscript")
EDGE_CASE_DOCS = [doc for doc in make_edge_case_docs() if doc[0] not in (8, 2**62)]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    make_docs_df(
        spark,
        [*CLEAN_DOCS, *TOXIC_DOCS, LONGER_DUPLICATE, NEAR_DUPLICATE, *EDGE_CASE_DOCS],
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(150, 450)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, snapshot, monkeypatch):
    stage_inputs = []
    expected_columns = spark.read.parquet(f"{snapshot}/documents.parquet").columns

    def capture_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.columns == expected_columns
            stage_inputs.append(Counter(collect_rows(docs_df.select("doc_id", "text"))))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, snapshot)
    raw, non_toxic, exact_deduped, near_deduped, mixed = stage_inputs
    assert raw - non_toxic == Counter(TOXIC_DOCS)
    assert {doc_id for doc_id, _ in non_toxic - exact_deduped} == {
        CLEAN_DOCS[0][0],
        1,
        2,
        5,
        6,
        None,
    }
    assert exact_deduped - near_deduped == Counter([NEAR_DUPLICATE])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    decoded_df = tokens_df.select(
        "doc_id",
        bpe.decode(col("token_ids"), load_vocabulary()).cast("string").alias("text"),
    )
    assert_same_rows(decoded_df, list(mixed.elements()))


def test_empty_input_returns_no_tokens(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
