"""Test the toxicity model on held-out rows. All insults and target groups are made up for the tests."""

import numpy as np
import pytest

from shoplake.llm import toxicity
from shoplake.llm.factorization import FactorizationMachine
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text

# XOR pattern: each word is toxic with one group and non-toxic with the other, so a linear model cannot fit it.
LABELED_WORD_PAIRS = [
    ("grubby", "martians", 1),
    ("grubby", "boots", 0),
    ("shiny", "martians", 0),
    ("shiny", "boots", 1),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def example(doc_id: int, vocabulary: int = 200) -> tuple[int, str]:
    word, group, _ = LABELED_WORD_PAIRS[doc_id % 4]
    return (
        doc_id,
        f"{make_random_text(doc_id, 8, vocabulary)} {word}, {make_random_text(-doc_id, 8, vocabulary)} {group}.",
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    docs = [
        (i, make_random_text(i, 12, 300) + " zorblaxes" * (i % 5 == 0))
        for i in range(100, 500)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in docs] + [
        (1, 0),
        (2, None),
        (None, 1),
        (100, 0),
        (100, 1),
        (777, 1),
    ]
    return toxicity.train(
        make_docs_df(spark, docs + make_edge_case_docs()), make_labels_df(spark, labels)
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=5), rng.normal(size=(5, 3)))
    active_features = [0, 2, 3]
    interactions = sum(
        model.factors[i] @ model.factors[j]
        for i in active_features
        for j in active_features
        if i < j
    )
    expected = 1 / (1 + np.exp(1 - model.weights[active_features].sum() - interactions))
    assert model.probabilities(np.array([[1.0, 0, 1, 1, 0]])) == pytest.approx(
        [expected]
    )


def test_learns_interactions_when_no_single_term_is_predictive(spark):
    labels_df = make_labels_df(
        spark, ((i, LABELED_WORD_PAIRS[i % 4][2]) for i in range(800))
    )
    model = toxicity.train(
        make_docs_df(spark, map(example, range(800))), labels_df, max_examples=600
    )
    scores_df = toxicity.score_documents(
        make_docs_df(spark, map(example, range(800, 1000))), model
    )
    assert all(
        (score >= toxicity.THRESHOLD) == LABELED_WORD_PAIRS[doc_id % 4][2]
        for doc_id, score in collect_rows(scores_df)
    )


@pytest.mark.parametrize("one_in", [1, 10])
def test_learns_common_and_rare_interactions_in_large_vocabulary(spark, one_in):
    labels = {
        i: LABELED_WORD_PAIRS[i % 4][2] for i in range(2400) if i // 4 % one_in == 0
    }
    docs = [
        (
            example(i, vocabulary=6000)
            if i in labels
            else (i, make_random_text(i, 16, 6000))
        )
        for i in range(2400)
    ]
    model = toxicity.train(
        make_docs_df(spark, docs),
        make_labels_df(spark, ((i, labels.get(i, 0)) for i in range(2000))),
    )
    scores_df = toxicity.score_documents(make_docs_df(spark, docs[2000:]), model)
    assert (
        sum(
            (score >= toxicity.THRESHOLD) == labels.get(doc_id, 0)
            for doc_id, score in collect_rows(scores_df)
        )
        == 400
    )


def test_detects_insult_at_end_of_long_text_regardless_of_case_and_inflection(
    spark, insult_model
):
    clean_text = make_random_text(1, 100_000).replace("w", "v")
    docs = [
        (20, clean_text),
        (21, f"{clean_text} you-ZORBLAXING!"),
        *make_edge_case_docs()[:11],
    ]
    assert_same_rows(
        toxicity.drop_toxic(make_docs_df(spark, docs), insult_model),
        make_docs_df(spark, [docs[0], *docs[2:]]),
    )


def test_edge_case_docs_get_probabilities_that_depend_only_on_text(spark, insult_model):
    scores = collect_rows(
        toxicity.score_documents(
            make_docs_df(spark, make_edge_case_docs()), insult_model
        )
    )
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in make_edge_case_docs()
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3]
    assert toxicity.score_documents(make_docs_df(spark, []), insult_model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(2, 0)]])
def test_keeps_all_docs_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    assert toxicity.drop_toxic(
        docs_df, toxicity.train(docs_df, make_labels_df(spark, labels))
    ).count() == len(make_edge_case_docs())
