"""Test source mix targets against hand-computed values, and check threshold-based sampling."""

from collections import Counter

import pytest

from shoplake.llm import mixing
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return 12,000 documents of 1 to 7 words, 90% of them from one source."""
    rows = (
        (doc_id, make_random_text(doc_id, 1 + doc_id % 7)) for doc_id in range(12_000)
    )
    return make_docs_df(spark, rows, ["web"] * 18 + ["news", "books"])


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "", "😀", "B", "￮", "a"]
    weights_df = mixing.assign_cyclic_weights(
        make_docs_df(spark, [(i, "x") for i in range(14)], sources), (1, 2, 3)
    )
    assert dict(collect_rows(weights_df)) == {
        "": 1,
        "B": 2,
        "a": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = make_docs_df(
        spark,
        enumerate(make_random_text(0, size) for size in (84, 14, 2, 0)),
        ["a", "b", "c", "d"],
    )
    plan_df = mixing.plan_mix(docs_df, weights(spark, a=1, b=2, c=3, d=1))
    assert_same_rows(
        plan_df.select("source", "target"),
        [("a", 52.0), ("b", 42.0), ("c", 6.0), ("d", 0.0)],
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, docs):
    plan_df = mixing.plan_mix(docs, weights(spark, web=20, news=1, books=3))
    mixed_df = mixing.apply_mix_plan(docs.repartition(5), plan_df)
    assert mixed_df.columns == docs.columns
    word_counts, copy_counts = Counter(), Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.split())
        copy_counts[row.doc_id] += 1
    assert all(
        abs(word_counts[row.source] - row.target) <= 3.5 for row in plan_df.collect()
    )
    assert copy_counts == {
        row.doc_id: row.taken // row.size
        for row in mixing.compute_allocations(docs, plan_df).collect()
        if row.taken
    }


def test_larger_budget_samples_a_superset_and_excludes_unweighted_sources(spark, docs):
    plan_dfs = (
        mixing.plan_mix(docs, weights(spark, web=1), fraction)
        for fraction in (0.2, 0.5)
    )
    small_sample, large_sample = (
        set(
            collect_rows(
                mixing.apply_mix_plan(docs, plan_df).select("doc_id", "source")
            )
        )
        for plan_df in plan_dfs
    )
    assert small_sample < large_sample and {source for _, source in large_sample} == {
        "web"
    }


def test_edge_case_docs_get_a_size_and_at_most_three_copies(spark):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    rows = mixing.compute_allocations(
        docs_df,
        mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (1, 2, 3))),
    ).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], expected_sizes)
    assert all(
        0 <= row.copies <= 3 and row.taken == row.size * row.copies for row in rows
    )
    assert len({row.copies for row in rows if row.doc_id == 5}) == 1


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    docs_df = make_docs_df(spark, enumerate(texts))
    assert mixing.apply_mix_plan(
        docs_df, mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (1, 2)))
    ).isEmpty()
