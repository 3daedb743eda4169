"""Test line deduplication against a brute-force search over all runs of consecutive lines."""

import random

import pytest

from shoplake.llm.lines import drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.brute_force import remove_duplicate_line_runs
from tests.llm.corpora import make_docs_df, make_edge_case_docs


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_line_deduplication_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    texts = (
        "\n".join(rng.choices(["a", "b", " b\r", "c", "d", ""], k=rng.randrange(25)))
        for _ in range(40)
    )
    docs = [*make_edge_case_docs(), *enumerate(texts, 100)]
    assert_same_rows(
        drop_repeated_lines(make_docs_df(spark, docs), min_run),
        list(remove_duplicate_line_runs(docs, min_run)),
    )


def test_detects_duplicate_run_when_its_lines_first_occur_separately(spark):
    docs = [(1, "menu\nx\nfooter"), (2, "menu\nfooter\ny"), (3, "z\nmenu\n\nfooter\nx")]
    deduplicated_df = drop_repeated_lines(make_docs_df(spark, docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [*docs[:2], (3, "z\n\nx")])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_docs_df(spark, [])).isEmpty()
