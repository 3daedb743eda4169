"""Test the built-in document queries on snapshots against reference SQL, brute force and held-out labels."""

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from shoplake.expected import load_expected_sql
from shoplake.llm import queries
from tests.brute_force import compute_roc_auc
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.brute_force import (
    make_tiktoken_encoding,
    get_shard_sizes,
    remove_duplicate_line_runs,
    remove_duplicate_windows,
)
from tests.llm.corpora import make_docs_df, make_random_text


@pytest.fixture(scope="module")
def folder(snapshots) -> str:
    return snapshots["small"]


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.mark.parametrize("query", [queries.exact_copies, queries.near_copy_components])
def test_query_matches_reference_sql(spark, snapshots, query):
    result_df = query(spark, snapshots["medium"])
    expected = run_sql(
        load_expected_sql(query.__name__), snapshots["medium"], ["documents"]
    )
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_token_digests(spark, folder, docs):
    vocabulary = queries.load_vocabulary()
    reference_encoding = make_tiktoken_encoding(vocabulary.ranks, vocabulary.pattern)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            docs, reference_encoding.encode_ordinary_batch([text for _, text in docs])
        )
    ]
    assert_same_rows(queries.token_digests(spark, folder), expected)


def test_source_mix(spark, folder):
    source_by_id = dict(
        collect_rows(
            pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "source"])
        )
    )
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        rows_by_source[source_by_id[row.doc_id]].append(row)
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in rows_by_source.values():
        assert (
            rows[0].source_size == sum(row.size for row in rows) >= rows[0].target / 3
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_toxicity_scores(spark, snapshots):
    scores = queries.toxicity_scores(spark, snapshots["large"]).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{snapshots['large']}/labels.parquet").to_pandas()
    )
    confusion_matrix = Counter(zip(held_out.predicted, held_out.toxic))
    assert compute_roc_auc(held_out.score, held_out.toxic == 1) >= 0.97
    assert confusion_matrix[1, 1] >= 0.85 * held_out.toxic.sum() and confusion_matrix[
        1, 0
    ] <= 0.01 * len(held_out)


def test_repeated_lines(spark, folder, docs):
    assert_same_rows(
        queries.repeated_lines(spark, folder), list(remove_duplicate_line_runs(docs, 1))
    )


def test_removes_duplicate_lines_regardless_of_context(spark, tmp_path):
    line = make_random_text(1, 60)
    docs = [
        (1, f"a\n{line}\nb"),
        (2, f"c\n{line}\nd"),
        (3, line),
        (4, "e\nf\ne"),
        (5, "g"),
        (6, "g"),
    ]
    make_docs_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    deduplicated_df = queries.repeated_lines(spark, str(tmp_path)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df, [docs[0], (2, "c\nd"), (3, ""), (4, "e\nf"), (5, "g"), (6, "")]
    )


def test_repeated_windows(spark, folder, docs):
    expected = [
        (*row[:4], sha256(row[5]).hexdigest())
        for row in remove_duplicate_windows(docs, 50)
    ]
    assert_same_rows(queries.repeated_windows(spark, folder), expected)


def test_repeated_chunks(spark, folder, docs):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(docs, reverse=True)}
    duplicate_ids = [
        doc_id
        for doc_id, text in docs
        if doc_id != min_id_by_text[text] and len(text) >= 96
    ]
    deduplicated_texts = dict(
        collect_rows(queries.repeated_chunks(spark, folder).select("doc_id", "text"))
    )
    assert len(deduplicated_texts) == len(docs) and {
        deduplicated_texts[doc_id] for doc_id in duplicate_ids
    } == {""}


def test_balanced_shards(spark, snapshots):
    rows = queries.balanced_shards(spark, snapshots["large"]).collect()
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) - min(shard_sizes) <= 2 * max(
        row.size for row in rows
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
