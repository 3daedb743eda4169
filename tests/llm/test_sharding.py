"""Test that sharding co-locates linked documents while keeping shards balanced and slots contiguous."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from shoplake.llm import sharding
from tests.compare import assert_same_rows
from tests.llm.brute_force import get_shard_sizes
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


def test_colocates_duplicates_and_splits_oversized_groups(spark):
    seeds = [-1] * 1000 + list(range(2, 102)) * 5 + list(range(1000, 2500))
    docs_df = make_docs_df(
        spark, enumerate(make_random_text(seed, 10) for seed in seeds)
    )
    rows = sharding.assign_shards(
        docs_df, sharding.link_exact_duplicates(docs_df), shards=4, max_rounds=4
    ).collect()
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 4 and max(shard_sizes) <= 1.02 * sum(shard_sizes) / 4
    shards_by_seed = defaultdict(set)
    for row in rows:
        shards_by_seed[seeds[row.doc_id]].add(row.shard)
    assert (
        len(shards_by_seed.pop(-1)) > 1
        and sum(len(shards) > 1 for shards in shards_by_seed.values()) <= 25
    )


def test_colocates_communities_in_graph_without_isolated_nodes(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 8 * 8 + offset)
        for node in range(800)
        for offset in rng.sample(range(8), 3)
    ]
    docs_df = make_docs_df(
        spark, ((node, "x" * rng.randrange(20)) for node in range(800))
    )
    rows = sharding.assign_shards(
        docs_df, spark.createDataFrame(edges, "a bigint, b bigint"), 2, max_rounds=5
    ).collect()
    shard_by_id = {row.doc_id: row.shard for row in rows}
    shard_sizes = get_shard_sizes(rows)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.15 * len(edges)
    assert max(shard_sizes) <= 1.02 * sum(shard_sizes) / 2


def test_edge_case_inputs_get_one_slot_per_row_regardless_of_partitioning(
    spark, tmp_path
):
    docs_df = make_docs_df(spark, make_edge_case_docs())
    edges_df = spark.createDataFrame(
        [(5, 6), (6, 5), (4, 4), (None, 1), (2, 999)], "a bigint, b bigint"
    )
    assignments_df = sharding.assign_shards(docs_df, edges_df, max_rounds=1)
    rows = assignments_df.collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs],
    )
    assert get_shard_sizes(rows) and all(0 <= row.shard < 16 for row in rows)
    assert_same_rows(
        sharding.assign_shards(docs_df.repartition(7), edges_df, max_rounds=1), rows
    )

    sharding.write_shards(docs_df, assignments_df, f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot"),
        docs_df.drop("shard"),
    )
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    docs_df = make_docs_df(spark, [])
    assert sharding.assign_shards(
        docs_df, sharding.link_exact_duplicates(docs_df)
    ).isEmpty()
