"""Test that records are co-located by key regardless of the number of shuffles or the input order."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from shoplake.llm.arrays import hash_int64
from shoplake.llm.bundles import BundleConfig, KeyedShuffle
from tests.compare import collect_rows

NUM_ROWS = 3000


@pytest.mark.parametrize("buckets", [4, 64])
def test_each_key_maps_to_one_bucket_and_bundles_are_independent_of_row_order(
    spark, buckets
):
    def to_records(batches):
        for batch in batches:
            names = batch["name"].to_numpy()
            yield pa.table(
                {"key": hash_int64(names), "name": names, "n": pa.repeat(1, len(batch))}
            )

    def sum_by_key(records: pa.Table) -> pa.Table:
        sums = records.group_by(["key", "name"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return sums.rename_columns({"n_sum": "n"})

    name_col = (
        when(col("id") < NUM_ROWS / 3, -1).otherwise(col("id") % 500).alias("name")
    )
    range_dfs = (spark.range(0, NUM_ROWS, 1, 4), spark.range(NUM_ROWS - 1, -1, -1, 4))
    input_df, reversed_df = (
        df.select("id", lit(0).alias("variant"), name_col) for df in range_dfs
    )
    shuffle = KeyedShuffle(
        spark,
        BundleConfig(bucket_bytes=1, max_fan_out=4),
        sum_by_key,
        record_bytes=buckets,
    )
    bundles_df = shuffle.send(input_df, to_records)
    counts_df = shuffle.receive(
        bundles_df,
        lambda bucket: sum_by_key(bucket).drop_columns("key"),
        "name bigint, n bigint",
    )
    assert sorted(collect_rows(counts_df)) == [
        (-1, NUM_ROWS / 3),
        *((name, 4) for name in range(500)),
    ]
    assert sorted(collect_rows(shuffle.send(reversed_df, to_records))) == sorted(
        collect_rows(bundles_df)
    )
