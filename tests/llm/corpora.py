"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "row",
    "rest",
    "size",
    "score",
    "hash",
    "length",
    "count",
    "copies",
    "shard",
    "a.b",
)


def make_docs_df(
    spark: SparkSession,
    docs: Iterable[Doc],
    sources: Sequence[str | None] = ("web", None, "news"),
) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, with ``sources`` cycled by ID and conflicting extra columns."""
    docs = list(docs)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "source": pa.array(
            [sources[(doc_id or 0) % len(sources)] for doc_id, _ in docs], pa.string()
        ),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .coalesce(3)
        .select("*", *(lit(x).alias(x) for x in CONFLICTING_COLUMNS))
    )


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def order_of(doc_id: int | None) -> float:
    """Return the sort key for a document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def make_edge_case_docs() -> list[Doc]:
    """Build documents covering nulls, empty and very long texts, ties, duplicate rows and a reused ID."""
    passage = "\n".join(make_random_text(seed, 20) for seed in range(4))
    long_text = "\n".join(make_random_text(seed, 50) for seed in range(100, 1100))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "x"),
        (5, passage),
        (5, passage),
        (6, passage),
        (6, "The same id, with another text."),
        (None, passage),
        (None, None),
        (-7, "Größe naïve 数据 😀 no break\x00\x1f it's  'S 12٣\n\n\n"),
        (2**62, long_text),
        (8, f"{long_text}\n{passage}"),
        (9, "a" * 50_001),
    ]
