"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its lowercased words and their stems, which lets the model generalize to unseen
inflections of an insult. Features are binary (term presence), so an insult has the same weight
regardless of its position or the text's length. The model is fitted on every term in the training
examples, even those that are not predictive on their own, so it also learns toxic *pairwise
interactions*, such as a harsh word combined with the name of a group of people.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shoplake.llm import factorization
from shoplake.llm.arrays import (
    split_into_blocks,
    hash_bytes,
    set_default_arrow_batch_size,
    concat_ranges,
    split_on_whitespace,
)
from shoplake.llm.documents import doc_id, row_struct, text_or_empty
from shoplake.operators.ranking import top_per_group
from shoplake.sources.scratch import materialize, release

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000

_STEM_LENGTHS = (4, 5)
_ROWS_PER_CHUNK = 1024
_BATCH_SCHEMA = "batch bigint, labels array<int>, ids array<bigint>, counts array<smallint>, rows array<smallint>"


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes in ascending order (``terms``) and the factorization ``machine`` fitted on them."""

    terms: np.ndarray
    machine: factorization.FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null text is scored as empty text, with no terms."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.machine.over(
                    np.searchsorted(self.terms, features.ids)
                ).probabilities(features)
                for features in _extract_features(texts, self.terms)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(make_valid_utf8(coalesce(text, lit(""))))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    factors: int = 8,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0), using only their text.

    At most ``max_examples`` labelled ids are sampled by hash, and all terms of each example are used.
    Null labels and ids are ignored. Duplicate texts become a single example, which is toxic if any of
    them is labelled toxic. With no training examples, every text scores 0.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    sampled_labels = (
        labels.where(doc_id().isNotNull() & col("toxic").isNotNull())
        .groupBy(doc_id())
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select(doc_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = top_per_group(
        labelled, [xxhash64("text")], [desc("label")], 1, "copy"
    )
    examples = materialize(
        deduplicated.select("label", make_valid_utf8("text").alias("text")), "examples"
    )
    n_examples = examples.count()
    if not n_examples:
        release(examples)
        zero_score_machine = factorization.FactorizationMachine(
            -np.inf, np.zeros(0), np.zeros((0, factors))
        )
        return ToxicityModel(np.empty(0, np.int64), zero_score_machine)

    batched = examples.withColumn(
        "batch", pmod(xxhash64("text"), lit(-(-n_examples // factorization.BATCH_ROWS)))
    )
    packed = batched.groupBy("batch").applyInArrow(_pack_batch, _BATCH_SCHEMA).toArrow()
    release(examples)
    batches = [
        _unpack_batch(packed, index) for index in np.argsort(packed["batch"].to_numpy())
    ]
    return ToxicityModel(*factorization.fit(batches, factors, penalty))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, including duplicates. Other columns are ignored."""
    return docs.select(doc_id(), model.score(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = docs.select(row_struct(), model.score(text_or_empty()).alias("score"))
    return scored.where(col("score") < threshold).select("row.*")


def _hash_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence, restricted to ``vocabulary`` if given."""
    tokens = split_on_whitespace(texts)
    words_by_token = pc.split_pattern_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+"
    )
    words = words_by_token.flatten()
    token_indices = pc.list_parent_indices(words_by_token).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()

    # Offset each stem's hash by its length to avoid colliding with an identically spelled word.
    stems = [
        hash_bytes(pc.utf8_slice_codeunits(words, 0, length)) + length
        for length in _STEM_LENGTHS
    ]
    terms = np.column_stack([hash_bytes(words), *stems]).view(np.int64)
    term_mask = lengths[:, None] >= (1, *_STEM_LENGTHS)
    if vocabulary is not None:
        term_mask &= np.isin(terms, vocabulary)
    terms_per_token = np.bincount(
        token_indices[term_mask.nonzero()[0]], minlength=len(tokens.distinct)
    )
    starts = (np.cumsum(terms_per_token) - terms_per_token)[tokens.code]
    counts = terms_per_token[tokens.code]
    return (
        np.repeat(tokens.text, counts),
        terms[term_mask][concat_ranges(starts, counts)],
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> Iterator[factorization.SparseFeatures]:
    """Yield a binary document-term matrix per block of texts, restricted to ``vocabulary`` if given."""
    for block in split_into_blocks(
        pa.table({"text": texts}).to_batches(_ROWS_PER_CHUNK)
    ):
        yield _build_feature_matrix(len(block), *_hash_terms(block["text"], vocabulary))


def _build_feature_matrix(
    n_rows: int, text_indices: np.ndarray, terms: np.ndarray
) -> factorization.SparseFeatures:
    """Build the sparse feature matrix for ``n_rows`` texts from their term occurrences."""
    encoded = pa.array(terms).dictionary_encode()
    ids, column_by_code = np.unique_inverse(encoded.dictionary.to_numpy())
    columns, rows = np.divmod(
        np.unique_counts(
            column_by_code[encoded.indices.to_numpy()] * n_rows + text_indices
        ).values,
        n_rows,
    )
    return factorization.SparseFeatures(n_rows, ids, rows, columns)


def _pack_batch(examples: pa.Table) -> pa.Table:
    """Pack a batch's labels and features into a single row, independent of the input row order."""
    examples = examples.sort_by("text")
    text_indices, terms, n_rows = [], [], 0
    for block in _extract_features(examples["text"]):
        text_indices.append(block.rows + n_rows)
        terms.append(block.ids[block.columns])
        n_rows += block.height
    features = _build_feature_matrix(
        n_rows, np.concatenate(text_indices), np.concatenate(terms)
    )
    return pa.table(
        {
            "batch": examples["batch"][:1],
            "labels": [examples["label"].to_numpy()],
            "ids": [features.ids],
            "counts": pa.array([np.bincount(features.columns)]).cast(
                pa.list_(pa.int16())
            ),
            "rows": pa.array([features.rows]).cast(pa.list_(pa.int16())),
        }
    )


def _unpack_batch(packed: pa.Table, index: int) -> factorization.SparseBatch:
    return factorization.SparseBatch(
        **{
            name: packed[name][index].values.to_numpy()
            for name in packed.column_names[1:]
        }
    )
