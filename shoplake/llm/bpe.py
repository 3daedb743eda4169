"""Byte-level byte pair encoding (BPE), with merges applied by Spark's higher-order functions.

Each task splits a block of documents into words and deduplicates them. A fold then merges the bytes of
each word in rank order, looking up pairs in a literal map, and the token ids are gathered per document.
No text is shuffled, so neither word skew nor corpus size is a concern. The words that occur in the most
blocks are encoded once up front and broadcast as a bounded lookup table. The ids of consecutive common
words are passed to Spark as a single *run*, so its lambdas are evaluated only around rare words.

During the fold, a word is a string with one *symbol* per token: the code point U+10000 + ``rank``.
All symbols are four bytes long and sort by rank, and ``replace`` applies a merge to a whole word.
"""

import base64
import json
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    collect_list,
    concat,
    crc32,
    desc,
    elt,
    flatten,
    from_json,
    get,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoplake.llm.arrays import split_into_blocks, concat_bytes
from shoplake.llm.documents import ROW_KEY_COLUMNS, measure_corpus
from shoplake.llm.expressions import let
from shoplake.llm.splitting import SPLIT_PATTERN, split_words

_FIRST_SYMBOL_CODE_POINT = 0x10000
_SYMBOL_BYTES = 4
# Appended to a word once no merge applies. It is too short to be mistaken for a symbol.
_FINISHED_MARKER = b"."
# Spark map lookups are linear scans, so the rank map is an array of this many small hash buckets.
_MAP_BUCKETS = 2**14
_BUCKETS_PER_PAGE = 32
# Approximate size of the sample used to find common words, and the maximum length of a common word.
_SAMPLE_BYTES = 128 * 2**20
_MAX_COMMON_WORD_BYTES = 24
_COMMON_WORD_PARTS = 32


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the regex that splits text into words.

    Ranks must come from BPE training: every byte is a token, and a token ranks after the two it was merged from.
    The pattern's character classes follow the Unicode version of the installed ``regex`` package.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = 2**20
) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and ``token_ids`` for every input row.

    There are no special tokens. Null or empty text yields no ids, duplicate rows are each encoded, and
    invalid UTF-8 is encoded as U+FFFD. Words may have any length. When overlapping pairs have the same
    rank, the leftmost is merged. Other columns are ignored, and empty input yields empty output.
    ``max_common_words`` limits the size of the broadcast table and affects only performance.
    """
    corpus = measure_corpus(docs)
    pattern = vocabulary.pattern
    rank_map = _build_rank_map(vocabulary)
    alphabet = _build_alphabet(vocabulary)
    texts = corpus.rows.withColumn("text", make_valid_utf8("text"))
    sample = texts.where(
        pmod(xxhash64(*ROW_KEY_COLUMNS), lit(corpus.text_bytes + 1)) < _SAMPLE_BYTES
    )

    def encode_common_words(rank_map: Column) -> Column:
        return zip_with(
            "words",
            "spelled",
            lambda word, symbols: struct(word, _encode_word(symbols, rank_map)),
        )

    encoded_words = _find_common_words(
        sample, pattern, alphabet, max_common_words
    ).select(inline(let(rank_map, encode_common_words)))
    common_words = docs.sparkSession.sparkContext.broadcast(
        encoded_words.toDF("word", "ids").toArrow().combine_chunks()
    )

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_block_row(block, pattern, alphabet, common_words.value)
            for block in split_into_blocks(batches)
        )

    def encode_pieces(rank_map: Column) -> Column:
        return concat(
            transform("words", lambda word: _encode_word(word, rank_map)), "runs"
        )

    def assemble_documents(piece_ids: Column) -> Column:
        def gather_pieces(doc_id: Column, codes: Column) -> Column:
            pieces = transform(codes, lambda code: get(piece_ids, code))
            return struct(doc_id.alias("doc_id"), pieces.alias("pieces"))

        return zip_with("doc_ids", "codes", gather_pieces)

    schema = "doc_ids array<bigint>, codes array<array<int>>, words array<binary>, runs array<array<int>>"
    doc_pieces = texts.mapInArrow(pretokenize, schema).select(
        inline(let(let(rank_map, encode_pieces), assemble_documents))
    )
    # Flatten outside a lambda so that Spark uses codegen, which avoids boxing each id.
    return doc_pieces.select("doc_id", flatten("pieces").alias("token_ids"))


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and unknown ids decode to U+FFFD."""
    base64_tokens = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_lookup = _json_literal(
        [base64_tokens.get(rank) for rank in range(max(base64_tokens) + 1)]
    )
    token_lookup = from_json(token_lookup, "array<binary>")
    # Spark copies strings returned from a lambda, but not binary values.
    tokens = transform(token_ids, lambda token_id: get(token_lookup, token_id)).cast(
        "array<string>"
    )
    return array_join(tokens, "", "�").cast("binary")


def _find_common_words(
    sample: DataFrame, pattern: str, alphabet: np.ndarray, max_words: int
) -> DataFrame:
    """Return the top short words by block frequency, as a few arrays of ``words`` and their symbols (``spelled``)."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"word": split_words(block["text"], pattern)[0]})
            for block in split_into_blocks(batches)
        )

    def add_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_lists in (batch["words"] for batch in batches):
            symbols = pa.ListArray.from_arrays(
                word_lists.offsets, _words_to_symbols(word_lists.values, alphabet)
            )
            yield pa.record_batch(
                {"words": word_lists.cast(symbols.type), "spelled": symbols}
            )

    words = sample.mapInArrow(extract_distinct_words, "word binary").where(
        length("word") <= _MAX_COMMON_WORD_BYTES
    )
    most_common = words.groupBy("word").count().orderBy(desc("count")).limit(max_words)
    bucketed = most_common.withColumn(
        "part", pmod(F.hash("word"), lit(_COMMON_WORD_PARTS))
    )
    word_arrays = (
        bucketed.repartition(_COMMON_WORD_PARTS, "part")
        .groupBy("part")
        .agg(collect_list("word").alias("words"))
    )
    return word_arrays.mapInArrow(
        add_symbols, "words array<binary>, spelled array<binary>"
    )


def _build_block_row(
    block: pa.RecordBatch, pattern: str, alphabet: np.ndarray, common_words: pa.Table
) -> pa.RecordBatch:
    """Build one row with a block's distinct rare ``words`` as symbols and the token ids of its common-word ``runs``.

    A document's ``codes`` are the indices of its pieces in the concatenation of ``words`` and ``runs``.
    """
    words, codes = split_words(block["text"], pattern)
    # Build the hash table on the block's words and probe with the common words, which are several times as many.
    word_indices = pc.index_in(common_words["word"], words)
    common_indices = np.full(len(words), -1)
    common_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
        word_indices.is_valid().to_numpy()
    )
    is_rare = common_indices < 0
    codes, runs = _merge_common_runs(
        codes,
        common_words["ids"]
        .take(pa.array(common_indices, mask=is_rare))
        .combine_chunks(),
        is_rare,
    )
    rare_symbols = _words_to_symbols(words.filter(is_rare), alphabet)
    columns = {
        "doc_ids": block["doc_id"],
        "codes": codes,
        "words": rare_symbols,
        "runs": runs,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _merge_common_runs(
    codes: pa.ListArray, word_token_ids: pa.ListArray, is_rare: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Merge consecutive common words into runs, returning each document's piece codes and each run's token ids."""
    word_codes = codes.values.to_numpy()
    doc_offsets = codes.offsets.to_numpy()
    rare_positions = np.flatnonzero(is_rare[word_codes])
    is_boundary = np.zeros(len(word_codes) + 1, bool)
    is_boundary[doc_offsets] = is_boundary[rare_positions] = is_boundary[
        rare_positions + 1
    ] = True
    starts = np.flatnonzero(is_boundary[:-1])
    first_codes = word_codes[starts]
    is_run = ~is_rare[first_codes]
    piece_codes = (
        np.where(
            is_run, is_rare.sum() + np.cumsum(is_run), np.cumsum(is_rare)[first_codes]
        )
        - 1
    )
    token_ids = word_token_ids.take(word_codes)
    runs = pa.ListArray.from_arrays(
        token_ids.offsets.take(np.append(starts[is_run], len(word_codes))),
        token_ids.values,
    )
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets).astype(np.int32),
            piece_codes.astype(np.int32),
        ),
        runs,
    )


def _json_literal(value: list) -> Column:
    return lit(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _rank_to_symbol(rank: int) -> str:
    return chr(_FIRST_SYMBOL_CODE_POINT + rank)


def _build_alphabet(vocabulary: Vocabulary) -> np.ndarray:
    """Build a lookup table from each byte to its four-byte symbol, packed as a uint32."""
    return np.frombuffer(
        "".join(
            _rank_to_symbol(vocabulary.ranks[bytes([byte])]) for byte in range(256)
        ).encode(),
        np.uint32,
    )


def _words_to_symbols(words: pa.Array, alphabet: np.ndarray) -> pa.Array:
    """Convert words to their initial, unmerged form, with one symbol per byte."""
    data, offsets = concat_bytes(words)
    buffers = [
        None,
        pa.py_buffer(offsets * _SYMBOL_BYTES),
        pa.py_buffer(alphabet[data]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(
        pa.binary()
    )


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Map each mergeable symbol pair to its *merge*: the merged token's symbol followed by the pair."""
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_MAP_BUCKETS)]
    for token, rank in ranks.items():
        if len(parts := _recover_merge_parts(token, ranks)) == 2:
            pair = "".join(_rank_to_symbol(ranks[part]) for part in parts)
            buckets[zlib.crc32(pair.encode()) % _MAP_BUCKETS][pair] = (
                _rank_to_symbol(rank) + pair
            )
    # Spark retains every plan string, which includes a single literal in full but truncates a long list of them.
    pages = [
        _json_literal(buckets[start : start + _BUCKETS_PER_PAGE])
        for start in range(0, _MAP_BUCKETS, _BUCKETS_PER_PAGE)
    ]
    page_numbers = sequence(lit(1), lit(len(pages)))
    parsed = transform(
        page_numbers,
        lambda page: from_json(elt(page, *pages), "array<map<string, string>>"),
    )
    return flatten(parsed).cast("array<map<binary, binary>>")


def _recover_merge_parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Recover a token's parts by applying all lower-ranked merges to its bytes, since rank files list no merges."""
    parts = [token[start : start + 1] for start in range(len(token))]
    token_rank = ranks[token]
    while (
        min_rank := min(
            pair_ranks := [ranks.get(a + b, token_rank) for a, b in pairwise(parts)],
            default=token_rank,
        )
    ) < token_rank:
        index = pair_ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Encode a word as token ids by merging its symbols, lowest rank first, until no adjacent pair forms a token."""

    def ngrams(symbols: Column, n: int) -> Column:
        width = n * _SYMBOL_BYTES
        starts = sequence(lit(1), length(symbols) - (width - 1), lit(_SYMBOL_BYTES))
        return transform(starts, lambda start: substring(symbols, start, width))

    def select_best_merge(best_merge: Column, pair: Column) -> Column:
        return least(
            best_merge, get(rank_map, crc32(pair).bitwiseAND(_MAP_BUCKETS - 1))[pair]
        )

    def merge_once(symbols: Column, _: Column) -> Column:
        def apply_merge(merge: Column) -> Column:
            token = substring(merge, 1, _SYMBOL_BYTES)
            pair = substring(merge, _SYMBOL_BYTES + 1, 2 * _SYMBOL_BYTES)
            replaced = replace(
                *(part.cast("string") for part in (symbols, pair, token))
            )
            return when(
                merge.isNull(), concat(symbols, lit(_FINISHED_MARKER))
            ).otherwise(replaced.cast("binary"))

        num_bytes = length(symbols)
        has_pairs = (num_bytes.bitwiseAND(_SYMBOL_BYTES - 1) == 0) & (
            num_bytes > _SYMBOL_BYTES
        )
        merged = aggregate(
            ngrams(symbols, 2), lit(None).cast("binary"), select_best_merge, apply_merge
        )
        return when(has_pairs, merged).otherwise(symbols)

    def to_token_ids(symbols: Column) -> Column:
        return transform(
            ngrams(symbols, 1),
            lambda symbol: F.ascii(symbol.cast("string")) - _FIRST_SYMBOL_CODE_POINT,
        )

    return aggregate(
        sequence(lit(1), length(word), lit(_SYMBOL_BYTES)),
        word,
        merge_once,
        to_token_ids,
    )
