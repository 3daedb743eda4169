"""Test that BPE encoding matches tiktoken and that decoding is a lossless round trip."""

import os
import random
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shoplake.llm import bpe, splitting
from shoplake.llm.splitting import SPLIT_PATTERN, split_words
from tests.compare import assert_same_rows
from tests.llm.brute_force import make_tiktoken_encoding
from tests.llm.corpora import make_docs_df, make_edge_case_docs

TINY_VOCABULARY = bpe.Vocabulary(
    {bytes([byte]): byte for byte in range(256)}
    | {b"aa": 256, b"ab": 257, b"aaab": 258}
)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    vocabulary = bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    texts = [
        "\n".join(tokens),
        "".join(rng.choices(tokens, k=5000)),
        "".join(rng.choices("ab \n'sé0=- \x85", k=5000)),
        "".join(rng.choices("acgt", k=3000)),
        "<|endoftext|>",
    ]
    docs = [*make_edge_case_docs(), *enumerate(texts, 100)]
    encoded_df = bpe.encode(
        make_docs_df(spark, docs), vocabulary, max_common_words=20_000
    )
    reference_encoding = make_tiktoken_encoding(vocabulary.ranks, vocabulary.pattern)
    assert_same_rows(
        encoded_df.select(
            "*", bpe.decode(col("token_ids"), vocabulary).alias("decoded")
        ),
        [
            (
                doc_id,
                reference_encoding.encode_ordinary(text or ""),
                (text or "").encode(),
            )
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_assigned_code_points(character_class):
    characters = "".join(
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    reference_encoding = make_tiktoken_encoding(TINY_VOCABULARY.ranks, character_class)
    expected = set(
        reference_encoding.decode(reference_encoding.encode_ordinary(characters))
    )
    mismatches = set(regex.findall(character_class, characters)) ^ expected
    assert not len(mismatches)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text("   \n\u00a0as'é1.", max_size=8), min_size=1),
    st.sampled_from([SPLIT_PATTERN, r"\w+|\W"]),
)
def test_split_words_matches_regex_findall(texts, pattern):
    words, codes = split_words(pa.array(["before", *texts])[1:], pattern)
    actual = [
        [words[code].as_py().decode() for code in doc_codes]
        for doc_codes in codes.to_pylist()
    ]
    assert actual == [regex.findall(pattern, text) for text in texts]


def test_regex_runs_once_per_distinct_punctuation_suffix(monkeypatch):
    regex_inputs = []
    original_matches = splitting._matches

    def spy_matches(texts: pa.Array, pattern: str) -> pa.ListArray:
        regex_inputs.extend(texts.to_pylist())
        return original_matches(texts, pattern)

    monkeypatch.setattr(splitting, "_matches", spy_matches)
    split_words(pa.array(["One, two, three. Four, five."]), SPLIT_PATTERN)
    assert regex_inputs == [",", "."]


def test_lower_ranks_merge_first_and_ties_merge_from_the_left(spark):
    encoded_df = bpe.encode(
        make_docs_df(spark, [(1, "aaa"), (2, "aab"), (3, "aaab")]), TINY_VOCABULARY
    )
    assert_same_rows(encoded_df, [(1, [256, 97]), (2, [256, 98]), (3, [258])])


def test_consecutive_common_words_collapse_into_one_run():
    texts = [" ab" * 1000 + " aaab" + " aa" * 1000, "", " aa ab", " aaab aaab"]
    common_words = pa.table(
        {
            "word": [b" ab", b" aa"],
            "ids": pa.array([[32, 257], [32, 256]], pa.list_(pa.int32())),
        }
    )
    block = pa.record_batch({"doc_id": [1, 2, 3, 4], "text": texts})
    alphabet = bpe._build_alphabet(TINY_VOCABULARY)
    (row,) = bpe._build_block_row(
        block, SPLIT_PATTERN, alphabet, common_words
    ).to_pylist()
    assert [len(codes) for codes in row["codes"]] == [3, 0, 1, 2]
    assert row["words"] == ["".join(map(bpe._rank_to_symbol, b" aaab")).encode()]
    assert row["runs"] == [[32, 257] * 1000, [32, 256] * 1000, [32, 256, 32, 257]]


@pytest.mark.parametrize("max_common_words", [0, 5, 10_000])
def test_token_ids_are_independent_of_max_common_words(spark, max_common_words):
    rng = random.Random(2)
    docs = [
        (doc_id, "".join(rng.choices("aab  .", k=rng.randrange(20))))
        for doc_id in range(300)
    ]
    reference_encoding = make_tiktoken_encoding(
        TINY_VOCABULARY.ranks, TINY_VOCABULARY.pattern
    )
    encoded_df = bpe.encode(
        make_docs_df(spark, docs), TINY_VOCABULARY, max_common_words
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, reference_encoding.encode_ordinary(text)) for doc_id, text in docs],
    )


def test_unknown_ids_decode_to_the_replacement_character(spark):
    ids_df = spark.sql(
        "VALUES (array(257, 999, -1, NULL)), (NULL), (array()) AS ids(ids)"
    )
    assert_same_rows(
        ids_df.select(bpe.decode(col("ids"), TINY_VOCABULARY)),
        [(f"ab{'�' * 3}".encode(),), (None,), (b"",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(make_docs_df(spark, []), TINY_VOCABULARY).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})
