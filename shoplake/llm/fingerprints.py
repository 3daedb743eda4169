"""Document fingerprinting with the winnowing algorithm, implemented as native column expressions.

A fingerprint samples the hashes of a text's word n-grams, keeping the minimum of every ``window``
consecutive hashes along with its position. A common run of ``ngram_size + window - 1`` words is guaranteed
to produce a matching hash, while a common run shorter than ``ngram_size`` words never does.

Text is lowercased and tokenized on whitespace. In scripts written without spaces, each character counts
as a word. A text with fewer than ``ngram_size`` words gets a single hash covering all of them, and a null,
empty or blank text gets an empty fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoplake.llm.documents import doc_id, text_or_empty
from shoplake.llm.expressions import let, drop_first, window_minima

NGRAM_SIZE = 5
WINDOW_SIZE = 4

# Unicode blocks for Thai and Lao, and for Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = r"฀-໿、-鿿"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint_documents(
    docs: DataFrame, ngram_size: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates. Other columns are ignored."""
    return docs.select(
        doc_id(), fingerprint(text_or_empty(), ngram_size, window).alias("fingerprint")
    )


def fingerprint(
    text: Column, ngram_size: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return an array of ``(position, hash)`` ordered by 0-based word position. The rightmost hash wins ties."""
    if ngram_size < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    def winnow(hashes: Column) -> Column:
        return transform(
            window_minima(hashes, window),
            lambda position: struct(
                position.alias("position"), get(hashes, position).alias("hash")
            ),
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    return let(
        rolling_hashes(transform(words, lambda word: xxhash64(word)), ngram_size),
        winnow,
    )


def rolling_hashes(values: Column, ngram_size: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram of bigints, or of the whole array if it is shorter.

    Each update rotates the hash by one bit and XORs in the next value. SQL cannot carry state along an
    array, so all positions are updated together, which produces the same hashes.
    """

    def update_hash(acc: Column, value: Column) -> Column:
        rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
        return coalesce(rotated.bitwiseXOR(value), acc)

    def hash_ngrams(values: Column) -> Column:
        hashes = values
        for offset in range(1, ngram_size):
            hashes = zip_with(hashes, drop_first(values, offset), update_hash)
        return F.slice(hashes, 1, greatest(size(values) - (ngram_size - 1), lit(1)))

    return let(values, hash_ngrams)


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' distinct hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        size(set_op(a["hash"], b["hash"])) for set_op in (array_intersect, array_union)
    )
    return when(size(a) + size(b) == 0, 1.0).otherwise(intersection_size / union_size)


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    return array_join(
        transform(
            entries,
            lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )
