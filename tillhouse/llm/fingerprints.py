"""Order MinHash fingerprints (Marçais et al., 2019), implemented with Spark built-in functions only.

A text's k-mers are numbered by occurrence so that repeats are distinct. Each fingerprint slot selects
the few smallest k-mers under its hash function, sorts them by position in the text, and hashes the
resulting tuple. Two texts match in a slot only if they select the same k-mers in the same order, so
unlike plain MinHash, similarity decreases when passages are reordered, tracking edit distance.

The per-slot hash functions are rotations of a single hash, `(h(x) - slot / slots) mod 1`. Each slot's
smallest k-mers are therefore adjacent in one sorted array, and a text of n tokens costs O(n log n)
instead of O(n * slots). Rows are processed independently, with no explode or shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.steps import unique_column_name

K = 2
TUPLE_LENGTH = 2
NUM_SLOTS = 64

# Unicode ranges of scripts written without spaces: Thai through Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}\x{20000}-\x{3FFFF}"
)
MAX_WORD_LENGTH = 32

# A token is either a single non-whitespace character or a word. Words that exceed MAX_WORD_LENGTH or
# contain an unspaced script are tokenized per character, which limits the effect of a single edit.
CHARACTER_TOKEN_PATTERN = r"\S"
WORD_TOKEN_PATTERN = rf"(?<!\S)[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,{MAX_WORD_LENGTH}}}+(?!\S)|{CHARACTER_TOKEN_PATTERN}"

_HEX_DIGITS_PER_SLOT = 4
# Each k-mer is packed into a long: the hash in the high bits, so it sorts by hash, and the position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = K,
    tuple_length: int = TUPLE_LENGTH,
    slots: int = NUM_SLOTS,
    token_pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of `text_col`, encoded as four hex digits per slot.

    The fingerprint depends only on the tokens, so identical texts and duplicate rows get the same value.
    Texts are never truncated. A text with fewer than `k` tokens yields one k-mer, and all null, empty and
    blank texts share one fingerprint. Hash ties are broken by k-mer position. Empty input returns no rows.
    """
    if min(k, tuple_length, slots) < 1:
        raise ValueError("k, tuple_length and slots must be at least 1")
    temp_col = unique_column_name(df, f"{output_col.lower()}_steps")
    intermediate = col(temp_col)
    # Each step references the previous result several times, which stops Spark from inlining it into a per-element loop.
    steps = [
        regexp_extract_all(coalesce(text_col, lit("")), lit(token_pattern), 0),
        sort_array(_build_kmers(intermediate, k)),
        sort_array(_rehash_repeated_kmers(intermediate)),
    ]
    for step in steps:
        df = df.withColumn(temp_col, step)
    return df.withColumn(
        output_col, _compute_slot_hashes(intermediate, tuple_length, slots)
    ).drop(temp_col)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two fingerprints match; null if either is null."""
    num_slots = call_function("div", length(left), lit(_HEX_DIGITS_PER_SLOT))

    def slot_matches(slot: Column) -> Column:
        start = (slot * _HEX_DIGITS_PER_SLOT + 1).cast("int")
        return substring(left, start, _HEX_DIGITS_PER_SLOT) == substring(
            right, start, _HEX_DIGITS_PER_SLOT
        )

    return when(
        right.isNotNull(),
        size(F.filter(sequence(lit(0), num_slots - 1), slot_matches)) / num_slots,
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    bits = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(bits, lit(0), search_step)


def _extract_kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _build_kmers(tokens: Column, k: int) -> Column:
    def encode_kmer(position: Column) -> Column:
        return (
            _extract_kmer_hash(
                xxhash64(*[get(tokens, position + offset) for offset in range(k)])
            )
            + position
        )

    return transform(sequence(lit(0), greatest(size(tokens) - k, lit(0))), encode_kmer)


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. `kmers` must be sorted."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        kmer_hash = _extract_kmer_hash(kmer)
        rehashed = _extract_kmer_hash(
            xxhash64(kmer_hash, index - count_below(kmers, kmer_hash))
        ) + kmer.bitwiseAND(_POSITION_MASK)
        return when(get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(kmer)

    # The coalesce makes the elements non-nullable, so Spark sorts them as primitives.
    return transform(
        kmers, lambda kmer, index: coalesce(rehash_if_repeated(kmer, index), lit(0))
    )


def _compute_slot_hashes(kmers: Column, tuple_length: int, slots: int) -> Column:
    slot_offsets = array(
        *[lit(slot * 2**64 // slots - 2**63).cast("long") for slot in range(slots)]
    )

    def hash_slot(start_index: Column, slot: Column) -> Column:
        min_kmers = [
            kmers[(start_index + rank) % size(kmers)] for rank in range(tuple_length)
        ]
        kmer_structs = [
            struct(
                kmer.bitwiseAND(_POSITION_MASK).alias("place"),
                _extract_kmer_hash(kmer).alias("hash"),
            )
            for kmer in min_kmers
        ]
        slot_hash = xxhash64(slot, sort_array(array(*kmer_structs))["hash"])
        return lpad(
            F.hex(slot_hash.bitwiseAND(16**_HEX_DIGITS_PER_SLOT - 1)),
            _HEX_DIGITS_PER_SLOT,
            "0",
        )

    start_indices = transform(slot_offsets, lambda offset: count_below(kmers, offset))
    return lower(array_join(transform(start_indices, hash_slot), ""))
