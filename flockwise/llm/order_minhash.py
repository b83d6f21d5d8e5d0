"""Order MinHash: text fingerprints that are sensitive to token order as well as content.

Every k-mer (k consecutive tokens) is tagged with its occurrence number, so duplicates count separately. Each
slot of the fingerprint ranks the tagged k-mers in its own random order, takes the first few, restores their
text order and hashes that tuple (Marçais et al., "Locality-sensitive hashing for the edit distance",
2019). Two texts match in a slot only if they share those k-mers and have them in the same order.

All slots share one sorted hash ring, and each reads it from its own starting value. This avoids sorting the
k-mers once per slot. Slots start to duplicate each other when there are fewer k-mers than slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from flockwise.functions.columns import column
from flockwise.llm.expressions import count_below, let, with_struct_fields

# Token patterns for the ``unit`` argument. Scripts written without spaces yield one word per character.
WORD_PATTERN = r"[^\s⺀-鿿]+|\S"
CHARACTER_PATTERN = r"(?s)."
SLOT_DIGITS = 8
# An entry is a long with a 32-bit hash in the high bits and the k-mer's position below, so one sort orders by both.
POSITION_BITS = 32


def order_minhash(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    slots: int = 64,
    unit: str = WORD_PATTERN,
) -> Column:
    """Compute the fingerprint of the full text, with ``SLOT_DIGITS`` hexadecimal digits per slot.

    A text with fewer than ``k`` tokens forms a single k-mer, and null is treated as empty. Identical
    texts have identical fingerprints. Hash ties between k-mers are broken by position, earliest first.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be positive")
    slot_starts = lit(
        [((slot << 32) // slots - (1 << 31)) << POSITION_BITS for slot in range(slots)]
    )

    def build_signature(kmers: Column, ring: Column) -> Column:
        def hash_slot(start_index: Column) -> Column:
            positions = [
                _unpack_position(ring[(start_index + offset) % size(ring)])
                for offset in range(tuple_size)
            ]
            ordered_kmers = transform(
                sort_array(array(*positions)), lambda place: kmers[place]
            )
            return lpad(
                F.hex(shiftrightunsigned(xxhash64(ordered_kmers), 32)), SLOT_DIGITS, "0"
            )

        return lower(
            array_join(
                transform(
                    slot_starts, lambda start: let(count_below(ring, start), hash_slot)
                ),
                "",
            )
        )

    tokens = regexp_extract_all(coalesce(text, lit("")), lit(unit), 0)
    kmer_hashes = let(tokens, lambda token_array: _hash_kmers(token_array, k))
    return let(
        kmer_hashes,
        lambda kmers: let(
            _build_hash_ring(kmers), lambda ring: build_signature(kmers, ring)
        ),
    )


def likeness(left: Column, right: Column, tuple_size: int = 2) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    A slot matches when all k-mers in its tuple match. The result is the ``tuple_size``-th root of the
    fraction of matching slots, which estimates the fraction of k-mers the texts share in the same order.
    """

    def match_fraction(left_bytes: Column, right_bytes: Column) -> Column:
        positions = sequence(lit(1), length(left_bytes), lit(SLOT_DIGITS))
        matches = F.filter(
            positions,
            lambda pos: substring(left_bytes, pos, SLOT_DIGITS)
            == substring(right_bytes, pos, SLOT_DIGITS),
        )
        return when(
            left_bytes.isNotNull() & right_bytes.isNotNull(),
            size(matches) / size(positions),
        )

    return F.pow(
        let([left.cast("binary"), right.cast("binary")], match_fraction), 1 / tuple_size
    )


def fingerprint_texts(
    documents: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Add the ``order_minhash`` of each text as ``fingerprint``, overwriting any existing column of that name.

    This is a projection: all rows are preserved, including duplicates, and empty input gives an empty result.
    """
    return with_struct_fields(
        documents,
        struct(order_minhash(column(text_col), **options).alias("fingerprint")),
    )


def _hash_kmers(tokens: Column, k: int) -> Column:
    positions = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return transform(
        positions,
        lambda place: F.hash(*[get(tokens, place + offset) for offset in range(k)]),
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the sorted k-mer entries. Duplicates are rehashed with their occurrence number to rank independently."""

    def rehash_duplicates(sorted_entries: Column) -> Column:
        def rehash_if_duplicate(entry: Column, rank: Column) -> Column:
            occurrence = rank - count_below(
                sorted_entries, _pack_entry(_unpack_hash(entry), lit(0))
            )
            is_duplicate = _unpack_hash(entry) == _unpack_hash(
                get(sorted_entries, rank - 1)
            )
            return when(
                is_duplicate,
                _pack_entry(
                    F.hash(_unpack_hash(entry), occurrence), _unpack_position(entry)
                ),
            ).otherwise(entry)

        return sort_array(transform(sorted_entries, rehash_if_duplicate))

    return let(sort_array(transform(kmers, _pack_entry)), rehash_duplicates)


def _pack_entry(value: Column, place: Column) -> Column:
    return shiftleft(value.cast("long"), POSITION_BITS).bitwiseOR(place.cast("long"))


def _unpack_hash(entry: Column) -> Column:
    return shiftright(entry, POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
