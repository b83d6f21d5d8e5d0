"""Build word shingle sets, each sorted by ascending corpus frequency for prefix filtering.

Counting with one row per shingle would shuffle many times the corpus size. Instead, texts are hash-partitioned
into fixed-size chunks, and shingles into the same number of buckets. Each chunk emits one packed row per
bucket, at four bytes per shingle, and receives counts only for shingles that occur more than once. A shingle
that appears in every text adds only one entry per chunk to its bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from flockwise.llm.batches import (
    SLICE_BYTES,
    extend_hashes,
    release_memory_and_return,
    lengths_to_offsets,
    split_words,
)
from flockwise.runtime import get_task_count

# Shingles are counted by key: the bucket id followed by the low bits of the hash (the tail). Shingles with
# colliding keys share a count, which affects their sort order but never the results.
TAIL_BITS = np.uint64(32)
COUNTS_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int64(),
        "tails": pa.binary(),
        "counts": pa.binary(),
    }
)
HASH_LIST_TYPE = pa.list_(pa.int64())
SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "digest": pa.int64(),
        "size": pa.int64(),
        "prefix": HASH_LIST_TYPE,
        "suffix": HASH_LIST_TYPE,
    }
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle of all its words. Null texts and texts without words have none.
    """
    words = split_words(pc.ascii_lower(texts.fill_null("")))
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, padded[offset : offset + len(hashes)])
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def with_digests(texts: DataFrame) -> DataFrame:
    """Add a ``digest`` of ``(node, text)`` that distinguishes a node's texts and spreads duplicates across partitions."""
    return texts.withColumn("digest", xxhash64("node", "text"))


def ordered_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Map each distinct ``(node, text)`` row to one ``(node, digest, size, prefix, suffix)`` row.

    Any two sets with similarity of at least ``threshold`` have overlapping prefixes. Shingles unique to one
    text cannot match, so they are dropped from both the prefix and the suffix. A text whose prefix would
    then be empty has no possible match and gets nulls for both, which is the case for most texts.
    """
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        get_task_count(texts.sparkSession), math.ceil(total_bytes / SLICE_BYTES)
    )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk["text"].combine_chunks(), width)
        return _pack_counts(
            chunk["chunk"][0].as_py(),
            _to_bucket_keys(np.concatenate(sets), n_partitions),
        )

    def order_shingles(chunk: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        sets = shingle_sets(chunk["text"].combine_chunks(), width)
        sizes = [len(hashes) for hashes in sets]
        counts_per_set = np.split(
            _lookup_counts(
                _to_bucket_keys(np.concatenate(sets), n_partitions), corpus_counts
            ),
            lengths_to_offsets(sizes)[1:-1],
        )
        prefixes, suffixes = zip(
            *(
                _split_prefix_suffix(hashes, counts, threshold)
                for hashes, counts in zip(sets, counts_per_set)
            )
        )
        return pa.table(
            [chunk["node"], chunk["digest"], sizes, prefixes, suffixes],
            schema=SETS_SCHEMA,
        )

    chunks = (
        with_digests(texts)
        .withColumn("chunk", pmod("digest", lit(n_partitions)))
        .groupBy("chunk")
    )
    counts_schema = from_arrow_schema(COUNTS_SCHEMA)
    partial_counts = chunks.applyInArrow(
        lambda chunk: release_memory_and_return(count_shingles(chunk)), counts_schema
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: release_memory_and_return(_aggregate_bucket_counts(bucket)),
        counts_schema,
    )
    return chunks.cogroup(shared_counts.groupBy("chunk")).applyInArrow(
        lambda chunk, corpus_counts: release_memory_and_return(
            order_shingles(chunk, corpus_counts)
        ),
        from_arrow_schema(SETS_SCHEMA),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> TAIL_BITS) % np.uint64(n_buckets) << TAIL_BITS | hashes.astype(
        np.uint32
    )


def _pack_counts(chunk_id: int, keys: np.ndarray) -> pa.Table:
    """Pack a chunk's distinct keys into one row per bucket. Repeated keys come first, and only they store a count."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    bucket_ids, starts = np.unique(unique_keys >> TAIL_BITS, return_index=True)
    rows = []
    for bucket_id, (start, end) in zip(
        bucket_ids.tolist(), pairwise([*starts, len(unique_keys)])
    ):
        tails = unique_keys[start:end].astype(np.uint32)
        is_repeated = counts[start:end] > 1
        rows.append(
            _build_counts_row(
                chunk_id,
                bucket_id,
                np.concatenate([tails[is_repeated], tails[~is_repeated]]),
                counts[start:end][is_repeated],
            )
        )
    return pa.Table.from_pylist(rows, COUNTS_SCHEMA)


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts across chunks, and return each chunk's keys that occur more than once in the corpus."""
    tails, counts, offsets = _unpack_counts(bucket)
    codes = np.unique(tails, return_inverse=True)[1]
    totals = np.bincount(codes, counts)[codes]
    bucket_id, rows = bucket["bucket"][0].as_py(), []
    for chunk_id, (start, end) in zip(bucket["chunk"].to_pylist(), pairwise(offsets)):
        shared_indices = start + np.flatnonzero(totals[start:end] > 1)
        if len(shared_indices):
            rows.append(
                _build_counts_row(
                    chunk_id, bucket_id, tails[shared_indices], totals[shared_indices]
                )
            )
    return pa.Table.from_pylist(rows, COUNTS_SCHEMA)


def _build_counts_row(
    chunk_id: int, bucket_id: int, tails: np.ndarray, counts: np.ndarray
) -> dict:
    # Store counts as floats to avoid overflow. Rounding a huge count only creates ties, consistently across texts.
    return {
        "chunk": chunk_id,
        "bucket": bucket_id,
        "tails": tails.tobytes(),
        "counts": counts.astype(np.float32).tobytes(),
    }


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated tails and counts of packed rows, along with the row offsets."""
    tails = [np.frombuffer(packed, np.uint32) for packed in rows["tails"].to_pylist()]
    offsets = lengths_to_offsets([len(row_tails) for row_tails in tails])
    counts = np.ones(offsets[-1], np.float32)
    for start, packed in zip(offsets, rows["counts"].to_pylist()):
        stored_counts = np.frombuffer(packed, np.float32)
        counts[start : start + len(stored_counts)] = stored_counts
    return np.concatenate(tails), counts, offsets


def _lookup_counts(keys: np.ndarray, corpus_counts: pa.Table) -> np.ndarray:
    """Look up each key in ``corpus_counts``, defaulting to a count of 1."""
    if not len(corpus_counts):
        return np.ones(len(keys))
    tails, counts, offsets = _unpack_counts(corpus_counts)
    shared_keys = (
        np.repeat(
            corpus_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        << TAIL_BITS
        | tails
    )
    return (
        pa.array(counts)
        .take(pc.index_in(keys, value_set=pa.array(shared_keys)))
        .fill_null(1)
        .to_numpy()
    )


def _split_prefix_suffix(
    hashes: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Sort a set's shared shingles rarest first, and split them so the suffix is one short of the minimum overlap."""
    is_shared = counts > 1
    min_overlap = max(1, math.ceil(threshold * len(hashes)))
    prefix_length = np.count_nonzero(is_shared) - min_overlap + 1
    if prefix_length <= 0:
        return None, None
    ordered = hashes[is_shared][np.argsort(counts[is_shared], kind="stable")].view(
        np.int64
    )
    return ordered[:prefix_length], ordered[prefix_length:]
