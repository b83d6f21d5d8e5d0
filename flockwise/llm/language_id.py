"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash
functions and are stored bit-sliced: each slot holds one bit per language. A few lookups and a bitwise
AND therefore give the bitmask of all languages that contain an n-gram. A text is assigned the language
with the highest hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, map_from_arrays, struct

from flockwise.functions.columns import column
from flockwise.llm.batches import extend_hashes, iter_text_slices, split_letters
from flockwise.llm.expressions import with_struct_fields
from flockwise.llm.steps import settled
from flockwise.runtime import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
PROBES = 3
# With three probes, this keeps the false positive rate of the fullest filter to at most 3%.
SLOTS_PER_NGRAM = 8
MIN_SLOTS = 1024


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``masks[slot]`` packs one bit per language into bytes, least significant bit first."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    max_length: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate, for each text and language, the fraction of the text's n-grams that the language contains."""
        words = split_letters(texts)
        hashes, word_indices = _hash_ngrams(words.vocabulary, self.max_length)
        hit_masks = np.bitwise_and.reduce(
            [self.masks[slots] for slots in _probe_slots(hashes, len(self.masks))]
        )

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return words.sum_per_text(
                np.bincount(indices, minlength=len(words.vocabulary))
            )

        hits = [
            count_per_text(word_indices[hit_masks[:, bit // 8] & (1 << bit % 8) > 0])
            for bit in range(len(self.languages))
        ]
        hit_rates = (
            np.column_stack(hits) / np.maximum(count_per_text(word_indices), 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def fit_language_filters(
    documents: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    max_length: int = 4,
    min_share: float = 1e-5,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Build the filters from all rows with a language label, counting n-grams of up to ``max_length`` characters.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``, which bounds
    the filter size for any corpus. That frequency must also be at least ``min_ratio`` times its highest in any
    language, which excludes quotations and mislabelled rows. Languages whose texts have no letters are skipped,
    and empty input returns filters with no languages.
    """
    labelled_df = documents.select(
        column(language_col).cast("string").alias("language"),
        column(text_col).alias("text"),
    )
    partial_counts = labelled_df.dropna().mapInArrow(
        lambda batches: _count_ngrams(batches, max_length),
        "language string, ngram long, count long",
    )
    counts = settled(
        partial_counts.groupBy("language", "ngram").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    stats_df = counts.groupBy("language").agg(F.sum("count"), count("*"))
    language_stats = sorted(collect_at_most(stats_df, MAX_LANGUAGES, "languages"))
    if not language_stats:
        return LanguageFilters(
            (), np.zeros((MIN_SLOTS, 0), np.uint8), np.zeros(0), max_length
        )
    languages, total_counts, distinct_counts = map(list, zip(*language_stats))
    slots = max(
        MIN_SLOTS, SLOTS_PER_NGRAM * min(max(distinct_counts), int(1 / min_share))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[
            np.concatenate(
                _probe_slots(ngrams["ngram"].to_numpy().view(np.uint64), slots)
            )
        ] = True
        return pa.table(
            {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    share = (
        col("count")
        / map_from_arrays(lit(languages), lit(total_counts))[col("language")]
    )
    frequent_df = counts.withColumn("share", share).filter(col("share") >= min_share)
    max_share_df = frequent_df.withColumn(
        "highest", F.max("share").over(Window.partitionBy("ngram"))
    )
    selected_df = max_share_df.filter(
        col("share") >= min_ratio * col("highest")
    ).select("language", "ngram")
    masks = np.zeros((slots, (len(languages) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(languages))
    filters_df = selected_df.groupBy("language").applyInArrow(
        build_filter, "language string, bits binary"
    )
    for language, packed_bits in filters_df.collect():
        bit, bits = languages.index(language), np.unpackbits(
            np.frombuffer(packed_bits, np.uint8), count=slots
        )
        masks[:, bit // 8] |= bits << bit % 8
        fp_rates[bit] = bits.mean() ** PROBES
    return LanguageFilters(tuple(languages), masks, fp_rates, max_length)


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that the predicted language contains.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the filters have no languages.
    Ties are broken by language sort order. All rows are preserved, including duplicates, and existing
    columns with the output names are overwritten.
    """
    if not filters.languages:
        return with_struct_fields(
            documents,
            struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")),
        )
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(vars(filters))

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageFilters(**broadcast_filters.value)
        for texts in (
            text_slice for batch in batches for text_slice in iter_text_slices(batch)
        ):
            shares = model.shares(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            lang_pred = pc.if_else(
                has_letter,
                pa.array(model.languages).take(shares.argmax(axis=1)),
                UNDETERMINED,
            )
            score = pc.if_else(has_letter, shares.max(axis=1), 0.0)
            yield pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    return with_struct_fields(documents, identify(column(text_col)))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = split_letters(texts)
                hashes, word_indices = _hash_ngrams(words.vocabulary, max_length)
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.bincount(words.codes)[word_indices]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(counts)),
                        "ngram": encoded.dictionary,
                        "count": counts,
                    }
                )


def _hash_ngrams(
    vocabulary: pa.Array, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all words, each padded with a space on both sides, and each hash's word index."""
    padded_text = " ".join(
        ["", *vocabulary.to_numpy(zero_copy_only=False), " " * max_length]
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    n_positions = len(code_points) - max_length - 1
    position_to_word = np.cumsum(~is_letter[:n_positions], dtype=np.int32) - 1
    running_hashes = np.zeros(n_positions, np.uint64)
    within_word = np.ones(n_positions, bool)
    hashes, word_indices = [], []
    for offset in range(max_length):
        running_hashes = extend_hashes(
            running_hashes, code_points[offset : offset + n_positions]
        )
        if offset >= 2:
            within_word &= is_letter[offset - 1 : offset - 1 + n_positions]
        is_valid = within_word if offset else is_letter[:n_positions]
        hashes.append(running_hashes[is_valid])
        word_indices.append(position_to_word[is_valid])
    return np.concatenate(hashes), np.concatenate(word_indices)


def _probe_slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """Return the slot indices for each hash, using double hashing on its upper and lower 32 bits."""
    start = (hashes >> np.uint64(32)).astype(np.uint32)
    stride = hashes.astype(np.uint32)
    return [
        (start + np.uint32(probe) * stride) % np.uint32(slots)
        for probe in range(PROBES)
    ]
