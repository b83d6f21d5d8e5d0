"""Tokenization of Arrow text batches, for operators that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20 times as much memory as the text slice being processed.
SLICE_BYTES = 4 << 20
# Fibonacci hashing multiplier (odd, with well-mixed bits): 2**64 divided by the golden ratio.
SCATTER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word computations run on the vocabulary, which is several times smaller than the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return np.diff(lengths_to_offsets(word_values[self.codes])[self.offsets])


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes. Nulls become empty strings, and texts are never split."""
    filled = texts.fill_null("")
    slice_ids = lengths_to_offsets(pc.binary_length(filled).to_numpy())[:-1] // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(filled)]
    ):
        yield filled[start:end]


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    # NumPy allocates from the same heap as Arrow's system memory pool.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release the memory used to compute a group's result, then return the result."""
    release_memory()
    return result


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def split_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks."""
    words = split_words(texts)
    subwords = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " ")
    )
    lengths = np.diff(subwords.offsets)[words.codes]
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1]) + np.repeat(
        subwords.offsets[words.codes] - offsets[:-1], lengths
    )
    return TokenizedTexts(
        subwords.vocabulary, subwords.codes[indices], offsets[words.offsets]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def extend_hashes(hashes: np.ndarray, items) -> np.ndarray:
    """Return each sequence's 64-bit hash after appending one more item."""
    mixed = (hashes ^ items) * SCATTER
    return (mixed ^ (mixed >> np.uint64(32))) * SCATTER
