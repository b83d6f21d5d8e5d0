"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that re-running BPE on the pair's characters yields the same two pieces. The encoder therefore picks the longest
piece at each position, found with an Aho-Corasick automaton, and falls back to shorter ones while the piece is
incompatible with its predecessor. When no candidate is left, it backtracks by one piece and marks the position
in a bitset so that it is never revisited. This keeps the running time linear in the length of the text.

Texts are first split into words at boundaries that no piece can span. The distinct words of a batch are then
encoded together with vectorised operations. Very long words would stall the batch, so they are encoded individually.

The ``sentencepiece`` package is only used to read the model file on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from flockwise.functions.columns import column
from flockwise.llm.batches import lengths_to_offsets, release_memory, iter_text_slices
from flockwise.llm.expressions import with_struct_fields

SPACE_MARK = "▁"
UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")
# Every built-in normalisation rule except identity would change this text.
NORMALISATION_PROBE = " A  ﬁ\tＡ é "
MAX_KEPT_ANSWERS = 1 << 19
LONG_WORD = 256
# The encoder allocates several 8-byte values per character, so keep slices small to bound memory use.
BYTES_AT_ONCE = 1 << 20
# Sentinel for out-of-vocabulary characters. It is a lone surrogate, so it cannot occur in valid text.
UNKNOWN = "\ud800"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``SPACE_MARK`` replaced by a plain space.

    ``ids`` and ``scores`` cover the pieces that take part in merges. ``surfaces`` maps every id to its bytes.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model file. It must use byte fallback and apply no normalisation other than a leading space."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        model = cls(
            {},
            {},
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            [],
        )
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                model.surfaces.append(bytes([model.byte_ids.index(token_id)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                model.surfaces.append(processor.decode([token_id]).encode())
            else:
                model.ids[piece], model.scores[piece] = token_id, processor.get_score(
                    token_id
                )
                model.surfaces.append(piece.encode())
        if not all(map(processor.is_byte, model.byte_ids)):
            raise ValueError(f"{path} does not fall back to bytes")
        if processor.normalize(
            NORMALISATION_PROBE
        ) != f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} normalises its texts")
        if not all(map(float.is_integer, model.scores.values())) or not set(
            "".join(model.ids)
        ) <= set(model.ids):
            raise ValueError(f"{path} is not a model of ranked merges")
        return model


class _MemoisedArrayFunction:
    """Applies a function of two integers element-wise to arrays, caching the result for each distinct pair."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self.single = lru_cache(MAX_KEPT_ANSWERS)(function)
        self._forget()

    def _forget(self) -> None:
        # Reset the cache to a single sentinel key, which keeps searchsorted results in bounds.
        self._pairs, self._answers = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if len(self._pairs) > MAX_KEPT_ANSWERS:
            self._forget()
        encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        positions = self._pairs.searchsorted(keys)
        if len(misses := np.sort(keys[self._pairs[positions] != keys])):
            results = [
                self._function(*divmod(pair, 1 << 32)) for pair in misses.tolist()
            ]
            insert_at = self._pairs.searchsorted(misses)
            self._pairs, self._answers = np.insert(
                self._pairs, insert_at, misses
            ), np.insert(self._answers, insert_at, results)
            positions += misses.searchsorted(keys)
        return self._answers[positions][encoded.indices.to_numpy()]


class _ReverseAhoCorasick:
    """A right-to-left Aho-Corasick automaton. Its state is the longest piece suffix starting at the current position."""

    def __init__(self, piece_to_index: dict[str, int]) -> None:
        self._ends = sorted(
            {
                piece[start:]
                for piece in piece_to_index
                for start in range(len(piece) + 1)
            },
            key=len,
        )
        self._states = {suffix: state for state, suffix in enumerate(self._ends)}
        self._fallbacks = [
            self._states[_longest_known_prefix(suffix[:-1], self._states)]
            for suffix in self._ends
        ]
        self._matches = np.array(
            [
                piece_to_index[_longest_known_prefix(suffix, piece_to_index) or UNKNOWN]
                for suffix in self._ends
            ],
            np.int32,
        )
        self._step = _MemoisedArrayFunction(self._next_state)

    def longest_in_word(self, code_points: np.ndarray) -> list[int]:
        """Return the index of the longest piece starting at each position of a single word."""
        return self._matches[
            list(accumulate(code_points[::-1].tolist(), self._step.single, initial=0))[
                :0:-1
            ]
        ].tolist()

    def longest_in_words(
        self, code_points: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Vectorised ``longest_in_word`` for many words. Positions outside those words are set to 0."""
        longest_matches = np.zeros(len(code_points), np.int32)
        positions = limits - 1
        states = np.zeros(len(starts), np.int32)
        while len(positions):
            states = self._step(states, code_points[positions])
            longest_matches[positions] = self._matches[states]
            is_active = positions > starts
            positions = positions[is_active] - 1
            starts = starts[is_active]
            states = states[is_active]
        return longest_matches

    def _next_state(self, state: int, code_point: int) -> int:
        while state and chr(code_point) + self._ends[state] not in self._states:
            state = self._fallbacks[state]
        return self._states.get(chr(code_point) + self._ends[state], 0)


class PieceEncoder:
    """Encodes texts as token ids. Internal piece indices start at 2: 0 means no piece and 1 is ``UNKNOWN``."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = ["", UNKNOWN, *model.ids]
        self._scores = model.scores
        self._ids = np.array([-1, -1, *model.ids.values()], np.int32)
        self._byte_ids = np.array(model.byte_ids)
        piece_to_index = {piece: index for index, piece in enumerate(self._pieces)}
        self._lengths = np.array([len(piece) for piece in self._pieces], np.int32)
        self._shorter = np.array(
            [
                piece_to_index[_longest_known_prefix(piece[:-1], piece_to_index)]
                for piece in self._pieces
            ],
            np.int32,
        )
        self._automaton = _ReverseAhoCorasick(piece_to_index)
        bigrams = {pair for piece in self._pieces for pair in pairwise(map(ord, piece))}
        self._never_join = _MemoisedArrayFunction(lambda *pair: pair not in bigrams)
        self._suit = _MemoisedArrayFunction(self._stay_apart)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without truncation or BOS/EOS ids."""
        normalised = [
            " " + text.replace(SPACE_MARK, " ") if text else "" for text in texts
        ]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._never_join(code_points[:-1], code_points[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_indices, *distinct_words = _deduplicate_words(code_points, word_offsets)
        ids = self._encode_words(*distinct_words).take(word_indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets[1:-1])],
        )

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.LargeListArray:
        """Return the token ids of each word, using byte fallback for out-of-vocabulary characters."""
        spans = np.stack([offsets[:-1], offsets[1:]])
        is_long = np.diff(offsets) > LONG_WORD
        short_spans = spans[:, ~is_long]
        selected = self._backtrack_words(
            self._automaton.longest_in_words(code_points, *short_spans), *short_spans
        )
        for start, limit in spans.T[is_long]:
            selected[start:limit] = self._backtrack_word(
                self._automaton.longest_in_word(code_points[start:limit])
            )
        token_counts = np.minimum(selected, 1)
        is_unknown = selected == self._pieces.index(UNKNOWN)
        fallback_bytes = [
            chr(code_point).encode() for code_point in code_points[is_unknown]
        ]
        token_counts[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(self._ids[selected], token_counts)
        ids[ids < 0] = self._byte_ids[np.frombuffer(b"".join(fallback_bytes), np.uint8)]
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(token_counts)[offsets], ids
        )

    def _backtrack_word(self, longest_matches: list[int]) -> np.ndarray:
        """Segment one word and return the index of the piece starting at each position, or 0 where none starts."""
        failed_bitset = bytearray(len(longest_matches) // 8 + 1)
        stack = [0]
        pos, piece = 0, longest_matches[0]
        while pos < len(longest_matches):
            end = pos + len(self._pieces[piece])
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._suit.single(
                stack[-1], piece
            ):
                stack.append(piece)
                pos = end
                piece = longest_matches[end % len(longest_matches)]
            elif shorter := self._shorter.item(piece):
                piece = shorter
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = stack.pop()
                pos -= len(self._pieces[piece])
        selected = np.zeros(len(longest_matches), np.int32)
        selected[self._lengths[stack[:-1]].cumsum()] = stack[1:]
        return selected

    def _backtrack_words(
        self, longest_matches: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Vectorised ``_backtrack_word`` for many words."""
        selected, piece_ending_at = np.zeros((2, len(longest_matches)), np.int32)
        failed_bitset = np.zeros(len(longest_matches) // 8 + 1, np.uint8)
        pos = starts
        limit = limits
        piece = longest_matches[starts]
        while len(pos):
            previous = piece_ending_at[pos]
            shorter = self._shorter[piece]
            end = pos + self._lengths[piece]
            is_valid = (self._suit(previous, piece) > 0) & (
                failed_bitset[end >> 3] >> (end & 7) & 1 == 0
            )
            advances = is_valid & (end < limit)
            backtracks = ~is_valid & (shorter == 0)
            selected[pos], piece_ending_at[end[advances]] = (
                piece * is_valid,
                piece[advances],
            )
            np.bitwise_or.at(
                failed_bitset,
                pos[backtracks] >> 3,
                (1 << (pos[backtracks] & 7)).astype(np.uint8),
            )
            pos = np.where(is_valid, end, pos - self._lengths[previous] * backtracks)
            piece = np.where(
                is_valid,
                longest_matches.take(end, mode="clip"),
                np.where(backtracks, previous, shorter),
            )
            is_active = pos < limit
            pos = pos[is_active]
            limit = limit[is_active]
            piece = piece[is_active]
        return selected

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether running BPE on two concatenated pieces reproduces them. ``left`` may be 0 (no piece)."""
        pieces = [self._pieces[index] for index in (left, right) if index]
        parts = list("".join(pieces))
        get_score = self._scores.get
        no_merge_score = -np.inf
        while len(parts) > 1:
            scores = [
                get_score(first + second, no_merge_score)
                for first, second in pairwise(parts)
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == pieces


class PieceDecoder:
    """Decodes token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._opens_word = {
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        }

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(f"ids must lie between 0 and {len(self._surfaces) - 1}")
        is_control = self._is_control[ids]
        # Split at control ids so that bytes on either side cannot combine into one character.
        segments = [
            b"".join(self._surfaces[segment].tolist())
            for segment in np.split(ids, np.flatnonzero(is_control))
        ]
        text = "".join(map(_decode_utf8, segments))
        return (
            text[1:] if text and ids[is_control.argmin()] in self._opens_word else text
        )


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``decode`` is set, a ``decoded`` column computed in the same pass.

    Null and empty texts produce an empty array, and long texts are not truncated. Ties between merge scores go
    to the leftmost pair. All rows are preserved, including duplicates, and existing columns with the output
    names are overwritten. The round trip is lossless, except that ``SPACE_MARK`` in the input decodes to a space.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("token_ids array<int>" + (", decoded string" if decode else ""))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = PieceModel(**broadcast_model.value)
        encoder = PieceEncoder(vocabulary)
        decoder = PieceDecoder(vocabulary)
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_text_slices(batch, BYTES_AT_ONCE)
        ):
            encoded = encoder.encode(texts.to_pylist())
            fields = {"token_ids": pa.array(encoded, pa.list_(pa.int32()))}
            if decode:
                fields["decoded"] = pa.array(
                    [decoder.decode(ids) for ids in encoded], pa.string()
                )
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))
            release_memory()

    return with_struct_fields(documents, encode(column(text_col)))


def decode_ids(
    table: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, overwriting any existing column of that name.

    A null array decodes to an empty string, null elements are skipped, and an out-of-range id fails the job.
    """
    broadcast_model = table.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(PieceModel(**broadcast_model.value))
        for batch in batches:
            texts = [
                decoder.decode(ids.values.drop_null()) if ids.is_valid else ""
                for ids in batch
            ]
            yield pa.array(texts, pa.string())

    return table.withColumn("decoded", decode(column(ids_col)))


def _deduplicate_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning their indices and the code points and offsets of the distinct words."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    lengths = pc.binary_length(words.dictionary).to_numpy() // code_points.itemsize
    return (
        words.indices.to_numpy(),
        np.frombuffer(b"".join(distinct_words), code_points.dtype),
        lengths_to_offsets(lengths),
    )


def _longest_known_prefix(text: str, known: Container[str]) -> str:
    while text not in known:
        text = text[:-1]
    return text


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return UNDECODABLE_BYTE.sub("�", data.decode(errors="surrogateescape"))
