"""Executor-side logic of the grouped prefix join, operating on blocks of bounded size.

Sets with the same size and prefix get the same result from every filter, so they are grouped and filtered
together (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). Members are only compared for
the candidate group pairs that pass the filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise, product
from operator import ne

import numpy as np
import pyarrow as pa

from flockwise.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
)

# A block is flushed when it reaches either limit, which bounds the cost of comparing two blocks.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 17

IDS = pa.list_(pa.int64())
GROUP = pa.struct(
    {"size": pa.int64(), "prefix": IDS, "labels": IDS, "suffixes": pa.list_(IDS)}
)
BLOCKS = pa.schema({"nodes": IDS, "labels": IDS, "groups": pa.list_(GROUP)})
LINKS = pa.schema({"left": pa.int64(), "right": pa.int64()})
PAIRS = LINKS.append(pa.field("similarity", pa.float64()))


@dataclass
class PrefixGroup:
    """Sets with the same size and prefix. Members that share a label are in the same connected component."""

    size: int
    prefix: np.ndarray
    labels: list[int] = field(default_factory=list)
    suffixes: list[np.ndarray] = field(default_factory=list)

    def reach(self, threshold: Fraction) -> np.ndarray:
        """Return, for each prefix shingle, the maximum size of a matching set that shares no earlier shingle."""
        remaining = len(self.suffixes[0]) + np.arange(len(self.prefix), 0, -1)
        return (
            remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - self.size
        )


class UnionFind:
    """Disjoint sets of labels, each represented by its smallest label."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, label: int) -> int:
        """Return the representative of the set containing ``label``."""
        root_label = label
        while root_label in self.parents:
            root_label = self.parents[root_label]
        if root_label != label:
            self.parents[label] = root_label
        return root_label

    def are_apart(self, first: int, second: int) -> bool:
        """Return whether two labels are in different sets."""
        return self.root(first) != self.root(second)

    def merge(self, first: int, second: int) -> None:
        """Merge the sets of two labels, which must be in different sets."""
        min_root, max_root = sorted([self.root(first), self.root(second)])
        self.parents[max_root] = min_root


def find_similar_members(
    left: list[PrefixGroup],
    right: list[PrefixGroup],
    threshold: Fraction,
    should_compare: Callable[[int, int], bool],
) -> Iterator[tuple[int, int, float]]:
    """Verify candidate group pairs, yielding the labels and Jaccard similarity of members that meet the threshold.

    ``should_compare`` is evaluated lazily on each pair of labels, and the pair is skipped if it returns false.
    """
    vocabulary = np.unique_counts(
        np.concatenate(
            [part for group in left for part in (group.prefix, *group.suffixes)]
        )
    )[0]
    left_masks, right_masks = (
        [_member_bitmasks(group, vocabulary) for group in side]
        for side in (left, right)
    )
    numerator, denominator = threshold.as_integer_ratio()
    for left_idx, right_idx in _candidate_pairs(left, right, vocabulary, threshold):
        total_size = left[left_idx].size + right[right_idx].size
        for (left_label, left_mask), (right_label, right_mask) in product(
            left_masks[left_idx], right_masks[right_idx]
        ):
            if should_compare(left_label, right_label):
                overlap = (left_mask & right_mask).bit_count()
                if denominator * overlap >= numerator * (total_size - overlap):
                    yield left_label, right_label, overlap / (total_size - overlap)


def join_groups(
    left: list[PrefixGroup], right: list[PrefixGroup], threshold: Fraction
) -> UnionFind:
    """Merge the labels of similar members into connected components, skipping pairs that are already connected."""
    components = UnionFind()
    for left_label, right_label, _ in find_similar_members(
        left, right, threshold, components.are_apart
    ):
        components.merge(left_label, right_label)
    return components


def pack_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction | None
) -> Iterator[pa.RecordBatch]:
    """Pack ``(anchor, node, size, prefix, suffix)`` rows, which must be sorted by anchor, into blocks.

    With a threshold, members are labelled by connected component within the block. Otherwise, by their own node id.
    """
    rows, buffered_shingles = [], 0
    for groups in _iter_blocks(batches):
        rows.append(
            _build_block_row(
                groups,
                join_groups(groups, groups, threshold) if threshold else UnionFind(),
            )
        )
        buffered_shingles += sum(group.size * len(group.labels) for group in groups)
        if buffered_shingles >= BLOCK_SHINGLES:
            yield pa.RecordBatch.from_pylist(rows, BLOCKS)
            rows, buffered_shingles = [], 0
    yield pa.RecordBatch.from_pylist(rows, BLOCKS)
    release_memory()


def link_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to connect all similar members of each ``(left, right)`` block pair."""
    for batch in batches:
        edges = set()
        for left, right in zip(batch["left"], batch["right"]):
            components = join_groups(
                _read_groups(left.values), _read_groups(right.values), threshold
            )
            edges.update(
                (label, components.root(label)) for label in list(components.parents)
            )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(LINKS.names, edge)) for edge in edges], LINKS
        )
    release_memory()


def pair_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pairs of similar members in each ``(left, right)`` block pair."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            matches = find_similar_members(
                _read_groups(left.values), _read_groups(right.values), threshold, ne
            )
            pairs = {(*sorted(labels), similarity) for *labels, similarity in matches}
            yield pa.RecordBatch.from_pylist(
                [dict(zip(PAIRS.names, pair)) for pair in pairs], PAIRS
            )


def _candidate_pairs(
    left: list[PrefixGroup],
    right: list[PrefixGroup],
    vocabulary: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield the indices of group pairs that share a prefix shingle and pass the positional filter on both sides."""
    group_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(group.prefix) for group in right])
    )
    right_codes = _encode_shingles(
        np.concatenate([group.prefix for group in right]), vocabulary
    )
    right_size_bounds = np.concatenate([group.reach(threshold) for group in right])
    right_sizes = np.array([group.size for group in right])[group_indices]
    for left_idx, group in enumerate(left):
        left_size_bounds = np.zeros(len(vocabulary) + 1, np.int64)
        left_size_bounds[_encode_shingles(group.prefix, vocabulary)] = group.reach(
            threshold
        )
        is_candidate = (left_size_bounds[right_codes] >= right_sizes) & (
            right_size_bounds >= group.size
        )
        for right_idx in np.flatnonzero(
            np.bincount(group_indices[is_candidate])
        ).tolist():
            yield left_idx, right_idx


def _encode_shingles(shingles: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map each shingle to its index in the sorted vocabulary, or to ``len(vocabulary)`` if it is missing."""
    indices = np.searchsorted(vocabulary, shingles)
    return np.where(
        vocabulary.take(indices, mode="clip") == shingles, indices, len(vocabulary)
    )


def _member_bitmasks(
    group: PrefixGroup, vocabulary: np.ndarray
) -> list[tuple[int, int]]:
    """Return ``(label, bitmask)`` for each member, with one bit set for each of its shingles in the vocabulary."""
    members = []
    for label, suffix in zip(group.labels, group.suffixes):
        is_present = np.zeros(len(vocabulary) + 1, bool)
        is_present[
            _encode_shingles(np.concatenate([group.prefix, suffix]), vocabulary)
        ] = True
        members.append((label, int.from_bytes(np.packbits(is_present[:-1]).tobytes())))
    return members


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[PrefixGroup]]:
    groups: dict[tuple[int, bytes], PrefixGroup] = {}
    current_anchor = None
    set_count = 0
    shingle_count = 0
    for batch in batches:
        scalar_columns = [
            batch[name].to_pylist() for name in ("anchor", "node", "size")
        ]
        for anchor, node, size, prefix, suffix in zip(
            *scalar_columns,
            _to_numpy_arrays(batch["prefix"]),
            _to_numpy_arrays(batch["suffix"]),
        ):
            if groups and (
                anchor != current_anchor
                or set_count >= BLOCK_SETS
                or shingle_count >= BLOCK_SHINGLES
            ):
                yield list(groups.values())
                groups, set_count, shingle_count = {}, 0, 0
            group = groups.setdefault(
                (size, prefix.tobytes()), PrefixGroup(size, prefix)
            )
            group.labels.append(node)
            group.suffixes.append(suffix)
            current_anchor = anchor
            set_count = set_count + 1
            shingle_count = shingle_count + size
    if groups:
        yield list(groups.values())


def _build_block_row(groups: list[PrefixGroup], classes: UnionFind) -> dict:
    """Build a block row, labelling members by connected component and deduplicating each group on label and suffix."""
    nodes = [node for group in groups for node in group.labels]
    group_records = []
    for group in groups:
        members = {
            (classes.root(node), suffix.tobytes()): suffix
            for node, suffix in zip(group.labels, group.suffixes)
        }
        group_records.append(
            vars(
                PrefixGroup(
                    group.size,
                    group.prefix,
                    [label for label, _ in members],
                    list(members.values()),
                )
            )
        )
    return {
        "nodes": nodes,
        "labels": [classes.root(node) for node in nodes],
        "groups": group_records,
    }


def _read_groups(groups: pa.StructArray) -> list[PrefixGroup]:
    sizes, prefixes, labels, suffixes = groups.flatten()
    suffix_iter = iter(_to_numpy_arrays(suffixes.flatten()))
    return [
        PrefixGroup(
            size, prefix, group_labels, [next(suffix_iter) for _ in group_labels]
        )
        for size, prefix, group_labels in zip(
            sizes.to_pylist(), _to_numpy_arrays(prefixes), labels.to_pylist()
        )
    ]


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
