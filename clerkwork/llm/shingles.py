"""Shingle sets, bottom-k sketches, and pairwise Jaccard verification between blocks of sets."""

from itertools import pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clerkwork.llm.batches import (
    chunk_ranges_by_weight,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)

# Maximum probability that the sketch prefilter drops a pair at the similarity threshold before verification.
FALSE_NEGATIVE_RATE = 1e-9

_PAIRS_PER_CHUNK = 1 << 21
_COLUMNS_PER_CHUNK = 2048


class Sets(NamedTuple):
    """Sorted sets of 64-bit hash values, concatenated into one flat array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> "Sets":
        return cls(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.Array:
        return list_array(self.values, sizes_to_offsets(self.sizes))

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, indices: np.ndarray) -> "Sets":
        return Sets(
            self.values[
                concat_ranges(
                    sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def bottom(self, k: int) -> "Sets":
        sizes = np.minimum(self.sizes, k)
        return Sets(
            self.values[concat_ranges(sizes_to_offsets(self.sizes)[:-1], sizes)], sizes
        )

    def fingerprints(self) -> pa.Array:
        bounds = pairwise(sizes_to_offsets(self.sizes).tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.values[start:stop]) for start, stop in bounds],
            pa.binary(),
        )


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Hash the distinct ``width``-word shingles of each text. A shorter text yields one shingle, or none if it has no words."""
    words, doc_indices = split_words(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    n_words = np.bincount(doc_indices, minlength=len(texts))

    # Zero padding after each text stops shingles from crossing texts and completes a short text's only shingle.
    padded = np.zeros(len(doc_indices) + width * len(texts), np.uint64)
    padded[np.arange(len(doc_indices)) + width * doc_indices] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
    sizes = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    values = shingles[
        concat_ranges(sizes_to_offsets(n_words + width)[:-1], sizes)
    ].view(np.int64)

    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_distinct = np.ones(len(values) + 1, bool)
    is_distinct[1:-1] = values[1:] != values[:-1]
    is_distinct[offsets] = True
    return Sets(
        values[is_distinct[:-1]], np.diff(sizes_to_offsets(is_distinct[:-1])[offsets])
    )


def min_required_overlap(sample_size: int, similarity: float) -> int:
    """Return the minimum overlap in a sample of a similar pair's union, allowing for ``FALSE_NEGATIVE_RATE``."""
    cdf = 0.0
    for overlap in range(sample_size + 1):
        cdf += (
            comb(sample_size, overlap)
            * similarity**overlap
            * (1 - similarity) ** (sample_size - overlap)
        )
        if cdf > FALSE_NEGATIVE_RATE:
            return overlap
    return sample_size


class JaccardVerifier:
    """Finds the pairs of sets with a Jaccard similarity of at least ``percent``."""

    def __init__(self, percent: int, sketch_size: int):
        self.percent = percent
        self.sketch_size = sketch_size
        self._least = np.array(
            [
                min_required_overlap(sample_size, percent / 100)
                for sample_size in range(2 * sketch_size + 1)
            ]
        )

    def links(
        self, left: Sets, right: Sets, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of the similar pairs among those in the ``candidate_mask`` matrix."""
        prefiltered = candidate_mask & self._may_be_similar(
            left.bottom(self.sketch_size), right.bottom(self.sketch_size)
        )
        rows = np.flatnonzero(prefiltered.any(axis=1))
        columns = np.flatnonzero(prefiltered.any(axis=0))
        left, right = left.take(rows), right.take(columns)
        intersection = _intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - intersection
        row, column = np.nonzero(
            prefiltered[np.ix_(rows, columns)]
            & (100 * intersection >= self.percent * union)
        )
        return rows[row], columns[column]

    def _may_be_similar(self, left: Sets, right: Sets) -> np.ndarray:
        """Prefilter pairs by sketch overlap. Up to the smaller of their maxima, two sketches form a sketch of the union."""
        overlap = _intersection_sizes(left, right)
        sample_size = (
            self._values_within(left, right)
            + self._values_within(right, left).T
            - overlap
        )
        return (overlap > 0) & (overlap >= self._least[sample_size])

    def _values_within(self, sketches: Sets, others: Sets) -> np.ndarray:
        """Count the values of each sketch that fall in the hash range covered by each sketch in ``others``."""
        max_values = others.values[np.cumsum(others.sizes) - 1]
        limits = np.where(
            others.sizes < self.sketch_size, np.iinfo(np.int64).max, max_values
        )
        order = np.argsort(limits)
        bin_indices = sketches.owners() * (len(limits) + 1) + np.searchsorted(
            limits[order], sketches.values
        )
        counts = np.bincount(
            bin_indices, minlength=len(sketches.sizes) * (len(limits) + 1)
        )
        return counts.reshape(-1, len(limits) + 1).cumsum(axis=1)[:, np.argsort(order)]


def _intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute all pairwise intersection sizes, enumerating short posting lists and matrix-multiplying long ones."""
    shape = len(left.sizes), len(right.sizes)
    values, inverse = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    sides = (inverse[: len(left.values)], left.owners()), (
        inverse[len(left.values) :],
        right.owners(),
    )
    left_lengths, right_lengths = (
        np.bincount(codes, minlength=len(values)) for codes, _ in sides
    )
    is_long = left_lengths * right_lengths > max(4, shape[0] * shape[1] // 512)
    counts = np.zeros(shape, np.int64)

    column = np.where(is_long, np.cumsum(is_long) - 1, -1)
    for chunk_start in range(0, is_long.sum(), _COLUMNS_PER_CHUNK):
        matrices = [
            np.zeros(
                (size, min(_COLUMNS_PER_CHUNK, is_long.sum() - chunk_start)), np.float32
            )
            for size in shape
        ]
        for matrix, (codes, set_ids) in zip(matrices, sides, strict=True):
            in_chunk = (
                column[codes] // _COLUMNS_PER_CHUNK == chunk_start // _COLUMNS_PER_CHUNK
            )
            matrix[set_ids[in_chunk], column[codes[in_chunk]] - chunk_start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)

    is_short = ~is_long & (left_lengths > 0) & (right_lengths > 0)
    (codes, set_ids), (right_codes, postings) = (
        (codes[is_short[codes]], set_ids[is_short[codes]]) for codes, set_ids in sides
    )
    postings = postings[np.argsort(right_codes)]
    posting_offsets = sizes_to_offsets(right_lengths * is_short)
    for start, stop in chunk_ranges_by_weight(right_lengths[codes], _PAIRS_PER_CHUNK):
        lengths = right_lengths[codes[start:stop]]
        right_set_ids = postings[
            concat_ranges(posting_offsets[codes[start:stop]], lengths)
        ]
        np.add.at(
            counts.ravel(),
            np.repeat(set_ids[start:stop], lengths) * shape[1] + right_set_ids,
            1,
        )
    return counts
