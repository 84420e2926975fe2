"""Split texts into segments by anchor, and find maximal repeats among them with an enhanced suffix array.

Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024). The LCP interval traversal follows Abouelhoda,
Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clerkwork.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)

MIN_REPEAT_LENGTH = 16
_SEED_BYTES = 7
_CHUNK_SIZE = 1 << 15
_PADDING = 0xFF


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor, stored as spans of a batch's byte buffer.

    A *window* is any ``min_length`` consecutive bytes of one text. Its anchor is a substring of just over half
    its length that depends only on the window's content, so identical windows always have the same anchor.
    """

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    def where(self, indexer: np.ndarray) -> "Segments":
        return Segments(*(column[indexer] for column in self))


class RepeatGroups(NamedTuple):
    """Repeat group members, stored contiguously by group. ``firsts`` holds the start index of each group."""

    firsts: np.ndarray
    segment: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Segments:
    """Split texts into segments such that every window belongs to exactly one segment."""
    n_candidates = (min_length + 1 - _SEED_BYTES) // 2
    words = _sliding_uint64(data, min_length)
    n_seeds = min_length + 1 - _SEED_BYTES
    anchor_starts = np.empty(len(data), np.int32)
    positions = np.arange(_CHUNK_SIZE + n_seeds, dtype=np.uint64)
    for start in range(0, len(data), _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, len(data) - start)
        seed_keys = (
            words[start : start + size + n_seeds - 1] << 64 - 8 * _SEED_BYTES
        ) * np.uint64(0x9E3779B97F4A7C15)
        seed_keys = seed_keys >> 32 << 32 | positions[: len(seed_keys)]
        width = 1
        while width < n_seeds:
            step = min(width, n_seeds - width)
            seed_keys = np.minimum(seed_keys[:-step], seed_keys[step:])
            width = width + step
        min_pos = seed_keys.astype(np.int32)
        anchor_starts[start : start + size] = (
            start
            + min_pos
            - (min_pos - positions[:size].astype(np.int32))
            // n_candidates
            * n_candidates
        )

    window_ends = np.maximum(offsets[:-1], offsets[1:] - min_length + 1)
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = anchor_starts[1:] != anchor_starts[:-1]
    boundaries[offsets] = boundaries[window_ends] = True
    boundaries = np.flatnonzero(boundaries)
    doc_index = np.repeat(
        np.arange(len(window_ends)), np.diff(np.searchsorted(boundaries, offsets))
    )
    has_full_window = boundaries[:-1] < window_ends[doc_index]
    start = boundaries[:-1][has_full_window]
    anchor = _hash_spans(words, anchor_starts[start], min_length + 1 - n_candidates)
    return Segments(
        doc_index[has_full_window],
        start,
        np.diff(boundaries)[has_full_window] + min_length - 1,
        anchor,
    )


def split_into_windows(
    data: np.ndarray, segments: Segments, min_length: int
) -> Segments:
    """Split segments into single windows, each anchored by its own hash, to spread a hot anchor across partitions."""
    n_windows = segments.length - min_length + 1
    start = concat_ranges(segments.start, n_windows)
    anchor = _hash_spans(_sliding_uint64(data, min_length), start, min_length)
    return Segments(
        np.repeat(segments.owner, n_windows),
        start,
        np.full(len(start), min_length),
        anchor,
    )


def find_maximal_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    is_recurring: np.ndarray,
    min_length: int,
) -> RepeatGroups:
    """Find the maximal repeats of at least ``min_length`` bytes among distinct segments sorted by anchor.

    ``is_recurring`` flags the segments that represent multiple occurrences. A group lists *every* suffix
    that starts with its string. Both ends of a segment are treated as different from any byte.
    """
    sizes = np.diff(offsets)
    segments_per_anchor = np.diff(find_run_starts(anchors), append=len(anchors))
    # If an anchor has only one distinct segment, only that segment's first suffix can be left-diverse.
    suffix_counts = np.where(
        np.repeat(segments_per_anchor, segments_per_anchor) > 1,
        sizes - min_length + 1,
        1,
    )
    n_suffixes = suffix_counts.sum()
    segment = np.concatenate(
        [np.repeat(np.arange(len(sizes)), suffix_counts), np.flatnonzero(is_recurring)]
    )
    offset = np.concatenate(
        [
            concat_ranges(np.zeros_like(suffix_counts), suffix_counts),
            np.zeros(len(segment) - n_suffixes, np.int64),
        ]
    )

    width = int(sizes.max()) + 1
    padded = np.full((len(sizes), 2 * width), _PADDING, np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)[segment, offset]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes = suffixes[order]
    segment = segment[order]
    offset = offset[order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    suffix_lengths = sizes[segment] - offset
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    lcp = np.pad(np.where(lcp >= min_length, lcp, 0), 1)
    prev_byte = padded[segment, offset - 1]
    left_diverse = np.pad(
        (prev_byte[1:] != prev_byte[:-1]) | (offset[1:] == 0) | (offset[:-1] == 0), 1
    ) & (lcp > 0)

    # Only blocks of the suffix array that contain a left-diverse pair can contain a maximal repeat.
    block_id = np.cumsum(lcp == 0)
    is_candidate = np.bincount(block_id, left_diverse)[block_id] > 0
    ranks = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
    intervals = _left_diverse_intervals(
        ranks.tolist(), lcp[ranks].tolist(), left_diverse[ranks].tolist()
    )
    start, stop, length = (
        np.fromiter(intervals, np.dtype((np.int64, 3))).reshape(-1, 3).T
    )
    members = concat_ranges(start, stop - start)
    group = np.repeat(np.arange(len(start)), stop - start)
    is_original = order[members] < n_suffixes
    members = members[is_original]
    group = group[is_original]
    return RepeatGroups(
        find_run_starts(group), segment[members], offset[members], length[group]
    )


def _left_diverse_intervals(
    ranks: list[int], lcp: list[int], left_diverse: list[bool]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding ``(start rank, stop rank, length)`` per left-diverse interval.

    ``lcp`` and ``left_diverse`` compare the suffix at each rank with its predecessor. An interval is right-maximal
    by construction, and left-maximal if any two adjacent suffixes in it are preceded by different bytes.
    """
    stack, last_diverse_rank = [(0, 0)], -1
    for rank, prefix_length, is_diverse in zip(ranks, lcp, left_diverse, strict=True):
        start = rank - 1
        while prefix_length < stack[-1][0]:
            length, start = stack.pop()
            if last_diverse_rank > start:
                yield start, rank, length
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, start))
        if is_diverse:
            last_diverse_rank = rank


def merge_spans(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Return each merged span's start, stop and first input span index."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_stops[:-1]
    return starts[is_new_span], max_stops[np.roll(is_new_span, -1)], order[is_new_span]


def gather_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate short spans of ``data``, and return the bytes and their offsets."""
    width = int(sizes.max(initial=1))
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return rows[np.arange(width) < sizes[:, None]], sizes_to_offsets(sizes)


def _sliding_uint64(data: np.ndarray, padding: int) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data) + padding, "<u8", np.pad(data, (0, padding + 8)), strides=(1,)
    )


def _hash_spans(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), length, np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes = splitmix64(hashes ^ words[starts + shift])
    return hashes.view(np.int64)
