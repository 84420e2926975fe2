"""Find where a repeated substring's set of occurrences changes, and how far those occurrences match.

Two adjacent windows overlap in all but one byte; this overlap is their *junction*. Given all occurrences
of a junction, each with its preceding and following byte, a task can determine whether both windows have
the same occurrences. If they do not, the junction is a *boundary*. A long repeat has no interior boundaries.

A *block* is a few megabytes of whole texts, concatenated. A *place* is a 64-bit global position, with the
block number in the high 32 bits and the offset within that block in the low 32 bits.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clerkwork.llm.batches import (
    MB,
    binary_array,
    chunk_ranges_by_weight,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from clerkwork.llm.suffix_arrays import Segments, gather_spans, split_into_windows

POSITION_MASK = 0xFFFFFFFF

# A segment that occurs ``n`` times in a block, first at ``place``, in documents ranging from ``first`` to ``last``.
SEGMENT_COUNT_DTYPE = np.dtype(
    [
        ("anchor", "i4"),
        ("size", "i4"),
        ("n", "i4"),
        ("place", "i8"),
        ("first", "i8"),
        ("last", "i8"),
    ]
)
# The ``size`` junctions starting at ``at`` duplicate those starting at ``source``, which are processed instead.
COPY_DTYPE = np.dtype(
    [("at", "i4"), ("source", "i4"), ("size", "i4"), ("scattered", "?")]
)
# Windows from offset ``at`` onward occur ``n`` times, first at place ``run``. Both are 0 for single-document windows.
BOUNDARY_DTYPE = np.dtype([("at", "i4"), ("n", "i8"), ("run", "i8")])

_OPENS_TEXT, _CLOSES_TEXT = 1, 2


class Block(NamedTuple):
    number: int
    data: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray


def count_segments(
    block: Block, segments: Segments, is_hot: np.ndarray, min_length: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Deduplicate and count a block's segments of junctions.

    Returns the distinct segments as ``SEGMENT_COUNT_DTYPE`` records and as strings, plus a ``COPY_DTYPE``
    record for each duplicate. Hot segments are split into single junctions to spread out the variants
    that share their anchor.
    """

    def deduplicate(
        segments: Segments,
        counts: np.ndarray,
        last_doc_ids: np.ndarray,
        scattered: bool,
    ) -> tuple:
        strings = _segments_with_context(block, segments)
        codes = strings.dictionary_encode().indices.to_numpy()
        first_indices = _least(np.arange(len(codes)), codes)
        n_junctions = segments.length - min_length + 2
        copies = records(
            COPY_DTYPE,
            segments.start,
            segments.start[first_indices][codes],
            n_junctions,
            scattered,
        )
        owner, start, length, anchor = segments.where(first_indices)
        aggregates = (
            np.bincount(codes, counts),
            (block.number << 32) + start,
            block.doc_ids[owner],
            _max_per_group(last_doc_ids, codes),
        )
        segment_counts = records(SEGMENT_COUNT_DTYPE, anchor, length + 3, *aggregates)
        return (
            first_indices,
            segment_counts,
            strings.take(first_indices),
            copies[copies["at"] != copies["source"]],
        )

    first_indices, segment_counts, strings, copies = deduplicate(
        segments, np.ones(len(is_hot)), block.doc_ids[segments.owner], False
    )
    hot_indices = np.flatnonzero(is_hot[first_indices])
    hot_indices = hot_indices[np.argsort(first_indices[hot_indices])]
    hot_segments = segments.where(first_indices[hot_indices])
    parent_stats = (
        np.repeat(
            segment_counts[name][hot_indices], hot_segments.length - min_length + 2
        )
        for name in ("n", "last")
    )
    _, junction_counts, junction_strings, junction_copies = deduplicate(
        split_into_windows(block.data, hot_segments, min_length - 1),
        *parent_stats,
        True,
    )
    is_cold = ~is_hot[first_indices]
    strings = pa.concat_arrays([strings.filter(is_cold), junction_strings])
    return (
        np.concatenate([segment_counts[is_cold], junction_counts]),
        strings,
        np.concatenate([copies, junction_copies]),
    )


def find_boundaries(
    segment_counts: np.ndarray, strings: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of windows shared across documents as ``BOUNDARY_DTYPE`` records, and their block numbers.

    The input must include all segments of each anchor it contains.
    """
    encoded = strings.dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flat_bytes(encoded.dictionary)
    edge_flags = data[offsets[:-1]]
    _, anchor_codes, n_variants = np.unique(
        _least(segment_counts["anchor"], codes), return_inverse=True, return_counts=True
    )
    # If an anchor has only one variant, boundaries can occur only at the start or end of a text.
    n_junctions = np.where(
        (n_variants[anchor_codes] > 1) | (edge_flags > 0),
        np.diff(offsets) - min_length - 1,
        0,
    )
    if not n_junctions.any():
        return np.empty(0, BOUNDARY_DTYPE), np.empty(0, np.int64)

    segment_ids = np.repeat(np.arange(len(n_junctions)), n_junctions)
    shift = concat_ranges(np.zeros_like(n_junctions), n_junctions)
    n_windows = n_junctions + (n_junctions > 0)
    windows = sliding_window_view(data, min_length)[
        concat_ranges(offsets[:-1] + 1, n_windows)
    ]
    windows = binary_array(windows.ravel(), np.arange(len(windows) + 1) * min_length)
    # Reserve window id 0 as a sentinel for the missing window at the start or end of a text.
    windows = windows.dictionary_encode().indices.to_numpy() + 1
    window_indices = sizes_to_offsets(n_windows)[segment_ids] + shift
    before = np.where(
        (shift == 0) & (edge_flags[segment_ids] & _OPENS_TEXT > 0),
        0,
        windows[window_indices],
    )
    after = np.where(
        (shift == n_junctions[segment_ids] - 1)
        & (edge_flags[segment_ids] & _CLOSES_TEXT > 0),
        0,
        windows[window_indices + 1],
    )

    first_doc = _least(segment_counts["first"], codes)[segment_ids]
    last_doc = _max_per_group(segment_counts["last"], codes)[segment_ids]
    is_shared = [
        (_least(first_doc, side) < _max_per_group(last_doc, side))[side] & (side > 0)
        for side in (before, after)
    ]
    is_branching = [
        (_least(other_side, side) < _max_per_group(other_side, side))[side]
        | (side == 0)
        for side, other_side in ((before, after), (after, before))
    ]
    boundary_indices = np.flatnonzero(
        (is_branching[0] | is_branching[1]) & (is_shared[0] | is_shared[1])
    )
    n_occurrences = (
        np.bincount(after, np.bincount(codes, segment_counts["n"])[segment_ids])[
            after[boundary_indices]
        ]
        * is_shared[1][boundary_indices]
    )
    first_places = (
        _least(_least(segment_counts["place"], codes)[segment_ids] + shift, after)[
            after[boundary_indices]
        ]
        * is_shared[1][boundary_indices]
    )

    boundary_counts = np.bincount(
        segment_ids[boundary_indices], minlength=len(n_junctions)
    )
    output_indices = concat_ranges(
        sizes_to_offsets(boundary_counts)[codes], boundary_counts[codes]
    )
    places = (
        np.repeat(segment_counts["place"], boundary_counts[codes])
        + shift[boundary_indices][output_indices]
    )
    return (
        records(
            BOUNDARY_DTYPE,
            places & POSITION_MASK,
            n_occurrences[output_indices],
            first_places[output_indices],
        ),
        places >> 32,
    )


def propagate_boundaries_to_copies(
    boundaries: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Replicate each source segment's boundaries to its copies and return all of the block's boundaries, sorted."""
    boundaries = boundaries[np.argsort(boundaries["at"])]
    for copy_group in (copies[copies["scattered"]], copies[~copies["scattered"]]):
        start, stop = np.searchsorted(
            boundaries["at"],
            [copy_group["source"], copy_group["source"] + copy_group["size"]],
        )
        copied = boundaries[concat_ranges(start, stop - start)]
        copied["at"] += np.repeat(copy_group["at"] - copy_group["source"], stop - start)
        boundaries = np.concatenate([boundaries, copied])
        boundaries = boundaries[np.argsort(boundaries["at"])]
    return boundaries


def previous_not_greater(values: np.ndarray) -> np.ndarray:
    """For each positive value, return the index of the nearest preceding value that is not greater, or -1."""
    values, previous = np.append(values, 0), np.arange(-1, len(values) - 1)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] > values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length in bytes for each pair of positions, capped at its limit."""
    prefix_lengths = limits.astype(np.int64)
    to_compare = np.flatnonzero((left != right) & (limits > 0))
    for start, stop in chunk_ranges_by_weight(limits[to_compare], MB // 4):
        pairs = to_compare[start:stop]
        positions = concat_ranges(left[pairs], limits[pairs])
        bounds = sizes_to_offsets(limits[pairs])
        is_mismatch = (
            data[positions]
            != data[positions + np.repeat((right - left)[pairs], limits[pairs])]
        )
        mismatches = np.append(np.flatnonzero(is_mismatch), bounds[-1])
        prefix_lengths[pairs] = (
            np.minimum(mismatches[np.searchsorted(mismatches, bounds[:-1])], bounds[1:])
            - bounds[:-1]
        )
    return prefix_lengths


def records(dtype: np.dtype, *columns) -> np.ndarray:
    result = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        result[name] = column
    return result


def _segments_with_context(block: Block, segments: Segments) -> pa.Array:
    """Return each segment with one byte of context per side, prefixed by a flag byte marking any missing context."""
    is_text_start = segments.start == block.offsets[segments.owner]
    is_text_end = segments.start + segments.length == block.offsets[segments.owner + 1]
    data, offsets = gather_spans(
        np.pad(block.data, (2, 1)), segments.start, segments.length + 3
    )
    data[offsets[:-1]] = is_text_start * _OPENS_TEXT + is_text_end * _CLOSES_TEXT
    data[offsets[:-1][is_text_start] + 1] = data[offsets[1:][is_text_end] - 1] = 0
    return binary_array(data, offsets)


def _least(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    minimums = np.full(
        codes.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, codes, np.ascontiguousarray(values))
    return minimums


def _max_per_group(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ~_least(~values, codes)
