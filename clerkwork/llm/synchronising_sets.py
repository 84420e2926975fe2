"""Find all runs of three or more periods in symbol sequences, using string synchronising sets.

At scale t, a window of t symbols is *highly periodic* if it has a period of at most t/3. Position i is
*synchronising* if, among the remaining windows that start in i..i+t, the first or the last has the minimum hash
(Kempa and Kociumaka, 2019). This depends only on the 2t symbols starting at i, its *context*, so identical text
selects the same positions. Any t consecutive positions include one unless the surrounding text is highly periodic.

A run with a period q in (1.5t, 3t] therefore has synchronising positions q apart with equal contexts along its
whole length. These pairs give candidate periods, which are verified by comparing the surrounding symbols exactly,
so a hash collision costs time but never changes the result. The shortest periods are found by comparing shifted
sequences. Those runs, and the runs found at smaller scales, are the highly periodic regions of the next scale.
"""

from collections.abc import Iterator

import numpy as np

from clerkwork.llm.batches import (
    chunk_ranges_by_weight,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)

MIN_PERIODS = 3
COMPARISONS_PER_CHUNK = 1 << 20

_SENTINEL_HASH = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_runs(symbols: np.ndarray, sizes: np.ndarray, min_length: int) -> np.ndarray:
    """Find the runs in concatenated sequences of non-negative ``symbols`` with the given ``sizes``.

    The result's rows are sequence, start, length and smallest period, sorted by sequence, start and period.
    """
    # Sort longest first, so that the sequences long enough for a scale always form a prefix of the text.
    order = np.argsort(-sizes, kind="stable")
    separator_offsets = sizes_to_offsets(sizes[order] + 1)
    # Each separator between sequences is unique, so no run can contain one.
    text = np.insert(
        symbols[concat_ranges(sizes_to_offsets(sizes)[order], sizes[order])],
        sizes_to_offsets(sizes[order]),
        -1 - np.arange(len(separator_offsets)),
    )
    max_checked_period = max(1, min_length // MIN_PERIODS)
    regions = np.hstack(
        [
            _find_regions_with_period(text, period)
            for period in range(1, max_checked_period + 1)
        ]
    )
    window_hashes = splitmix64(text.astype(np.uint64) + _HASH_MULTIPLIER)
    scale = 1
    while n_sequences := np.count_nonzero(
        sizes >= MIN_PERIODS * (max_checked_period + 1)
    ):
        prefix = text[: separator_offsets[n_sequences] + 1]
        window_hashes = window_hashes[: len(prefix) - scale + 1]
        context_hashes = _joined(window_hashes[:-scale], window_hashes[scale:])
        if 3 * scale > max_checked_period:
            positions = find_synchronising_positions(window_hashes, scale, regions)
            candidates = _equal_context_pairs(
                positions, context_hashes[positions], max_checked_period, 3 * scale
            )
            regions, max_checked_period = (
                _keep_smallest_periods(
                    np.hstack(
                        [regions, *_verify_candidates(prefix, *candidates, scale)]
                    )
                ),
                3 * scale,
            )
        window_hashes, scale = context_hashes, 2 * scale

    start, stop, period = _keep_smallest_periods(
        regions[:, regions[1] - regions[0] >= min_length]
    )
    rank = np.searchsorted(separator_offsets, start) - 1
    runs = np.stack(
        [order[rank], start - separator_offsets[rank] - 1, stop - start, period]
    )
    return runs[:, np.lexsort((period, start, order[rank]))]


def find_synchronising_positions(
    window_hashes: np.ndarray, scale: int, regions: np.ndarray
) -> np.ndarray:
    """Return the synchronising positions at ``scale``.

    ``window_hashes`` each cover ``scale`` symbols. ``regions`` holds the starts, stops and periods of known repetitions.
    """
    ranks = (window_hashes >> 33).astype(np.uint32)
    start, stop, period = regions
    is_periodic = (3 * period <= scale) & (stop - start >= scale) & (start < len(ranks))
    ranks[
        concat_ranges(start[is_periodic], (stop - start)[is_periodic] - scale + 1)
    ] = _SENTINEL_HASH
    sliding_min, width = ranks, 1
    while width < scale:
        sliding_min = np.minimum(sliding_min[:-width], sliding_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[1:]) & (endpoint_min != _SENTINEL_HASH)
    )


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left ^ (left >> 29)
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed


def _find_regions_with_period(text: np.ndarray, period: int) -> np.ndarray:
    """Return the starts, stops and periods of the maximal regions that repeat with ``period`` at least three times."""
    first, last = _stretches(np.flatnonzero(text[period:] == text[:-period]))
    return _filter_by_min_periods(first, last + 1 + period, np.full(len(first), period))


def _equal_context_pairs(
    positions: np.ndarray,
    context_hashes: np.ndarray,
    lower_bound: int,
    upper_bound: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a position and distance for each recurrence of a context at a distance in ``(lower_bound, upper_bound]``.

    Equal contexts are more than a third of the scale apart, so only a few neighbours in sort order need checking.
    """
    keys = np.sort(context_hashes >> 33 << 32 | positions.astype(np.uint64)).view(
        np.int64
    )
    active = np.flatnonzero(np.diff(keys) <= upper_bound)
    lag = 1
    pairs = [np.empty((2, 0), np.int64)]
    while len(active):
        distance = keys[active + lag] - keys[active]
        pairs.append(
            np.stack([keys[active] & 0xFFFFFFFF, distance])[
                :, (distance > lower_bound) & (distance <= upper_bound)
            ]
        )
        active = active[(distance < upper_bound) & (active + lag + 1 < len(keys))]
        lag = lag + 1
    return tuple(np.hstack(pairs))


def _verify_candidates(
    text: np.ndarray, positions: np.ndarray, periods: np.ndarray, scale: int
) -> Iterator[np.ndarray]:
    """Yield the repetitions around the candidate positions, verified by exact comparison.

    A run's candidates recur every period, so the ranges around them overlap and cover the run. Ranges are
    encoded as ``period * stride + position``, so overlapping ones with the same period merge and are compared once.
    """
    stride = len(text) + 1
    period, position = np.divmod(np.sort(periods * stride + positions), stride)
    low = period * stride + np.maximum(position - period, 0)
    high = period * stride + np.minimum(
        position + period + 2 * scale, len(text) - period
    )
    group_starts = np.flatnonzero(low > np.concatenate([[-1], high[:-1]]))
    low, sizes = (
        low[group_starts],
        np.maximum.reduceat(high, group_starts) - low[group_starts],
    )
    for begin, end in chunk_ranges_by_weight(sizes, COMPARISONS_PER_CHUNK):
        flat_indices = concat_ranges(low[begin:end], sizes[begin:end])
        period = np.repeat(low[begin:end] // stride, sizes[begin:end])
        position = flat_indices - period * stride
        first, last = _stretches(
            flat_indices[text[position] == text[position + period]]
        )
        period, start = np.divmod(first, stride)
        start, stop, period = regions = _filter_by_min_periods(
            start, start + last - first + 1 + period, period
        )
        yield regions[
            :,
            (text[start - 1] != text[start - 1 + period])
            & (text[stop] != text[stop - period]),
        ]


def _stretches(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last value of each range of consecutive integers."""
    range_starts = find_run_starts(values - np.arange(len(values)))
    return values[range_starts], values[np.roll(range_starts, -1) - 1]


def _filter_by_min_periods(
    start: np.ndarray, stop: np.ndarray, period: np.ndarray
) -> np.ndarray:
    return np.stack([start, stop, period])[:, stop - start >= MIN_PERIODS * period]


def _keep_smallest_periods(regions: np.ndarray) -> np.ndarray:
    """Deduplicate regions by extent, keeping the smallest period. A repetition also matches multiples of its period."""
    regions = regions[:, np.lexsort(regions[::-1])]
    return regions[:, find_run_starts(regions[0] << 32 | regions[1])]
