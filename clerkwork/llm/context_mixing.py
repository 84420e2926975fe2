"""Vectorized logistic context-mixing model over the counted word pairs of a shard.

The design follows Mahoney, "Adaptive weighing of context models for lossless data compression" (2005). Each
bit is predicted from the preceding bits of its byte in four contexts: the last two and the last four bytes,
hashed into tables shared by all tasks; the current word prefix; and that prefix plus the previous word. A shard's
pairs are sorted, so the last two contexts are contiguous runs of rows, and their counts are exact at any scale.

Each distinct (context, byte) is processed once, regardless of its frequency, and a word suffix is processed once
for all pairs that predict it identically. All predictions are stored as log-odds *of the observed bit*. Every
step is symmetric in a bit and its complement, so the two probabilities sum to one.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from clerkwork.llm.batches import (
    chunk_ranges_by_weight,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from clerkwork.llm.word_pairs import PIECE_BYTES, SPACE, Pairs

# Maps each byte-context order (length in bytes) to log2 of its maximum hash table size.
TABLE_BITS = {2: 21, 4: 24}
HASH_FACTOR = 0x9E3779B1
NUM_CONTEXTS = len(TABLE_BITS) + 2

PRIOR_COUNT, STEPS_PER_NAT = 0.4, 12
LEVELS, LEVELS_PER_NAT = 48, 4

# A gate selects a weight set by the byte's position in its word (capped at the fourth) and the confidence of both word
# contexts. Confidence encodes the bit length of a context's count (capped at five) and whether it is deterministic.
PLACES, CONFIDENCES = 4, 12
NUM_GATES = PLACES * CONFIDENCES**2

_FIRST_WEIGHT = 0.35
_LONGEST_STEP = 0.25
_RIDGE = 8.0
_MEMORY = 0.5
_REFINER_PRIOR, _REFINER_TRUST = 100.0, 0.75
# Bits predicted at or above this level are excluded from weight updates.
_CONFIDENT_LEVEL = 28
# Weights and costs are quantized to these units so that their sums are exact in any summation order.
_WEIGHT_UNIT, COST_UNIT = 2**-10, 2**-20
_PAIRS_AT_ONCE = 1 << 16
_REST_BYTES_AT_ONCE = 1 << 18
_BITS_AT_ONCE = 1 << 19
# Sized so that a chunk's per-bit arrays stay in the CPU cache between mixing steps.
_CHUNK_BYTES = 1 << 12
# Features for counts below this threshold come from lookup tables.
_MAX_SMALL_COUNT = 255

_MAX_CONTEXT_ORDER = max(TABLE_BITS)
_BYTE_REPEAT_MULTIPLIER = np.uint64(0x0101010101010101)
_LEVEL_LOG_ODDS = np.arange(-LEVELS, LEVELS + 1) / LEVELS_PER_NAT
_LEVEL_ERRORS = 1 / (1 + np.exp(_LEVEL_LOG_ODDS))
# For each byte value and bit position: the bit prefix up to and including that bit, with a leading 1.
_BIT_TREE_NODES = (256 + np.arange(256))[:, None] >> np.arange(7, -1, -1)


class TrieLevel(NamedTuple):
    """The distinct (context, byte) nodes at byte position ``place`` of a sorted list of strings.

    ``rows`` are the strings coded at that position, grouped into runs of length ``sizes``. For each run,
    ``leaders`` holds its first row, ``weights`` its total count, ``values`` its byte value, and ``follows``
    whether it has the same context as the previous run.
    """

    place: int
    rows: np.ndarray
    sizes: np.ndarray
    leaders: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    follows: np.ndarray

    def predictions(self, left_out: int) -> list[np.ndarray]:
        """Return the log-odds and the confidence of each byte's eight bits, each packed into a 64-bit integer.

        Most contexts are deterministic (only one byte observed), so all eight bits get the same prediction.
        """
        branching_idx = np.flatnonzero(
            self.follows | np.append(self.follows[1:], False)
        )
        same, other = _bit_counts(
            self.follows.take(branching_idx),
            self.values.take(branching_idx),
            self.weights.take(branching_idx),
        )
        features = _deterministic_context_features(self.weights, left_out)
        for packed, per_bit in zip(
            features, _count_features(same, other, left_out), strict=True
        ):
            packed.put(branching_idx, np.stack(per_bit, axis=1).view(np.uint64))
        return features

    def row_costs(self, byte_costs: np.ndarray) -> np.ndarray:
        return byte_costs.repeat(self.sizes)


class SuffixRanges(NamedTuple):
    """The suffix of each pair in ``rows``, as a range from ``starts`` to ``stops`` in a shared byte array."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def row_costs(self, byte_costs: np.ndarray) -> np.ndarray:
        cum_costs = np.append(0, np.cumsum(byte_costs))
        return cum_costs.take(self.stops) - cum_costs.take(self.starts)


class BitFeatures(NamedTuple):
    """Per-bit context ``inputs`` and ``gates``, plus each byte's weight and preceding byte."""

    inputs: list[np.ndarray]
    gates: np.ndarray
    weights: np.ndarray
    last_bytes: np.ndarray


# A group of bytes mapped to the pairs they belong to, and their bit features in chunks.
CodedGroup = tuple[TrieLevel | SuffixRanges, Iterator[BitFeatures]]


def choose_table_bits(n_tokens: int) -> list[int]:
    return [
        min(max_bits, max(10, (256 * n_tokens).bit_length()))
        for max_bits in TABLE_BITS.values()
    ]


def log_odds(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    odds = np.log((same + PRIOR_COUNT) / (other + PRIOR_COUNT)) * STEPS_PER_NAT
    return np.rint(odds, out=odds).clip(-127, 127, out=odds).astype(np.int8)


def compute_table_predictions(counts: np.ndarray, left_out: int) -> np.ndarray:
    """Convert a count table to log-odds. The 0 and 1 counts for a context and bit prefix are in adjacent slots."""
    counts = counts.reshape(-1, 2).astype(np.float32)
    return log_odds(np.maximum(counts - left_out, 0), counts[:, ::-1]).ravel()


class Shard:
    """Word pairs with their training counts. Each string is coded starting from its offset in ``skips``."""

    def __init__(self, pairs: Pairs, skips: np.ndarray, table_bits: list[int]):
        self._pairs = pairs
        self._skips = skips.astype(np.int8)
        self._table_bits = table_bits
        self._data, self._offsets = flat_bytes(pairs.strings)
        self._lengths = np.diff(self._offsets).astype(np.int8)
        self._histories, self._openings = _histories(
            self._data, self._offsets
        ), _openings(self._data, self._offsets)
        prev_data, prev_offsets = flat_bytes(pairs.befores)
        self._endings = (_histories(prev_data, prev_offsets) << 8 | prev_data)[
            prev_offsets[1:] - 1
        ]

    def count_bytes(self, table: np.ndarray) -> None:
        """Add the shard's bit counts to the byte-context count table.

        Byte contexts overlap the previous word only for a string's first bytes, so later bytes are counted once
        per string rather than once per pair.
        """

        def add_counts(level: TrieLevel, history: np.ndarray) -> None:
            for chunk in _chunk_slices(len(history)):
                weights = level.weights[chunk].astype(table.dtype).repeat(8)
                for slots in self._slots(level.values[chunk], history[chunk]):
                    np.add.at(table, slots.ravel(), weights)

        stops = np.minimum(self._lengths, _MAX_CONTEXT_ORDER).take(self._pairs.string)
        for rows, prefix_lengths in self._portions():
            for level, _, history in self._branchings(
                rows, prefix_lengths, stops[rows]
            ):
                add_counts(level, history)
        for level in self._words(self._pairs.string_totals(), _MAX_CONTEXT_ORDER):
            add_counts(
                level,
                self._histories.take(self._offsets.take(level.leaders) + level.place),
            )

    def bits(
        self, table: np.ndarray, string_totals: np.ndarray, left_out: int = 0
    ) -> Iterator[CodedGroup]:
        """Yield the mixer's input features, given the byte-context predictions and corpus-wide string counts.

        During training, one occurrence is ``left_out`` (leave-one-out) so that no bit is predicted from its own count.
        """
        word_odds, word_gates = np.zeros((2, len(self._data)), np.uint64)
        for level in self._words(string_totals):
            byte_idx, (odds, gates) = self._offsets.take(
                level.rows
            ) + level.place, level.predictions(left_out)
            gates += (
                min(level.place, PLACES - 1) * CONFIDENCES * _BYTE_REPEAT_MULTIPLIER
            )
            word_odds[byte_idx], word_gates[byte_idx] = odds.repeat(
                level.sizes
            ), gates.repeat(level.sizes)

        def iter_feature_chunks(*byte_arrays: np.ndarray) -> Iterator[BitFeatures]:
            for chunk in _chunk_slices(len(byte_arrays[0])):
                byte_idx, history, weights, *pair_features = (
                    values[chunk] for values in byte_arrays
                )
                packed = (
                    word_odds.take(byte_idx),
                    word_gates.take(byte_idx),
                    *pair_features,
                )
                odds, gates, pair_odds, pair_gates = (
                    values.view(np.int8).reshape(-1, 8) for values in packed
                )
                inputs = [
                    *map(table.take, self._slots(self._data.take(byte_idx), history)),
                    odds,
                    pair_odds,
                ]
                yield BitFeatures(
                    inputs,
                    gates * np.int16(CONFIDENCES) + pair_gates,
                    weights,
                    history & 255,
                )

        stops = np.empty(len(self._pairs.counts), np.int8)
        for rows, prefix_lengths in self._portions():
            stops[rows] = self._rest_places(rows, prefix_lengths)
            for level, byte_idx, history in self._branchings(
                rows, prefix_lengths, stops[rows]
            ):
                yield level, iter_feature_chunks(
                    byte_idx, history, level.weights, *level.predictions(left_out)
                )
        for suffixes, byte_idx, history, counts, weights in self._rests(stops):
            yield suffixes, iter_feature_chunks(
                byte_idx,
                history,
                weights,
                *_deterministic_context_features(counts, left_out),
            )

    def _rest_places(self, rows: slice, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the start of each pair's *suffix*, whose predictions depend only on the pair's string and count.

        From that position on, no other pair shares the context, and the byte contexts include at most the previous
        word's trailing space.
        """
        string = self._pairs.string[rows]
        prev_endings = self._endings.take(self._pairs.before[rows])
        unique_start = (
            np.maximum(prefix_lengths, np.append(prefix_lengths[1:], np.int8(-1))) + 1
        )
        overlap_end = np.int8(_MAX_CONTEXT_ORDER) - (prev_endings & 255 == ord(SPACE))
        return np.maximum(unique_start, overlap_end).clip(
            self._skips.take(string), self._lengths.take(string)
        )

    def _rests(self, suffix_starts: np.ndarray) -> Iterator[tuple]:
        """Yield the pairs' suffix bytes, deduplicated by (string, count), in chunks of strings.

        Each byte comes with its index, the four preceding bytes, that count, and the total weight of the pairs sharing it.
        """
        string = self._pairs.string
        counts = self._pairs.counts
        n_strings = len(self._lengths)
        sizes = self._lengths.take(string) - suffix_starts
        for low, high in chunk_ranges_by_weight(
            np.bincount(string, sizes).astype(np.int64), _REST_BYTES_AT_ONCE
        ):
            if not len(
                rows := np.flatnonzero((sizes > 0) & (low <= string) & (string < high))
            ):
                continue
            group_ids, keys = pd.factorize(
                counts.take(rows).astype(np.int64) * n_strings + string.take(rows)
            )
            (count, string_ids), max_sizes = np.divmod(keys, n_strings), np.zeros(
                len(keys), np.int8
            )
            np.maximum.at(max_sizes, group_ids, sizes.take(rows))
            stops = sizes_to_offsets(max_sizes)[1:].take(group_ids)
            suffixes = SuffixRanges(rows, stops - sizes.take(rows), stops)
            positions = concat_ranges(self._lengths[string_ids] - max_sizes, max_sizes)
            byte_idx = self._offsets.take(string_ids).repeat(max_sizes) + positions
            count = count.repeat(max_sizes)
            history = self._histories.take(byte_idx) | (
                positions < _MAX_CONTEXT_ORDER
            ) * np.uint32(ord(SPACE) << 8 * (_MAX_CONTEXT_ORDER - 1))
            pairs_per_byte = np.cumsum(
                np.bincount(suffixes.starts, minlength=len(byte_idx))
                - np.bincount(stops)[:-1]
            )
            yield suffixes, byte_idx, history, count, count * pairs_per_byte

    def _words(
        self, string_totals: np.ndarray, first_position: int = 0
    ) -> Iterator[TrieLevel]:
        """Iterate over the trie levels of the strings, ignoring the previous word."""
        string_ids = np.arange(len(string_totals))
        prefix_lengths = _common_prefix_lengths(
            self._data, self._offsets[:-1], self._openings, 0 * string_ids
        )
        return self._walk(
            string_ids, prefix_lengths, string_totals, self._lengths, first_position
        )

    def _portions(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield chunks of pairs, split between previous words, with each pair's common prefix length with the prior pair."""
        prev_word_ids = self._pairs.before
        bounds = np.append(find_run_starts(prev_word_ids), len(prev_word_ids))
        for rows in (
            slice(*bounds[list(run_range)])
            for run_range in chunk_ranges_by_weight(np.diff(bounds), _PAIRS_AT_ONCE)
        ):
            starts, prefixes = (
                values.take(self._pairs.string[rows])
                for values in (self._offsets, self._openings)
            )
            yield rows, _common_prefix_lengths(
                self._data, starts, prefixes, prev_word_ids[rows]
            )

    def _branchings(
        self, rows: slice, prefix_lengths: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple]:
        """Yield these pairs' trie levels up to ``stops``, with each byte's index and the four preceding bytes."""
        string = self._pairs.string[rows]
        starts = self._offsets.take(string)
        prev_endings = self._endings.take(self._pairs.before[rows])
        for level in self._walk(
            string, prefix_lengths, self._pairs.counts[rows], stops
        ):
            byte_idx = starts.take(level.leaders) + level.place
            prev_history = (
                prev_endings.take(level.leaders) << 8 * level.place
                if level.place < _MAX_CONTEXT_ORDER
                else 0
            )
            yield level._replace(
                rows=level.rows + rows.start
            ), byte_idx, self._histories.take(byte_idx) | prev_history

    def _walk(
        self,
        string: np.ndarray,
        prefix_lengths: np.ndarray,
        counts: np.ndarray,
        stops: np.ndarray,
        first_position: int = 0,
    ) -> Iterator[TrieLevel]:
        starts = self._offsets.take(string)
        skips = self._skips.take(string)
        cum_counts = sizes_to_offsets(counts)
        for position in range(first_position, stops.max(initial=0)):
            if len(rows := np.flatnonzero((skips <= position) & (position < stops))):
                run_starts = np.flatnonzero(prefix_lengths.take(rows) <= position)
                first_rows = rows.take(run_starts)
                sizes = np.diff(run_starts, append=len(rows))
                weights = cum_counts.take(first_rows + sizes) - cum_counts.take(
                    first_rows
                )
                values = self._data.take(starts.take(first_rows) + position)
                shares_context = prefix_lengths.take(first_rows) == position
                yield TrieLevel(
                    position, rows, sizes, first_rows, weights, values, shares_context
                )

    def _slots(self, values: np.ndarray, history: np.ndarray) -> Iterator[np.ndarray]:
        nodes = _BIT_TREE_NODES.take(values, 0)
        table_offset = 0
        for order, bits in zip(TABLE_BITS, self._table_bits, strict=True):
            hashes = (history & np.uint32(256**order - 1)) * np.uint32(HASH_FACTOR)
            slots = _repeat_per_bit(
                table_offset + (hashes >> 33 - bits << 1).astype(np.intp)
            )
            yield np.bitwise_xor(slots, nodes, out=slots)
            table_offset += 1 << bits


class Mixer(NamedTuple):
    """Gated ``weights`` that mix the context predictions, followed by an adaptive probability map (APM).

    For each previous byte, the APM's ``outcomes`` record how often each confidence level was correct, and the
    mixed log-odds are calibrated accordingly. Both are trained online. Each batch is predicted with the model
    from the earlier batches; the weights then take a Newton step on its errors, and the ``curvature`` (Hessian)
    and outcomes of earlier batches decay exponentially.
    """

    weights: np.ndarray = np.full(
        (NUM_CONTEXTS, NUM_GATES),
        round(_FIRST_WEIGHT / _WEIGHT_UNIT) * _WEIGHT_UNIT,
        np.float32,
    )
    curvature: np.ndarray = np.zeros((NUM_CONTEXTS, NUM_CONTEXTS, NUM_GATES))
    outcomes: np.ndarray = np.zeros((256, len(_LEVEL_LOG_ODDS)))

    def costs(self, stream: Iterable[CodedGroup], n_pairs: int) -> np.ndarray:
        """Return each pair's cost in bits. The model is not updated, so no text affects the cost of another."""
        log_correct = np.log(self.outcomes + _REFINER_PRIOR * (1 - _LEVEL_ERRORS))
        calibrated = _LEVEL_LOG_ODDS + _REFINER_TRUST * (
            log_correct - log_correct[:, ::-1] - _LEVEL_LOG_ODDS
        )
        cost_table = np.rint(np.log2(1 + np.exp(-calibrated)) / COST_UNIT) * COST_UNIT
        pair_costs = np.zeros(n_pairs)
        for group, chunks in stream:
            byte_costs = [
                np.einsum(
                    "ij->i", cost_table.take(_outcome_index(bits, self._levels(bits)))
                )
                for bits in chunks
            ]
            pair_costs[group.rows] += group.row_costs(np.concatenate(byte_costs))
        return pair_costs

    def study(self, stream: Iterable[CodedGroup]) -> np.ndarray:
        """Return the gradient, curvature and outcome counts as one flat vector, to be summed and passed to ``taught``."""
        gradient, curvature, outcomes = (np.zeros(field.shape) for field in self)

        def iter_batches() -> Iterator[list[tuple]]:
            batch, size = [], 0
            for bits in (bits for _, chunks in stream for bits in chunks):
                levels = self._levels(bits)
                weights = bits.weights.astype(np.float64)
                np.add.at(
                    outcomes.ravel(),
                    _outcome_index(bits, levels).ravel(),
                    weights.repeat(8),
                )
                batch.append((bits.gates, levels, weights, *bits.inputs))
                size += levels.size
                if size >= _BITS_AT_ONCE:
                    yield batch
                    batch, size = [], 0
            yield batch

        for batch in filter(None, iter_batches()):
            gates, levels, weights, *inputs = map(
                np.concatenate, zip(*batch, strict=True)
            )
            uncertain_idx = np.flatnonzero(levels < _CONFIDENT_LEVEL)
            inputs = np.stack(inputs, axis=-1).reshape(-1, NUM_CONTEXTS)
            gates = gates.take(uncertain_idx)
            order = np.argsort(gates, kind="stable")
            uncertain_idx = uncertain_idx.take(order)
            bounds = gates.searchsorted(
                np.arange(NUM_GATES + 1, dtype=np.int16), sorter=order
            )
            errors = _LEVEL_ERRORS.take(levels.take(uncertain_idx) + LEVELS)
            inputs = inputs.take(uncertain_idx, 0)
            weighted_errors = weights.take(uncertain_idx >> 3) * errors
            hessian_weights = weighted_errors * (1 - errors)
            for gate in np.flatnonzero(np.diff(bounds)):
                gate_rows = slice(bounds[gate], bounds[gate + 1])
                odds = inputs[gate_rows].T.astype(np.float64, order="C")
                gradient[:, gate] += odds @ weighted_errors[gate_rows]
                curvature[..., gate] += odds * hessian_weights[gate_rows] @ odds.T
        stats = gradient / STEPS_PER_NAT, curvature / STEPS_PER_NAT**2, outcomes
        return np.concatenate([field.ravel() for field in stats])

    def taught(self, batch_stats: np.ndarray) -> "Mixer":
        fields = np.split(
            batch_stats, sizes_to_offsets([field.size for field in self])[1:-1]
        )
        gradient, curvature, outcomes = (
            new.reshape(old.shape) for new, old in zip(fields, self, strict=True)
        )
        curvature = curvature + _MEMORY * self.curvature
        step = np.linalg.solve(
            curvature.T + _RIDGE * np.eye(NUM_CONTEXTS), gradient.T[..., None]
        )[..., 0].T
        weights = self.weights + step / np.maximum(
            1, np.abs(step).max(axis=0) / _LONGEST_STEP
        )
        quantized = (np.rint(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT).astype(np.float32)
        return Mixer(quantized, curvature, outcomes + _MEMORY * self.outcomes)

    def _levels(self, bits: BitFeatures) -> np.ndarray:
        gates, (mixed, term) = bits.gates.astype(np.intp), np.zeros(
            (2, *bits.gates.shape), np.float32
        )
        for weights, odds in zip(self.weights, bits.inputs, strict=True):
            mixed += np.multiply(
                weights.take(gates, out=term, mode="wrap"), odds, out=term
            )
        mixed /= STEPS_PER_NAT / LEVELS_PER_NAT
        return (
            np.rint(mixed, out=mixed).clip(-LEVELS, LEVELS, out=mixed).astype(np.int8)
        )


def _chunk_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_BYTES) for start in range(0, size, _CHUNK_BYTES)
    )


def _repeat_per_bit(per_byte: np.ndarray) -> np.ndarray:
    """Repeat each per-byte value for its eight bits. Copying is faster than broadcasting along such a short axis."""
    return per_byte.repeat(8).reshape(-1, 8)


def _outcome_index(bits: BitFeatures, levels: np.ndarray) -> np.ndarray:
    return (
        levels
        + _repeat_per_bit(
            bits.last_bytes.astype(np.int16) * len(_LEVEL_LOG_ODDS) + LEVELS
        )
    ).astype(np.intp)


def _confidence_bucket(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    total = same + other
    return 2 * sum(
        (total >= threshold).view(np.int8) for threshold in (1, 2, 4, 8, 16)
    ) + (same * other == 0)


@cache
def _build_feature_tables(left_out: int) -> list[np.ndarray]:
    same, other = np.indices((_MAX_SMALL_COUNT + 1, _MAX_SMALL_COUNT + 1), np.float32)
    return [
        feature_fn(np.maximum(same - left_out, 0), other).ravel()
        for feature_fn in (log_odds, _confidence_bucket)
    ]


def _count_features(
    same: np.ndarray, other: np.ndarray, left_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the log-odds and confidence for the given counts. Only the log-odds of large counts are computed directly."""
    rows, columns = (
        np.minimum(counts, _MAX_SMALL_COUNT).astype(np.uint16)
        for counts in (same, other)
    )
    table_idx = (rows * (_MAX_SMALL_COUNT + 1) + columns).astype(np.intp)
    odds, confidence = (
        table.take(table_idx) for table in _build_feature_tables(left_out)
    )
    large_idx = np.flatnonzero(np.maximum(rows, columns) == _MAX_SMALL_COUNT)
    same, other = np.maximum(same.take(large_idx) - left_out, 0), other.take(large_idx)
    odds.put(large_idx, log_odds(same.astype(np.float32), other.astype(np.float32)))
    return odds, confidence


def _deterministic_context_features(
    counts: np.ndarray, left_out: int
) -> list[np.ndarray]:
    """Return the log-odds and confidence for contexts with only one observed byte, packed as eight values per uint64."""
    odds, confidence = (
        table[:: _MAX_SMALL_COUNT + 1].view(np.uint8) * _BYTE_REPEAT_MULTIPLIER
        for table in _build_feature_tables(left_out)
    )
    odds = odds.take(counts, mode="clip")
    large_idx = np.flatnonzero(counts > _MAX_SMALL_COUNT)
    odds[large_idx] = (
        log_odds((counts.take(large_idx) - left_out).astype(np.float32), 0).view(
            np.uint8
        )
        * _BYTE_REPEAT_MULTIPLIER
    )
    return [odds, confidence.take(counts, mode="clip")]


def _histories(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, return up to four preceding bytes of the same string, packed into a uint32."""
    windows = np.ndarray(len(data), ">u4", np.pad(data, (4, 0)), strides=(1,))
    positions = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
    return windows & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32).take(
        positions, mode="clip"
    )


def _openings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each string's start offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))[
        offsets[:-1]
    ]


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, prefixes: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Return each string's common prefix length with the previous string, or -1 at the start of a group."""
    prefix_lengths = np.full(len(starts), -1, np.int8)
    diff_bits = prefixes[1:] ^ prefixes[:-1]
    np.copyto(
        prefix_lengths[1:],
        np.bitwise_count(~diff_bits & diff_bits - 1) >> 3,
        "unsafe",
        group[1:] == group[:-1],
    )
    rows = np.flatnonzero(prefix_lengths == 8)
    position = 8
    while len(rows):
        prefix_lengths[rows] = position
        rows = rows[data[starts[rows] + position] == data[starts[rows - 1] + position]]
        position = position + 1
    return prefix_lengths


def _bit_counts(
    shares_context: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each bit position and sorted byte, count how often its context saw the same bit and the opposite bit."""
    keys = np.cumsum(~shares_context) << 8 | values
    cum_weights = sizes_to_offsets(weights)
    cum_weights = cum_weights.astype(np.int32 if cum_weights[-1] < 2**31 else np.int64)
    key_diffs = np.concatenate(
        [[256], np.minimum(keys[1:] ^ keys[:-1], 256), [256]]
    ).astype(np.int16)
    totals = np.empty((9, len(keys)), cum_weights.dtype)
    for prefix_bits in range(9 if len(keys) else 0):
        bounds = np.flatnonzero(key_diffs >= 256 >> prefix_bits)
        sums = cum_weights.take(bounds)
        totals[prefix_bits] = (sums[1:] - sums[:-1]).repeat(bounds[1:] - bounds[:-1])
    return totals[1:], totals[:-1] - totals[1:]
