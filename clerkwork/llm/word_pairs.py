"""Count word bigrams in texts and serialize them for the shards that hold their contexts.

Each word includes its trailing space, and each text ends with the empty word. Words longer than 32 bytes are
split into *pieces*, with a tab prefixed to each continuation piece, so no piece is a prefix of another.

A piece is split after its shortest prefix that is not a frequent prefix. Its *head* is routed to the shard of
the previous piece, and its *tail* to the shard of the head, which is a prefix of all the tail's contexts. Every
context is therefore counted on exactly one shard. Long words are also sent unsplit to dedicated shards, for counting only.
"""

import pickle
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from clerkwork.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)

PIECE_BYTES = 32
SPACE, CONTINUED = b" ", b"\t"
HEAD, TAIL, LONG = KINDS = range(3)

_EMPTY_INDICES = np.zeros(0, np.int64)
# Byte planes benefit from entropy coding and short-range matches, so a wider match search only costs time.
_BYTE_PLANE_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 5,
    "hash_log": 8,
    "window_log": 17,
}
# Strings shorter than this fit in two integers. Each length's mask keeps the string's bytes and stores the length last.
_SHORT_STRING_BYTES = 16
_LENGTH_MASKS = np.column_stack(
    [
        255 * np.tri(_SHORT_STRING_BYTES + 1, _SHORT_STRING_BYTES - 1, -1),
        range(_SHORT_STRING_BYTES + 1),
    ]
).astype(np.uint8)
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRINGS_AT_ONCE = 1 << 14


class Pairs(NamedTuple):
    """Sorted distinct pairs and their ``counts``, as indices into the sorted dictionaries ``befores`` and ``strings``.

    For pairs that will be scored, ``owners`` holds the source text index of each occurrence, grouped by pair.
    """

    befores: pa.Array
    strings: pa.Array
    before: np.ndarray
    string: np.ndarray
    counts: np.ndarray
    owners: np.ndarray = _EMPTY_INDICES

    @classmethod
    def counted(
        cls, befores, strings, before, string, owners: np.ndarray | None
    ) -> "Pairs":
        """Aggregate one entry per occurrence. Unless a text is huge, each entry fits in one integer, which sorts fastest."""
        owner_bits = 0 if owners is None else int(owners.max(initial=0)).bit_length()
        string_bits = len(strings).bit_length()
        if len(befores).bit_length() + string_bits + owner_bits < 64:
            keys, sorted_owners = _sort_keys_with_values(
                before << string_bits | string, owners, owner_bits
            )
        else:
            order = np.lexsort((string, before))
            keys = (before << string_bits | string)[order]
            sorted_owners = owners[order]
        run_starts = find_run_starts(keys)
        distinct_keys = keys.take(run_starts)
        pairs = (
            distinct_keys >> string_bits,
            distinct_keys & (1 << string_bits) - 1,
            np.diff(run_starts, append=len(keys)),
        )
        return cls(
            befores,
            strings,
            *pairs,
            _EMPTY_INDICES if owners is None else sorted_owners,
        )

    @classmethod
    def merged(
        cls, parts: Sequence["Pairs"], *extra_strings: pa.Array
    ) -> tuple["Pairs", list[np.ndarray]]:
        """Sum the counts across parts, and return the result with the positions of each part's pairs in it."""
        befores, before_ranks = build_sorted_dictionary(
            [part.befores for part in parts]
        )
        strings, string_ranks = build_sorted_dictionary(
            [*(part.strings for part in parts), *extra_strings]
        )
        parts_with_ranks = zip(parts, before_ranks, string_ranks)
        keys = [
            before_map.take(part.before) * len(strings) + string_map.take(part.string)
            for part, before_map, string_map in parts_with_ranks
        ]
        keys = np.concatenate(keys)
        if (len(befores) * len(strings)).bit_length() + len(keys).bit_length() < 64:
            keys, order = _sort_keys_with_values(
                keys, np.arange(len(keys), dtype=np.int32), len(keys).bit_length()
            )
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        run_starts = find_run_starts(keys)
        positions = np.empty(len(keys), np.int32)
        positions[order] = np.repeat(
            np.arange(len(run_starts), dtype=np.int32),
            np.diff(run_starts, append=len(keys)),
        )
        counts = np.add.reduceat(
            np.concatenate([part.counts for part in parts])[order],
            run_starts,
            dtype=np.int64,
        )
        merged_pairs = cls(
            befores, strings, *np.divmod(keys[run_starts], len(strings)), counts
        )
        return merged_pairs, np.split(
            positions, sizes_to_offsets([len(part.counts) for part in parts])[1:-1]
        )

    def among(self, strings: pa.Array) -> "Pairs":
        """Re-encode the pairs against ``strings``, which must be a sorted superset of the current dictionary."""
        ranks = np.flatnonzero(pc.is_in(strings, self.strings))
        return self._replace(strings=strings, string=ranks.take(self.string))

    def by_shard(self, shards: np.ndarray) -> Iterator[tuple[int, "Pairs"]]:
        order = np.argsort(shards, kind="stable")
        owner_offsets = sizes_to_offsets(self.counts)
        scratch = np.empty(len(self.strings), np.int32)
        for start, stop in pairwise(
            [*find_run_starts(shards.take(order)).tolist(), len(order)]
        ):
            rows = order[start:stop]
            befores, before = _unique_with_inverse_presorted(self.before.take(rows))
            strings, string = _unique_with_inverse(self.string.take(rows), scratch)
            counts = self.counts.take(rows)
            owners = (
                self.owners.take(concat_ranges(owner_offsets.take(rows), counts))
                if len(self.owners)
                else _EMPTY_INDICES
            )
            dictionaries = self.befores.take(befores), self.strings.take(strings)
            yield int(shards[rows[0]]), Pairs(
                *dictionaries, before, string, counts, owners
            )

    def string_totals(self) -> np.ndarray:
        return np.bincount(self.string, self.counts, len(self.strings)).astype(np.int64)

    def pack(self) -> bytes:
        dictionary_arrays = [
            array
            for data, offsets in map(flat_bytes, self[:2])
            for array in (data, np.diff(offsets))
        ]
        return compress_int_arrays(
            [*dictionary_arrays, np.bincount(self.before), *self[3:]]
        )

    @classmethod
    def unpack(cls, pack: bytes) -> "Pairs":
        *dictionary_arrays, run_lengths, string, counts, owners = decompress_int_arrays(
            pack
        )
        dictionaries = (
            binary_array(data, sizes_to_offsets(sizes))
            for data, sizes in (dictionary_arrays[:2], dictionary_arrays[2:])
        )
        return cls(
            *dictionaries,
            np.arange(len(run_lengths), dtype=np.int32).repeat(run_lengths),
            string,
            counts,
            owners,
        )


class Placement(NamedTuple):
    """Sharding scheme: the hashes of the frequent ``prefixes`` and the number of shards per kind (``width``)."""

    prefixes: pd.Index
    width: int

    @classmethod
    def for_words(
        cls, words: pa.Array, weights: np.ndarray, max_prefixes: int, width: int
    ) -> "Placement":
        """Select the highest-weight proper prefixes of the words' pieces. The resulting set is prefix-closed."""
        pieces, piece_ids, piece_counts = _split_into_pieces(
            _append_word_delimiter(words), np.arange(len(words))
        )
        data, offsets = flat_bytes(pieces.take(piece_ids))
        prefix_counts = np.diff(offsets) - 1
        positions = concat_ranges(
            np.zeros(len(piece_ids), np.int64), np.diff(offsets) - 1
        )
        hashes, first_indices, inverse = np.unique(
            _compute_prefix_hashes(data, offsets)[
                concat_ranges(offsets[:-1], prefix_counts)
            ],
            True,
            True,
        )
        prefix_weights = np.bincount(
            inverse, weights.repeat(piece_counts).repeat(prefix_counts)
        )
        return cls(
            pd.Index(
                hashes[
                    np.lexsort((positions[first_indices], -prefix_weights))[
                        :max_prefixes
                    ]
                ]
            ),
            width,
        )

    def head_lengths(self, pieces: pa.Array) -> np.ndarray:
        return self._cut(pieces)[0]

    def loads(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Count the pairs that these word occurrences send to each shard, both as the previous piece and as tails."""
        pieces, piece_ids, piece_counts = _split_into_pieces(
            _append_word_delimiter(words), np.arange(len(words))
        )
        head_lengths, successor_shards, tail_shards = (
            values[piece_ids] for values in self._cut(pieces)
        )
        has_tail = head_lengths < pc.binary_length(pieces).to_numpy()[piece_ids]
        weights = counts.repeat(piece_counts)
        return np.bincount(
            np.append(successor_shards, tail_shards),
            np.append(weights, weights * has_tail),
            len(KINDS) * self.width,
        )

    def deal(self, texts: pa.Array, with_owners: bool) -> Iterator[tuple[int, Pairs]]:
        """Yield the texts' pairs by shard. Contexts never span texts, because each text follows an end-of-text token."""
        words, tokens, n_words = dictionary_encode_words(texts)
        delimited_words = pa.concat_arrays(
            [_append_word_delimiter(words), pa.array([SPACE])]
        )
        tokens = np.insert(tokens, np.cumsum(n_words), len(words))
        owners = np.arange(len(texts), dtype=np.int32).repeat(n_words + 1)
        pieces, piece_ids, piece_counts = _split_into_pieces(delimited_words, tokens)

        def count_pairs(befores, strings, before, string, text_ids) -> Pairs:
            return Pairs.counted(
                befores, strings, before, string, text_ids if with_owners else None
            )

        long_words, (long_word_ids,) = build_sorted_dictionary(
            [delimited_words.take(tokens[piece_counts > 1])]
        )
        pairs = count_pairs(
            pa.array([SPACE]),
            long_words,
            0 * long_word_ids,
            long_word_ids,
            owners[piece_counts > 1],
        )
        hashes = pd.util.hash_array(
            long_words.to_numpy(zero_copy_only=False), categorize=False
        )
        yield from pairs.by_shard(self._shards(LONG, hashes)[pairs.string])

        (data, offsets), (head_lengths, successor_shards, tail_shards) = flat_bytes(
            pieces
        ), self._cut(pieces)
        # No head is a prefix of another, so heads have the same sort order as their pieces.
        heads = pc.run_end_encode(
            binary_array(
                data.take(concat_ranges(offsets[:-1], head_lengths)),
                sizes_to_offsets(head_lengths),
            )
        )
        head_ids = np.arange(len(heads.values)).repeat(
            np.diff(heads.run_ends, prepend=0)
        )
        before = np.roll(piece_ids, 1)
        owners = owners.repeat(piece_counts)
        pairs = count_pairs(
            pieces, heads.values, before, head_ids.take(piece_ids), owners
        )
        yield from pairs.by_shard(successor_shards[pairs.before])
        tail_rows = np.flatnonzero((head_lengths < np.diff(offsets))[piece_ids])
        pairs = count_pairs(
            pieces, pieces, before[tail_rows], piece_ids[tail_rows], owners[tail_rows]
        )
        yield from pairs.by_shard(tail_shards[pairs.string])

    def _cut(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's head length, the shard for the heads that follow it, and the shard for its tail."""
        data, offsets = flat_bytes(pieces)
        hashes = _compute_prefix_hashes(data, offsets)
        sizes = np.diff(offsets)
        head_lengths = np.ones(len(pieces), np.int64)
        rows, position = np.arange(len(pieces)), 0
        while len(rows := rows[sizes.take(rows) > position + 1]):
            # The pieces are sorted, so equal prefixes form runs and each run needs only one lookup.
            prefixes = hashes.take(offsets.take(rows) + position)
            position = position + 1
            run_starts = find_run_starts(prefixes)
            rows = rows[
                (self.prefixes.get_indexer(prefixes[run_starts]) >= 0).repeat(
                    np.diff(run_starts, append=len(rows))
                )
            ]
            head_lengths[rows] = position + 1
        return (
            head_lengths,
            self._shards(HEAD, hashes[offsets[1:] - 1]),
            self._shards(TAIL, hashes[offsets[:-1] + head_lengths - 1]),
        )

    def _shards(self, kind: int, keys: np.ndarray) -> np.ndarray:
        shards = kind * self.width + (
            (splitmix64(keys) >> 32) * np.uint64(self.width) >> 32
        )
        return shards.astype(np.min_scalar_type(len(KINDS) * self.width))


def compress_int_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress arrays of non-negative integers one byte plane at a time, which isolates the low-entropy bytes."""
    params = zstandard.ZstdCompressionParameters(**_BYTE_PLANE_ZSTD_PARAMS)
    compress = zstandard.ZstdCompressor(compression_params=params).compress

    def compress_planes(values: np.ndarray) -> list[bytes]:
        higher_planes = (
            values >> shift
            for shift in range(8, int(values.max(initial=1)).bit_length(), 8)
        )
        return [
            compress(plane.astype(np.uint8, copy=False).tobytes())
            for plane in chain([values], higher_planes)
        ]

    return pickle.dumps([compress_planes(values) for values in arrays])


def decompress_int_arrays(pack: bytes) -> Iterator[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    for planes in pickle.loads(pack):
        dtype = (
            np.uint8 if len(planes) == 1 else np.int32 if len(planes) < 4 else np.int64
        )
        *lower_planes, values = (
            np.frombuffer(decompress(plane), np.uint8) for plane in planes
        )
        values = values.astype(dtype)
        for lower_plane in reversed(lower_planes):
            values <<= 8
            values |= lower_plane
        yield values


def dictionary_encode_strings(
    strings: pa.Array, step: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode every ``step``-th string, returning the distinct values and each string's index into them.

    Integer lookups are much faster than string lookups, so each string is packed into two integers and hashed to
    one key. Equal keys with equal second halves imply equal strings; on a collision, fall back to string encoding.
    """
    keys, second_halves = _pack_string_prefixes(strings, step)
    long_indices = np.flatnonzero(second_halves >= _SHORT_STRING_BYTES << 56)
    keys[long_indices], second_halves[long_indices] = (
        strings.take(long_indices * step).dictionary_encode().indices,
        _SHORT_STRING_BYTES << 56,
    )
    keys ^= _folded(second_halves)
    keys *= _GOLDEN_RATIO_MULTIPLIER
    indices, distinct_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    representatives = np.empty(len(distinct_keys), np.int64)
    representatives[indices] = np.arange(len(indices))
    if np.array_equal(second_halves.take(representatives).take(indices), second_halves):
        return strings.take(representatives * step), indices
    encoded = strings[::step].dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the vocabulary, token indices and word count per text."""
    data, offsets = flat_bytes(_append_word_delimiter(pc.ascii_lower(texts)))
    is_space = (data == ord(SPACE)) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(np.append(np.diff(is_space, prepend=True), True))
    words_and_gaps = binary_array(data, boundaries)
    n_words = np.diff(boundaries.searchsorted(offsets)) // 2
    del boundaries, is_space
    return *dictionary_encode_strings(words_and_gaps, step=2), n_words


def build_sorted_dictionary(
    arrays: Sequence[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct values of all arrays, and each array encoded as indices into them."""
    distinct, indices = dictionary_encode_strings(pa.concat_arrays(arrays))
    order = _argsort_strings(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct.take(order), np.split(
        ranks.take(indices), sizes_to_offsets([len(array) for array in arrays])[1:-1]
    )


def whole_word_byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the byte length of each string that is a complete word with its trailing space, and 0 for the rest."""
    data, offsets = flat_bytes(strings)
    return np.diff(offsets) * (
        (data[offsets[1:] - 1] == ord(SPACE)) & (data[offsets[:-1]] != ord(CONTINUED))
    )


def _pack_string_prefixes(strings: pa.BinaryArray, step: int = 1) -> np.ndarray:
    """Pack each string into two little-endian integers: bytes 0-7, and bytes 8-14 plus the length capped at 16."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    padded = np.concatenate(
        [np.frombuffer(data or b"", np.uint8), np.zeros(_SHORT_STRING_BYTES, np.uint8)]
    )
    windows = np.ndarray(
        len(padded) - _SHORT_STRING_BYTES + 1,
        f"V{_SHORT_STRING_BYTES}",
        padded,
        strides=(1,),
    )
    starts = offsets[:-1:step]
    stops = offsets[1::step]
    halves = np.empty((2, len(starts)), np.uint64)
    for block in (
        slice(start, start + _STRINGS_AT_ONCE)
        for start in range(0, len(starts), _STRINGS_AT_ONCE)
    ):
        prefix_bytes = (
            windows[starts[block]].view(np.uint8).reshape(-1, _SHORT_STRING_BYTES)
        )
        prefix_bytes[:, -1] = 255
        prefix_bytes &= _LENGTH_MASKS.take(stops[block] - starts[block], 0, mode="clip")
        halves[0, block], halves[1, block] = prefix_bytes.view("<u8").T
    return halves


def _folded(values: np.ndarray) -> np.ndarray:
    return (values * _GOLDEN_RATIO_MULTIPLIER).byteswap(
        inplace=True
    ) * _GOLDEN_RATIO_MULTIPLIER


def _argsort_strings(strings: pa.Array) -> np.ndarray:
    """Argsort by the first eight bytes as integers, using full string comparison only to break ties."""
    prefix_keys = _pack_string_prefixes(strings)[0].byteswap()
    order = np.argsort(prefix_keys)
    equals_next = np.diff(prefix_keys.take(order)) == 0
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    order[tied] = order[tied].take(
        pc.sort_indices(strings.take(order[tied])).to_numpy().view(np.int64)
    )
    return order


def _unique_with_inverse(
    indices: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct indices and the inverse mapping. Duplicates are removed before sorting."""
    positions = np.arange(len(indices), dtype=scratch.dtype)
    scratch[indices] = positions
    distinct = np.sort(
        indices.compress(scratch.take(indices) == positions).astype(scratch.dtype)
    )
    scratch[distinct] = positions[: len(distinct)]
    return distinct, scratch.take(indices)


def _unique_with_inverse_presorted(
    indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices and the inverse mapping for input that is already sorted."""
    is_new = np.append(True, indices[1:] != indices[:-1])
    return indices.compress(is_new), np.cumsum(is_new, dtype=np.int32) - 1


def _sort_keys_with_values(
    keys: np.ndarray, values: np.ndarray | None, bits: int
) -> tuple[np.ndarray, np.ndarray | None]:
    """Sort the keys in place, reordering the values with them by packing each into the low ``bits`` bits of its key."""
    if values is not None:
        keys <<= bits
        keys |= values
    keys.sort()
    if values is not None:
        values = keys & (1 << bits) - 1
        keys >>= bits
    return keys, values


def _append_word_delimiter(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words.cast(pa.binary()), b"", SPACE)


def _split_into_pieces(
    delimited_words: pa.Array, tokens: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted piece dictionary, the tokens as a sequence of piece indices, and the piece count per token."""
    long_indices = np.flatnonzero(
        pc.binary_length(delimited_words).to_numpy() > PIECE_BYTES
    )
    step = PIECE_BYTES - len(CONTINUED)
    continuations_by_word = [
        [
            CONTINUED + word[start : start + step]
            for start in range(PIECE_BYTES, len(word), step)
        ]
        for word in delimited_words.take(long_indices).to_pylist()
    ]
    piece_counts = np.ones(len(delimited_words), np.int64)
    piece_counts[long_indices] += np.array(
        [len(word_pieces) for word_pieces in continuations_by_word], np.int64
    )
    continuations = pa.array(
        [piece for word_pieces in continuations_by_word for piece in word_pieces],
        pa.binary(),
    )
    pieces, (first_piece_ids, continuation_ids) = build_sorted_dictionary(
        [pc.binary_slice(delimited_words, 0, PIECE_BYTES), continuations]
    )
    continuation_offsets = sizes_to_offsets(piece_counts - 1)
    piece_counts = piece_counts.take(tokens)
    split_rows = np.flatnonzero(piece_counts > 1)
    continuations = continuation_ids[
        concat_ranges(
            continuation_offsets[tokens[split_rows]], piece_counts[split_rows] - 1
        )
    ]
    return (
        pieces,
        np.insert(
            first_piece_ids.take(tokens),
            (split_rows + 1).repeat(piece_counts[split_rows] - 1),
            continuations,
        ),
        piece_counts,
    )


def _compute_prefix_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each byte, a 64-bit hash of its piece's prefix up to and including that byte."""
    hashes = np.empty(len(data), np.uint64)
    positions = offsets[:-1]
    stops = offsets[1:]
    running_hash = np.uint64(0)
    while len(positions):
        running_hash = (
            data[positions].astype(np.uint64) + running_hash + np.uint64(1)
        ) * _GOLDEN_RATIO_MULTIPLIER
        hashes[positions] = running_hash = running_hash ^ running_hash >> 29
        remaining = np.flatnonzero(positions + 1 < stops)
        positions = positions[remaining] + 1
        stops = stops[remaining]
        running_hash = running_hash[remaining]
    return hashes
