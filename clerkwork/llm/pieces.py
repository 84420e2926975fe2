"""SentencePiece vocabulary and encoder, using a single Viterbi pass over an Aho-Corasick automaton."""

import struct
from collections.abc import Iterator
from enum import IntEnum
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from clerkwork.llm.batches import binary_array, flat_bytes, sizes_to_offsets

# The model file's space symbol, and the penalty for an unknown character relative to the lowest piece score.
SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_LENGTH = 48


class _PieceType(IntEnum):
    """Piece types defined by the SentencePiece model format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Vocabulary:
    """Vocabulary of a unigram or BPE model with byte fallback and no text normalization.

    Only these models round-trip every text losslessly, so any other model is rejected.
    """

    def __init__(self, model_bytes: bytes):
        fields = list(_iter_protobuf_fields(model_bytes))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        piece_types = [entry.get(3, _PieceType.NORMAL) for entry in entries]
        texts = [entry[1].decode() for entry in entries]
        self.is_bpe = trainer_spec.get(3, 1) == 2
        self.adds_space = bool(normalizer_spec.get(3, 1))
        self.byte_ids = {
            int(text[3:5], 16): id_
            for id_, text in enumerate(texts)
            if piece_types[id_] == _PieceType.BYTE
        }
        if (
            normalizer_spec.get(2)
            or normalizer_spec.get(4, 1)
            or trainer_spec.get(24)
            or len(self.byte_ids) < 256
        ):
            raise ValueError(
                "the model must keep text and white space as they are, and fall back to bytes"
            )
        if trainer_spec.get(3, 1) > 2 or {
            _PieceType.USER_DEFINED,
            _PieceType.UNUSED,
        } & set(piece_types):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )

        self.scores = [
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ]
        self.texts = [
            text.replace(SPACE_MARK, " ") if piece_type == _PieceType.NORMAL else ""
            for text, piece_type in zip(texts, piece_types)
        ]
        self.ids = {text: id_ for id_, text in enumerate(self.texts) if text}
        surfaces = [text.encode() for text in self.texts]
        for byte, id_ in self.byte_ids.items():
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to texts. Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = flat_bytes(self._surfaces.take(token_ids.flatten()))
        offsets = offsets[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        if self.adds_space:
            has_prefix_space = (offsets[:-1] < offsets[1:]) & (
                np.append(data, 0)[offsets[:-1]] == ord(" ")
            )
            data = np.delete(data, offsets[:-1][has_prefix_space])
            offsets = offsets - sizes_to_offsets(has_prefix_space)
        texts = binary_array(data, offsets).to_pylist()
        null_mask = token_ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in texts],
            pa.string(),
            mask=null_mask,
        )


class Encoder:
    """Finds the best segmentation of a text in a single pass.

    After each character, the automaton's output links enumerate every piece that ends at that position,
    and each piece relaxes the best score there. For a unigram model, the score is the sum of the pieces'
    log probabilities. A BPE model's scores are merge ranks instead. The BPE segmentation is the unique
    path on which re-merging any two adjacent pieces reproduces those same pieces, so a step scores zero
    if that holds and negative infinity otherwise. A step is only scored if the upper bound on its
    piece's score could improve on the best path so far.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        if vocabulary.is_bpe:
            self._step_score = self._merge_score
            self._unknown_score = 0.0
            self._build_automaton([0.0] * len(vocabulary.scores))
        else:
            min_score = min(vocabulary.scores[id_] for id_ in vocabulary.ids.values())
            self._step_score = self._log_probability
            self._unknown_score = min_score - _UNKNOWN_PENALTY
            self._build_automaton(vocabulary.scores)
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for text in vocabulary.ids:
            data = text.encode()
            self._joined[list(data[:-1]), list(data[1:])] = True
        self._stretches: dict[bytes, bytes] = {}
        self._neighbours: dict[tuple[int | None, int], float] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to lists of token ids. Nulls are preserved, and an empty text gives an empty list.

        Every segmentation has a boundary between two bytes that are never adjacent within a piece. Texts
        are split into chunks at those points, and each distinct chunk is segmented only once.
        """
        data, offsets = flat_bytes(texts)
        if self.vocabulary.adds_space:
            non_empty = offsets[:-1] < offsets[1:]
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        split_points = np.ones(len(data) + 1, bool)
        split_points[1:-1] = ~self._joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        split_points[offsets] = True
        split_points = np.flatnonzero(split_points)
        chunks = binary_array(data, split_points).dictionary_encode()
        get_cached = self._stretches.get
        packed_ids = [
            get_cached(chunk) or self._remember(chunk)
            for chunk in chunks.dictionary.to_pylist()
        ]
        ids, id_offsets = flat_bytes(
            pa.array(packed_ids, pa.binary()).take(chunks.indices)
        )
        list_offsets = (id_offsets[np.searchsorted(split_points, offsets)] // 4).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def segment(self, text: str) -> list[int]:
        """Return the token ids on the highest-scoring path. Ties go to the path with the longer last piece."""
        transitions = self._moves
        fail = self._fail
        first_output = self._first_output
        outputs = self._outputs
        step_score = self._step_score
        piece_ids = self.vocabulary.ids
        max_possible_score = 0.0 if self.vocabulary.is_bpe else inf
        path_scores, backpointers = [0.0], [None]
        state = 0
        for end, character in enumerate(text, 1):
            while state and character not in transitions[state]:
                state = fail[state]
            state = transitions[state].get(character, 0)
            best_score, best_piece = -inf, None
            match = first_output[state]
            while match and best_score < max_possible_score:
                piece, length, upper_bound, match = outputs[match]
                prefix_score = path_scores[end - length]
                if (
                    prefix_score + upper_bound > best_score
                    and (
                        score := prefix_score
                        + step_score(backpointers[end - length], piece)
                    )
                    > best_score
                ):
                    best_score, best_piece = score, piece
            if (
                character not in piece_ids
                and path_scores[-1] + self._unknown_score > best_score
            ):
                best_score = path_scores[-1] + self._unknown_score
                best_piece = None
            path_scores.append(best_score)
            backpointers.append(best_piece)

        ids, end = [], len(text)
        while end:
            if backpointers[end] is None:
                ids.extend(
                    self.vocabulary.byte_ids[byte]
                    for byte in reversed(text[end - 1].encode())
                )
                end -= 1
            else:
                ids.append(backpointers[end])
                end -= len(self.vocabulary.texts[backpointers[end]])
        return ids[::-1]

    def _remember(self, chunk: bytes) -> bytes:
        ids = self.segment(chunk.decode())
        packed_ids = struct.pack(f"={len(ids)}i", *ids)
        if len(chunk) <= _MAX_CACHED_LENGTH:
            if len(self._stretches) >= _MAX_CACHE_ENTRIES:
                self._stretches.clear()
            self._stretches[chunk] = packed_ids
        return packed_ids

    def _log_probability(self, left: int | None, right: int) -> float:
        return self.vocabulary.scores[right]

    def _merge_score(self, left: int | None, right: int) -> float:
        """Return 0 if applying BPE merges in rank order to both pieces' characters reproduces the pieces, else -inf."""
        score = self._neighbours.get((left, right))
        if score is None:
            ids = self.vocabulary.ids
            scores = self.vocabulary.scores
            texts = self.vocabulary.texts
            pieces = [texts[right]] if left is None else [texts[left], texts[right]]
            symbols = list("".join(pieces))
            while merges := [
                (-scores[ids[a + b]], pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            ]:
                pos = min(merges)[1]
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(self._neighbours) >= _MAX_CACHE_ENTRIES:
                self._neighbours.clear()
            score = self._neighbours[left, right] = 0.0 if symbols == pieces else -inf
        return score

    def _build_automaton(self, upper_bounds: list[float]) -> None:
        """Build a trie with failure links. Each output is ``(id, length, score upper bound, next shorter output's state)``."""
        transitions, terminal_ids = [{}], {}
        for text, id_ in self.vocabulary.ids.items():
            state = 0
            for character in text:
                state = transitions[state].setdefault(character, len(transitions))
                if state == len(transitions):
                    transitions.append({})
            terminal_ids[state] = id_
        fail = [0] * len(transitions)
        first_output = [0] * len(transitions)
        outputs = [None] * len(transitions)
        bfs_queue = list(transitions[0].values())
        for state in bfs_queue:
            first_output[state] = output_link = first_output[fail[state]]
            if state in terminal_ids:
                id_ = terminal_ids[state]
                first_output[state] = state
                outputs[state] = (
                    id_,
                    len(self.vocabulary.texts[id_]),
                    upper_bounds[id_],
                    output_link,
                )
            for character, child in transitions[state].items():
                fallback = fail[state]
                while fallback and character not in transitions[fallback]:
                    fallback = fail[fallback]
                fail[child] = transitions[fallback].get(character, 0)
                bfs_queue.append(child)
        self._moves, self._fail, self._first_output, self._outputs = (
            transitions,
            fail,
            first_output,
            outputs,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
