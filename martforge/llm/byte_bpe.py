"""Executor-side byte-level BPE over batches of text: pre-tokenization, merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from martforge.llm.workers import unflatten_bytes, flatten_bytes, lengths_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Words up to this many bytes use a vectorized matrix merge, which takes quadratic time; longer words use a heap.
MATRIX_BYTES = 48

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_BYTE_LEVEL = ByteLevel(add_prefix_space=False)


class ByteBpe:
    """A byte-level BPE tokenizer loaded from the ``tokenizers`` JSON format. Rejects unsupported settings."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocabulary[character] for character in alphabet])
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        self._spelling = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranks = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._ranks))
        self._merged = np.array([vocabulary[left + right] for left, right in merges])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat, ordered word array and per-text offsets. Each added token is one word."""
        data, offsets = flatten_bytes(texts)
        added_spans = self._added_spans(texts, offsets)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[np.array(added_spans, int).ravel()] = True
        is_word_start = _find_word_starts(data, boundaries)
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return unflatten_bytes(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token IDs by merging its lowest-ranked pair (leftmost on ties) until no merge applies."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        is_added_token = pc.is_in(
            words, pa.array(list(self._added), words.type)
        ).to_numpy(zero_copy_only=False)
        needs_fallback = is_added_token | (lengths > MATRIX_BYTES)
        results = [
            ([row], np.array([self._merge_one(words[row].as_py())]))
            for row in np.flatnonzero(needs_fallback)
        ]

        lengths[needs_fallback] = 0
        max_length = lengths.max(initial=1)
        rows, symbols = np.empty(0, int), np.empty((0, max_length), int)
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate(
                [
                    symbols,
                    self._byte_ids[data[offsets[new_rows, None] + np.arange(length)]],
                ]
            )
            is_done, merged_symbols = self._merge_best_pairs(symbols)
            results.append((rows[is_done], symbols[is_done]))
            rows, symbols = rows[~is_done], merged_symbols

        token_counts = np.concatenate([np.full(*ids.shape) for _, ids in results])
        token_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts),
            np.concatenate([ids.ravel() for _, ids in results]),
        ).cast(TOKEN_IDS_TYPE)
        return token_ids.take(np.argsort(np.concatenate([rows for rows, _ in results])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spelling))
        )
        data, offsets = flatten_bytes(
            self._spelling.take(pc.if_else(is_known, flat_ids, None))
        )
        encoded = unflatten_bytes(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in encoded.to_pylist()], pa.string()
        )

    def _added_spans(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._added:
            return []
        pattern = b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        return [
            (offsets[row] + match.start(), offsets[row] + match.end())
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist()
            for match in re.finditer(pattern, texts[row].as_buffer())
        ]

    def _merge_best_pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with no mergeable pair, and the other rows with their lowest-ranked pair merged."""
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        if not pairs.size:
            return np.ones(len(symbols), bool), pairs[:0]
        # Unknown pairs get rank -1, which sorts last when viewed as unsigned.
        ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        positions = ranks.view(np.uintp).argmin(axis=1)
        best_ranks = ranks[np.arange(len(ranks)), positions]
        symbols = symbols[best_ranks >= 0]
        positions = positions[best_ranks >= 0]
        merged_symbols = np.where(
            np.arange(pairs.shape[1]) < positions[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged_symbols[np.arange(len(merged_symbols)), positions] = self._merged[
            best_ranks[best_ranks >= 0]
        ]
        return best_ranks < 0, merged_symbols

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        symbols = defaultdict(
            lambda: -1, enumerate(self._byte_ids[list(word)].tolist())
        )
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return [symbol for symbol in symbols.values() if symbol >= 0]


def _find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Mark word starts using a vectorized form of the byte-level split regex. Words never cross ``boundaries``.

    A word is a run of letters, numbers, other symbols or whitespace. When whitespace precedes another word,
    its last character is split off and, if it is an ASCII space, becomes that word's prefix.
    """
    classes = _classify_bytes(data)
    is_word_start = boundaries.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    last_space_offsets = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_word_start[1:-1] & ~boundaries[1:-1]
    )
    is_word_start[last_space_offsets + 1] = data[last_space_offsets] != ord(" ")
    while (is_continuation_byte := data[last_space_offsets] >> 6 == 2).any():
        last_space_offsets -= is_continuation_byte
    is_word_start[last_space_offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8 input."""
    ascii_classes = bytes(map(_classify_character, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_offsets].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    inverse_indices, unique_code_points = pd.factorize(code_points)
    class_lookup = np.array(
        [_classify_character(code_point) for code_point in unique_code_points.tolist()],
        np.uint8,
    )
    classes[non_ascii_offsets] = class_lookup[inverse_indices][
        np.cumsum(data[non_ascii_offsets] >= 0xC0) - 1
    ]
    return classes


@cache
def _classify_character(code_point: int) -> int:
    """Classify a code point by probing the ``tokenizers`` pre-tokenizer, since classes vary by Unicode version."""
    for character_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(_BYTE_LEVEL.pre_tokenize_str(sample + chr(code_point))) == 1:
            return character_class
    return _SPACE


def _build_byte_alphabet() -> list[str]:
    """Map each byte to ``chr(byte)`` if it is in the alphabet, otherwise to the next unused character above 255."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
