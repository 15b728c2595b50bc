"""A memory-mappable minimal acyclic finite-state transducer (FST) from byte strings to integer lists.

Outputs are pushed as close to the start state as possible, and equivalent states are merged
(Mihov and Maurel, 2001). Words therefore share suffixes and their token ids as well as
prefixes. All workers on a machine share one copy of the file through the page cache.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from martforge.llm.workers import flatten_bytes, lengths_to_offsets

# This byte never occurs in UTF-8, so it can label the end-of-word arc.
_END_MARKER = 0xFF
# Each state stores its labels in four 64-bit masks. The popcount of the bits below a label locates its arc.
_MASKS_PER_STATE = 4

_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build a serialized :class:`Transducer` that maps exactly these UTF-8 words to their token ids."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            prefix = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            arcs.append(
                (
                    label,
                    prefix[num_emitted:],
                    (
                        0
                        if label == _END_MARKER
                        else build_state(branch, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    # States are registered in post-order, so the start state comes last.
    build_state(
        sorted(
            (word + bytes([_END_MARKER]), tuple(ids)) for word, ids in lexicon.items()
        ),
        0,
        0,
    )
    masks = [0] * (_MASKS_PER_STATE * len(states))
    outputs: dict[tuple[int, ...], int] = {(): 0}
    targets, output_indices = [], []
    for state, arcs in enumerate(states):
        for label, output, target in arcs:
            masks[_MASKS_PER_STATE * state + label // 64] |= 1 << label % 64
            targets.append(target)
            output_indices.append(outputs.setdefault(output, len(outputs)))
    sections = [
        np.array(masks, "<u8"),
        lengths_to_offsets([mask.bit_count() for mask in masks]).astype("<i4"),
        np.array(targets, "<i4"),
        np.array(output_indices, "<i4"),
        lengths_to_offsets([len(output) for output in outputs]).astype("<i4"),
        np.array([token for output in outputs for token in output], "<i4"),
    ]
    return b"".join(
        part.tobytes()
        for part in [np.array([part.nbytes for part in sections], "<i8"), *sections]
    )


class Transducer:
    """A compiled transducer backed by a memory-mapped file."""

    _SECTIONS = 6

    def __init__(self, path: str) -> None:
        header, body = np.split(
            np.asarray(np.memmap(path, np.uint8, "r")), [8 * self._SECTIONS]
        )
        masks, *sections = np.split(body, np.cumsum(header.view("<i8"))[:-1])
        self._masks = masks.view("<u8")
        self._first_arcs, self._targets, self._output_numbers, offsets, ids = (
            part.view("<i4") for part in sections
        )
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    @property
    def state_count(self) -> int:
        """The number of states, including the shared final state."""
        return len(self._masks) // _MASKS_PER_STATE

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if it is unknown. Vectorized across words, one byte per step."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data, offsets[1:], _END_MARKER)
        starts = offsets + np.arange(len(offsets))
        output_indices = np.zeros(len(labels), np.int32)
        is_accepted = np.zeros(len(labels), bool)

        position = starts[:-1]
        state = np.full(len(words), self.state_count - 1)
        while len(position):
            label = labels[position]
            mask_index = _MASKS_PER_STATE * state + (label >> 6)
            shifted_mask = self._masks[mask_index] << (63 - (label & 63))
            matched = np.flatnonzero(shifted_mask >> 63)
            position = position[matched]
            arc = (
                self._first_arcs[mask_index[matched]]
                + np.bitwise_count(shifted_mask[matched])
                - 1
            )
            output_indices[position], state = (
                self._output_numbers[arc],
                self._targets[arc],
            )
            is_active = state > 0
            is_accepted[position] = ~is_active
            position = position[is_active] + 1
            state = state[is_active]

        output_positions = np.flatnonzero(output_indices)
        outputs = self._outputs.take(output_indices[output_positions])
        id_offsets = outputs.offsets.take(np.searchsorted(output_positions, starts))
        return pa.ListArray.from_arrays(
            id_offsets, outputs.values, mask=pa.array(~is_accepted[starts[1:] - 1])
        )
