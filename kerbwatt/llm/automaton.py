"""A deterministic byte automaton with a lazily built transition table."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Hashable, Sequence

import numpy as np

from kerbwatt.llm.arrays import sizes_to_offsets, concat_ranges

# Transition function: maps (state, byte) to the next state, the outputs if the input ends there,
# and how many of those outputs are emitted even if the input continues.
Step = Callable[[Hashable, int], tuple[Hashable, Sequence[int], int]]

_WINDOW_BYTES = 1 << 18
_MIN_VECTORISED_INPUTS = 24


class LazyAutomaton:
    """An automaton vectorised across many inputs, with one table lookup per byte.

    ``step`` is called the first time a transition is taken, and its result is cached. The table is
    reset when it exceeds ``max_transitions``, so memory is bounded for any input.
    """

    def __init__(self, start: Hashable, step: Step, max_transitions: int = 400_000):
        self._start = start
        self._step = step
        self._max_transitions = max_transitions
        self._reset()

    def __reduce__(self) -> tuple:
        """Pickle without the transition table; each Python worker builds its own."""
        return type(self), (self._start, self._step, self._max_transitions)

    def _reset(self) -> None:
        size = self._max_transitions + _WINDOW_BYTES + 3
        # Bytes are looked up one nibble at a time, so a state costs 16 entries instead of 256. Row
        # 0 and transition 0 are sentinels for "not built yet". Untouched pages take no memory.
        self._row_of, self._transition_of = np.zeros((2, size * 16), np.int32)
        self._target, self._first_output, self._emitted, self._final = np.zeros(
            (4, size), np.int32
        )
        self._states, self._places = [self._start], {self._start: 0}
        self._outputs, self._rows, self._transitions = array("i"), 1, 1

    def _place(self, state: Hashable) -> int:
        state_offset = self._places.setdefault(state, len(self._states) * 16)
        if state_offset == len(self._states) * 16:
            self._states.append(state)
        return state_offset

    def _follow(self, state_offset: int, byte: int) -> int:
        """Return the transition id for a state and byte, building it on a cache miss."""
        row = self._row_of.item(state_offset + (byte >> 4))
        if not row:
            self._row_of[state_offset + (byte >> 4)] = row = self._rows * 16
            self._rows += 1
        if cached_id := self._transition_of.item(row + (byte & 15)):
            return cached_id
        state, outputs, n_emitted = self._step(self._states[state_offset >> 4], byte)
        self._transition_of[row + (byte & 15)] = new_id = self._transitions
        self._target[new_id], self._first_output[new_id] = self._place(state), len(
            self._outputs
        )
        self._emitted[new_id], self._final[new_id] = n_emitted, len(outputs)
        self._outputs.extend(outputs)
        self._transitions += 1
        return new_id

    def _follow_all(self, places: np.ndarray, data: np.ndarray) -> np.ndarray:
        ids = self._transition_of.take(
            self._row_of.take(places + (data >> 4)) + (data & 15)
        )
        if not ids.all():
            misses = np.flatnonzero(ids == 0)
            ids[misses] = list(
                map(self._follow, places[misses].tolist(), data[misses].tolist())
            )
        return ids

    def _walk(
        self, data: np.ndarray, starts: np.ndarray, resume_state: Hashable
    ) -> np.ndarray:
        """Return the transition id for each byte. The first input starts in ``resume_state``."""
        sizes = np.diff(starts, append=len(data))
        longest_first = np.argsort(
            ~np.minimum(sizes, 0xFFFF).astype(np.uint16), kind="stable"
        )
        starts = starts[longest_first]
        sizes = sizes[longest_first]
        places = np.where(starts == 0, self._place(resume_state), 0)
        ids = np.empty(len(data), np.intp)
        for n_consumed, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))
        ):
            if n_active < _MIN_VECTORISED_INPUTS:
                break
            positions = starts[:n_active] + n_consumed
            ids[positions] = transitions = self._follow_all(
                places[:n_active], data[positions]
            )
            places = self._target.take(transitions)
        for start, size, state_offset in zip(starts, sizes, places[:n_active].tolist()):
            for position in range(start + n_consumed, start + size):
                ids[position] = transition = self._follow(
                    state_offset, data.item(position)
                )
                state_offset = self._target.item(transition)
        return ids

    def run(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run on concatenated non-empty inputs and return flat outputs with per-input offsets."""
        outputs = [np.empty(0, np.int32)]
        output_offsets = [np.zeros(1, np.int64)]
        state, n_outputs = self._start, 0
        for begin in range(0, len(data), _WINDOW_BYTES):
            if self._transitions > self._max_transitions:
                self._reset()
            window = data[begin : begin + _WINDOW_BYTES]
            first, last = np.searchsorted(
                offsets, [begin, begin + len(window)], side="right"
            )
            ends = offsets[first:last] - begin
            transitions = self._walk(
                window, np.append(0, ends[ends < len(window)]), state
            )
            counts = self._emitted.take(transitions)
            counts[ends - 1] = self._final.take(transitions[ends - 1])
            nonzero = np.flatnonzero(counts)
            indices = concat_ranges(
                self._first_output.take(transitions[nonzero]), counts[nonzero]
            )
            outputs.append(np.frombuffer(self._outputs, np.int32).take(indices))
            output_offsets.append(n_outputs + sizes_to_offsets(counts)[ends])
            n_outputs += len(indices)
            is_partial = offsets[last - 1] < begin + len(window)
            state = (
                self._states[self._target[transitions[-1]] >> 4]
                if is_partial
                else self._start
            )
        return np.concatenate(outputs), np.concatenate(output_offsets)
