"""A minimal acyclic transducer: a sorted set of terms that gives each term its ordinal.

The automaton shares beginnings and endings of terms.  Every transition
carries how many terms come before it, so the sum along the path of a term is
the term's place in the sorted set.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_Moves = tuple[tuple[int, int], ...]


def _shared_length(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # a[:low] == b[:low] and a[:high] != b[:high]
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


class Transducer:
    """Built from strictly ascending byte strings, of which none is empty."""

    def __init__(self, terms: Iterable[bytes]):
        known: dict[tuple[bool, _Moves], int] = {}
        states: list[tuple[bool, _Moves]] = []
        # The states along the last term, not yet shared: whether a term ends there, and the finished moves.
        path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        last = b""

        def finish(depth: int) -> int:
            """Share the states deeper than ``depth`` with equal ones."""
            while True:
                final, moves = path.pop()
                state = (final, tuple(moves))
                number = known.setdefault(state, len(states))
                if number == len(states):
                    states.append(state)
                if not path:
                    return number
                path[-1][1].append((last[len(path) - 1], number))
                if len(path) - 1 == depth:
                    return number

        self.size = 0
        for term in terms:
            shared = _shared_length(last, term)
            if len(last) > shared:
                finish(shared)
            path.extend((k == len(term) - 1, []) for k in range(shared, len(term)))
            last = term
            self.size += 1
        self._start = finish(-1)

        # Moves lead to states with smaller numbers, so their counts are known.
        count = np.zeros(len(states), dtype=np.int64)
        keys, targets, skipped = [], [], []
        for number, (final, moves) in enumerate(states):
            total = int(final)
            for byte, target in moves:
                keys.append(number << 8 | byte)
                targets.append(target)
                skipped.append(total)
                total += int(count[target])
            count[number] = total
        self._final = np.array([final for final, _ in states])
        self._keys = np.array([*keys, np.iinfo(np.int64).max], dtype=np.int64)
        self._targets, self._skipped = np.array([*targets, 0]), np.array([*skipped, 0])

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each span ``data[start:end]``, or -1 where it is no term; all spans move on together."""
        found = np.full(len(starts), -1, dtype=np.int64)
        alive, at = np.flatnonzero(ends > starts), starts[ends > starts].astype(np.int64)
        state, ordinal = np.full(len(alive), self._start), np.zeros(len(alive), dtype=np.int64)
        while len(alive):
            key = state << 8 | data[at]
            move = np.searchsorted(self._keys, key)
            goes = self._keys[move] == key
            alive, at, move = alive[goes], at[goes] + 1, move[goes]
            state, ordinal = self._targets[move], ordinal[goes] + self._skipped[move]
            done = at == ends[alive]
            ending = done & self._final[state]
            found[alive[ending]] = ordinal[ending]
            alive, at, state, ordinal = alive[~done], at[~done], state[~done], ordinal[~done]
        return found
