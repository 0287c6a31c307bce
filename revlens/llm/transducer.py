"""Sorted words as a minimal automaton that tells each word's place among them.

Words that begin or end alike share states, so a vocabulary takes far less room than its
text. Each edge knows how many words come before those behind it; their sum along a word's
way is the word's place in lexicographic order.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """Edges sorted by ``256 * state + byte``, with the state each leads to; the root is the last state."""

    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Transducer:
        """Build the automaton from distinct words in ascending order.

        Only the states along the latest word can still change. Once a word leaves that way,
        the states behind its turn are settled: equal ones become one.
        """
        known: dict[tuple, int] = {}
        below: list[int] = []
        way: list[tuple[list[bool], list[tuple[int, int]]]] = [([False], [])]
        last = b""

        def settle(length: int) -> None:
            while len(way) > length + 1:
                ends, edges = way.pop()
                way[-1][1].append((last[len(way) - 1], settled(ends[0], edges)))

        def settled(ends: bool, edges: list[tuple[int, int]]) -> int:
            state = known.setdefault((ends, *edges), len(known))
            if state == len(below):
                below.append(ends + sum(below[target] for _, target in edges))
            return state

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(shared)
            way.extend(([False], []) for _ in range(len(word) - shared))
            way[-1][0][0] = True
            last = word
        settle(0)
        # The root is never shared, so that it comes last.
        states = [*known, (way[0][0][0], *way[0][1])]

        rows = []
        for state, (ends, *edges) in enumerate(states):
            before = int(ends)
            for byte, target in edges:
                rows.append((256 * state + byte, target, before))
                before += below[target]
        keys, targets, skipped = np.array(rows, np.int64).reshape(-1, 3).T.copy()
        return cls(keys, targets, skipped, np.array([state[0] for state in states], bool))

    def places(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               states: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk from ``states`` (by default the root) along many words of ``data`` at once.

        Returns the state each word leads to (-1: none), the number of words before it, and
        whether it is a word of the vocabulary.
        """
        state = np.full(len(starts), len(self.final) - 1) if states is None else states.copy()
        place = np.zeros(len(starts), np.int64)
        walking = np.flatnonzero(state >= 0)
        step = 0
        while len(self.keys):
            walking = walking[lengths[walking] > step]
            if not len(walking):
                break
            wanted = 256 * state[walking] + data[starts[walking] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[edge] == wanted
            state[walking] = np.where(found, self.targets[edge], -1)
            place[walking] += self.skipped[edge]
            walking = walking[found]
            step += 1
        return state, place, (state >= 0) & self.final[state]
