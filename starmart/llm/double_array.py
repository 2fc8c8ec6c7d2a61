"""A double-array trie over byte strings that many strings can be read through at once.

The child of state ``s`` for byte ``c`` is ``base[s] + c``, and belongs to ``s`` only if ``check`` names
``s`` there (Aoe, "An efficient digital search algorithm by using a double-array structure", 1989).
"""

from __future__ import annotations

import numpy as np


class DoubleArrayTrie:
    """Maps each key to its position in ``keys``; the root is state 0."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for i, key in enumerate(keys):
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][c]
            values[node] = i
        room = len(children) + 512
        self.base, self.check = np.zeros(room, np.int64), np.full(room, -1, np.int64)
        self.value = np.full(room, -1, np.int64)
        self.check[0] = 0
        free, todo = 1, [(0, 0)]
        # Where a state with so many children last found room; the gaps before it are left to smaller ones.
        last: dict[int, int] = {}
        while todo:
            node, state = todo.pop()
            self.value[state] = values[node]
            if not children[node]:
                continue
            letters = np.array(sorted(children[node]))
            while self.check[free] >= 0:
                free += 1
            base = self._room(letters, max(free, last.get(len(letters), 0)))
            last[len(letters)] = base + int(letters[0])
            self.base[state] = base
            self.check[base + letters] = state
            todo += [(children[node][c], base + c) for c in letters.tolist()]

    def _room(self, letters: np.ndarray, free: int) -> int:
        """The first base from ``free`` on at which the places of all ``letters`` are free."""
        start, width = free, 64
        while True:
            while start + width + 512 >= len(self.check):
                self._grow()
            bases = start + np.flatnonzero(self.check[start:start + width] < 0) - letters[0]
            bases = bases[bases >= 1]
            fits = (self.check[bases[:, None] + letters] < 0).all(axis=1)
            if fits.any():
                return int(bases[fits.argmax()])
            start, width = start + width, 2 * width

    def _grow(self) -> None:
        n = len(self.check)
        self.base, self.value = np.append(self.base, np.zeros(n, np.int64)), np.append(self.value, np.full(n, -1))
        self.check = np.append(self.check, np.full(n, -1))

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The next state of each pair, -1 where the trie has none."""
        to = self.base[states] + letters
        return np.where((self.base[states] > 0) & (self.check[to] == states), to, -1)
