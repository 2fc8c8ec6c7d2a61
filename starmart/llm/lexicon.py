"""Approximate lookup of words in a lexicon of stems.

The stems form a trie. A word is read through the trie and a Levenshtein automaton at once: a state
is a set of (trie node, edits so far) pairs, and the states that words really reach become a
deterministic automaton as they are met. Most words leave it within a few letters.
"""

from __future__ import annotations

# States kept before the automaton is built up anew.
MAX_STATES = 200_000


class StemAutomaton:
    """Finds the stem that a word begins with, up to ``max_edits`` insertions, deletions or
    replacements. Stems shorter than ``fuzzy_from`` letters must match exactly, and so must the
    first letter of every stem."""

    def __init__(self, stems: list[str], max_edits: int = 1, fuzzy_from: int = 5):
        self.max_edits, self.children, self.stem_at, self.fuzzy = max_edits, [{}], [None], [True]
        for i, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.stem_at.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= len(stem) >= fuzzy_from
            self.stem_at[node] = i
        self.fuzzy_from = fuzzy_from
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.hits: list[tuple[int, int] | None] = []
        self.start = self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        least: dict[int, int] = {}
        todo = list(pairs)
        while todo:
            node, edits = todo.pop()
            if least.get(node, self.max_edits + 1) <= edits:
                continue
            least[node] = edits
            if node and edits < self.max_edits:  # the word lacks the next letter of the stem
                todo += [(c, edits + 1) for c in self.children[node].values() if self.fuzzy[c]]
        key = frozenset(least.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(edits, -len_, stem) for node, edits in key if (stem := self.stem_at[node]) is not None
                    and (not edits or self._length(stem) >= self.fuzzy_from) for len_ in [self._length(stem)]]
            self.hits.append(min(ends)[::2] if ends else None)
        return self.numbers[key]

    def _length(self, stem: int) -> int:
        if not hasattr(self, "lengths"):
            self.lengths, todo = {}, [(0, 0)]
            while todo:
                node, depth = todo.pop()
                if self.stem_at[node] is not None:
                    self.lengths[self.stem_at[node]] = depth
                todo += [(c, depth + 1) for c in self.children[node].values()]
        return self.lengths[stem]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if node and edits < self.max_edits and self.fuzzy[node]:
                after.add((node, edits + 1))
                after |= {(c, edits + 1) for c in self.children[node].values() if self.fuzzy[c]}
        self.moves[state][letter] = to = self._number(after) if after else -1
        return to

    def find(self, word: str) -> tuple[int, int] | None:
        """``(edits, stem number)`` of the closest, then longest, stem that ``word`` begins with."""
        if len(self.states) > MAX_STATES:
            self._reset()
        state, best, moves = self.start, None, self.moves
        for letter in word:
            to = moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                break
            hit = self.hits[state]
            if hit is not None and (best is None or hit[0] <= best[0]):
                best = hit
        return best
