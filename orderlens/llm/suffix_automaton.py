"""A suffix automaton over words: every passage that its texts contain."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Grows by whole texts. States and steps are proportional to their words."""

    def __init__(self) -> None:
        self.steps: list[dict[Hashable, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]

    def _state(self, steps: dict[Hashable, int], longest: int, shorter: int) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.steps) - 1

    def _exact(self, before: int, word: Hashable) -> int:
        """The state after ``before`` and ``word`` alone, split off if it also stands for longer texts."""
        after = self.steps[before][word]
        if self.longest[after] == self.longest[before] + 1:
            return after
        own = self._state(dict(self.steps[after]), self.longest[before] + 1, self.shorter[after])
        self.shorter[after] = own
        while before != -1 and self.steps[before].get(word) == after:
            self.steps[before][word] = own
            before = self.shorter[before]
        return own

    def add(self, text: Sequence[Hashable]) -> None:
        last = 0
        for word in text:
            if word in self.steps[last]:
                last = self._exact(last, word)
                continue
            new = self._state({}, self.longest[last] + 1, 0)
            while last != -1 and word not in self.steps[last]:
                self.steps[last][word] = new
                last = self.shorter[last]
            if last != -1:
                self.shorter[new] = self._exact(last, word)
            last = new

    def matches(self, text: Sequence[Hashable]) -> list[int]:
        """Per position the length of the longest known passage that ends there."""
        state, length, found = 0, 0, []
        for word in text:
            while state and word not in self.steps[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            found.append(length)
        return found
