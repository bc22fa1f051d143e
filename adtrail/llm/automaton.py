"""A generalised suffix automaton: every substring of several sequences in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """State 0 is the empty string; ``link`` leads to the longest suffix of another state, ``length`` is a state's longest string."""

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            self.add(sequence)

    def _state(self, length: int, link: int, steps: dict[Hashable, int]) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _target(self, state: int, symbol: Hashable) -> int:
        """The state of ``state``'s longest string with ``symbol`` after it, split off if it shares a state with longer ones."""
        to = self.next[state][symbol]
        if self.length[to] == self.length[state] + 1:
            return to
        split = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = split
        while state >= 0 and self.next[state].get(symbol) == to:
            self.next[state][symbol] = split
            state = self.link[state]
        return split

    def add(self, sequence: Iterable[Hashable]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._target(last, symbol)
                continue
            new, at = self._state(self.length[last] + 1, 0, {}), last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._target(at, symbol)
            last = new

    def statistics(self, sequence: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """After each symbol, the state and the length of the longest suffix that some added sequence contains."""
        steps, link, lengths = self.next, self.link, self.length
        state = length = 0
        for symbol in sequence:
            while symbol not in steps[state]:
                state = link[state]
                if state < 0:
                    state = length = 0
                    break
                length = lengths[state]
            else:
                state = steps[state][symbol]
                length += 1
            yield state, length

    def runs(self, sequence: Iterable[Hashable], size: int) -> Iterator[tuple[int, int]]:
        """The start of each run of ``size`` symbols that some added sequence contains, and a state that names the run."""
        link, lengths = self.link, self.length
        for end, (state, length) in enumerate(self.statistics(sequence), 1):
            if length >= size:
                while lengths[link[state]] >= size:
                    state = link[state]
                yield end - size, state
