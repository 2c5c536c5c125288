"""Generalised suffix automaton (Blumer et al., 1985) that recognises all substrings of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Each state represents substrings with the same end positions: the longest, of ``length[state]`` symbols, and its
    suffixes longer than those of the suffix link ``link[state]``. There are at most two states per input symbol.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.length, self.link = [0], [_NO_STATE]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each input symbol, yield the state and length of the longest suffix found in an indexed sequence."""
        transitions = self._moves
        state = ROOT
        match_length = 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = self.link[state]
                match_length = self.length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def window_states(self, sequence: list[int], width: int) -> Iterator[int]:
        """Yield the state for each sliding window of ``width`` symbols. ``sequence`` must already be indexed."""
        state = ROOT
        for num_read, symbol in enumerate(sequence, 1):
            state = self._moves[state][symbol]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if num_read >= width:
                yield state

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self._moves.append(transitions)
        return len(self.length) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_move(state, symbol)
        new_state = self._add_state(self.length[state] + 1, ROOT, {})
        while state != _NO_STATE and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.link[state]
        if state != _NO_STATE:
            self.link[new_state] = self._exact_move(state, symbol)
        return new_state

    def _exact_move(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self._moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state != _NO_STATE and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.link[state]
        return clone
