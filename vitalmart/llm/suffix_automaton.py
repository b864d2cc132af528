"""A generalised suffix automaton that recognises every word-level substring of the templates."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in the text and ``template_start`` in a template."""

    template: int
    start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """Word-level suffix automaton over multiple templates.

    Each state represents the substrings that share the same end positions in the templates. Its
    suffix link points to the state of their longest suffix that has more end positions.
    """

    def __init__(self, templates: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for words in templates:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template_id, words in enumerate(templates):
            for pos, state, _ in self.matching_statistics(words):
                while state > 0:
                    self._ends[state].append((template_id, pos))
                    state = self._link[state]

    def matching_statistics(
        self, words: Sequence[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Stream a text through the automaton in linear time.

        For each position where a template substring of at least ``min_length`` words ends, yield
        the position, the state and the length of the longest such substring.
        """
        transitions = self._moves
        link = self._link
        max_len = self._longest
        vocab = self._moves[0]
        state = length = 0
        for pos, word in enumerate(words):
            if word not in vocab:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                length = max_len[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield pos, state, length

    def maximal_matches(self, words: Sequence[bytes], min_length: int) -> list[Match]:
        """Return all maximal matches of at least ``min_length`` words, ordered by ``start``."""
        matches: list[Match] = []
        latest_by_diagonal: dict[tuple[int, int], int] = {}
        for pos, state, _ in self.matching_statistics(words, min_length):
            # Follow suffix links, as the longest match may hide shorter ones in other templates.
            while self._longest[self._link[state]] >= min_length:
                state = self._link[state]
            for template_id, template_pos in self._ends[state]:
                diagonal = template_id, pos - template_pos
                index = latest_by_diagonal.get(diagonal)
                if (
                    index is not None
                    and (last := matches[index]).start + last.length == pos
                ):
                    matches[index] = last._replace(length=last.length + 1)
                else:
                    latest_by_diagonal[diagonal] = len(matches)
                    starts = pos - min_length + 1, template_pos - min_length + 1
                    matches.append(Match(template_id, *starts, min_length))
        return matches

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, max_len: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_len)
        return len(self._moves) - 1
