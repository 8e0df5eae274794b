"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985), with fewer than two states per token.

    Each state represents the substrings that share a set of end positions. Its suffix link points to the state of the
    longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_id, end))
        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_id, end in prefixes:
            while state != _ROOT:
                self._places[state].append((sequence_id, end))
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> list[tuple[int, int, int, int]]:
        """Return the maximal exact matches as (sequence index, start in ``tokens``, start in the sequence, length)."""
        matches = {}
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            max_lengths: dict[tuple[int, int], int] = {}
            while length >= min_length:
                for occurrence in self._places[state]:
                    max_lengths.setdefault(occurrence, length)
                state = self._links[state]
                length = self._lengths[state]
            for (sequence_id, sequence_end), length in max_lengths.items():
                matches[sequence_id, end - length, sequence_end - length] = length
        return [(*start, length) for start, length in matches.items()]

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add({}, _ROOT, self._lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._links[target] = self._add(
            dict(self._moves[target]), self._links[target], length
        )
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
