"""A generalised suffix automaton over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram that occurs in any of the sequences, in linear space.

    Sequence i counts as *leaked* when any `windows[i]` consecutive words of it are matched. The
    states where these windows end are marked, so a match identifies the leaked sequences without
    a search.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], windows: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

        self._marks: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for sequence_index, (sequence, window_size) in enumerate(
            zip(sequences, windows)
        ):
            for state in set(self._window_states(sequence, window_size)):
                self._marks[state].setdefault(window_size, []).append(sequence_index)
        self._nearest_mark = [ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            marked_ancestor = self._nearest_mark[self._link[state]]
            self._nearest_mark[state] = (
                state if state in self._marks else marked_ancestor
            )

    def stream(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield (end offset, longest match length at that offset, mark) for each matched window.

        A mark is a (state, window size) pair.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        nearest_mark = self._nearest_mark
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, ROOT)
            match_length = match_length + 1 if state else 0
            marked_state = nearest_mark[state]
            while marked_state:
                for window_size in self._marks[marked_state]:
                    if window_size <= match_length:
                        yield end, match_length, (marked_state, window_size)
                marked_state = nearest_mark[suffix_links[marked_state]]

    def leaked_by(self, mark: tuple[int, int]) -> list[int]:
        """Return the indices of the sequences that contain the marked window."""
        state, window_size = mark
        return self._marks[state][window_size]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state(self._longest[last_state] + 1, ROOT, {})
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _window_states(
        self, sequence: Sequence[int], window_size: int
    ) -> Iterator[int]:
        state = ROOT
        for end, word in enumerate(sequence, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                yield state
