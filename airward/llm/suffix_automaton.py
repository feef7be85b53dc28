"""A generalized suffix automaton: the minimal automaton that accepts every substring of a set of sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds windows of the indexed items in a single pass over a token sequence.

    A window is an n-gram of `width` tokens from an item, or the entire item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], width: int
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        for _, tokens in items:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)
        self._windows: dict[int, dict[int, set]] = {}
        for item_id, tokens in items:
            self._mark_windows(item_id, tokens, min(width, len(tokens)))
        self._marked_suffix = self._nearest_marked_suffixes()

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._suffix.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state(self._longest[state] + 1, _ROOT, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._suffix[state]
        if state >= 0:
            self._suffix[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it first if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._suffix[target], dict(self._moves[target])
        )
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._suffix[state]
        return clone

    def _mark_windows(
        self, item_id: Hashable, tokens: Sequence[int], width: int
    ) -> None:
        state = _ROOT
        for prefix_length, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._suffix[state]] >= width:
                state = self._suffix[state]
            if prefix_length >= width:
                self._windows.setdefault(state, {}).setdefault(width, set()).add(
                    item_id
                )

    def _nearest_marked_suffixes(self) -> list[int]:
        nearest = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(nearest)), key=self._longest.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[self._suffix[state]]
            )
        return nearest

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, set]]:
        """Yield (start, end, length of the longest match ending there, item ids) for each matching window."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        state, match_length = _ROOT, 0
        for end, token in enumerate(tokens, 1):
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            match_length += state != _ROOT
            marked_state = self._marked_suffix[state]
            while marked_state != _ROOT:
                for width, item_ids in self._windows[marked_state].items():
                    if width <= match_length:
                        yield end - width, end, match_length, item_ids
                marked_state = self._marked_suffix[suffix_links[marked_state]]
