"""A generalised suffix automaton over the token sequences of benchmark items."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

ROOT = 0


@dataclass
class SuffixAutomaton:
    """Matches any token substring of the indexed items, using at most two states per token.

    Each state represents substrings with the same end positions. The longest has ``lengths[state]``
    tokens, and ``links[state]`` is the suffix link. ``items`` maps each state containing a window
    to the items with that window. A window is ``window`` tokens, or the whole item if shorter.
    """

    window: int
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    items: dict[int, set] = field(default_factory=dict)
    nearest_window: list[int] = field(default_factory=list)

    @classmethod
    def of(
        cls, items: Sequence[tuple[object, Sequence[int]]], window: int
    ) -> "SuffixAutomaton":
        """Build the automaton from (item id, tokens) pairs, in time linear in the token count."""
        automaton = cls(window)
        for _, tokens in items:
            state = ROOT
            for token in tokens:
                state = automaton._extend(state, token)
        for item_id, tokens in items:
            automaton._mark_windows(item_id, tokens)

        states = range(len(automaton.links))
        nearest = automaton.nearest_window = [ROOT for _ in states]
        for state in sorted(states[1:], key=automaton.lengths.__getitem__):
            nearest[state] = (
                state if state in automaton.items else nearest[automaton.links[state]]
            )
        return automaton

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan a token stream for windows, tracking the longest match ending at each position.

        Yields (start, stop, state, longest match length) for every occurrence of a window.
        """
        moves = self.moves
        links = self.links
        lengths = self.lengths
        nearest = self.nearest_window
        state, match_length = ROOT, 0
        for stop, token in enumerate(tokens, start=1):
            while state and token not in moves[state]:
                state = links[state]
                match_length = lengths[state]
            state = moves[state].get(token, ROOT)
            match_length = match_length + 1 if state else 0

            window_state = nearest[state]
            while window_state:
                width = min(lengths[window_state], self.window)
                if width <= match_length:
                    yield stop - width, stop, window_state, match_length
                window_state = nearest[links[window_state]]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._direct_successor(last, token)
        state = self._add_state(self.lengths[last] + 1, ROOT, {})
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.links[last]
        if last >= ROOT:
            self.links[state] = self._direct_successor(last, token)
        return state

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``lengths[state] + 1``, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(moves)
        return len(self.moves) - 1

    def _mark_windows(self, item_id: object, tokens: Sequence[int]) -> None:
        state = ROOT
        for prefix_length, token in enumerate(tokens, start=1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= self.window:
                state = self.links[state]
            if prefix_length >= min(self.window, len(tokens)):
                self.items.setdefault(state, set()).add(item_id)
