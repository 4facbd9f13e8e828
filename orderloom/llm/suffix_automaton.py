"""A generalised suffix automaton over the words of test items.

Each state represents the word sequences that share the same end positions in the items. While a
text is scanned, the current state and match length identify the longest suffix of the text read so
far that occurs in any item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    """A suffix automaton stored as lists indexed by state. State 0 is the empty sequence."""

    moves: list[dict[bytes, int]]
    # Suffix link: the state of the longest suffix with a larger set of end positions.
    link: list[int]
    longest: list[int]
    # Minimum match length at which a window ends in this state or along its suffix links.
    needed: list[float]
    # Maps each state containing a window to the window's length and the items it occurs in.
    windows: dict[int, tuple[int, set[str]]]

    def matches(self, words: Iterable[bytes]) -> list[tuple[int, int, int]]:
        """Return (end offset, state, match length) for each match long enough to cover a window."""
        transitions, link, max_len, min_match_len, _ = self
        vocabulary = transitions[0]
        results = []
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                length = max_len[state]
            state = transitions[state][word]
            length += 1
            if length >= min_match_len[state]:
                results.append((end, state, length))
        return results

    def search(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the half-open word spans of all matching windows and the ids of their items."""
        spans, matched_states = [], set()
        for end, state, length in self.matches(words):
            while length >= self.needed[state]:
                if state in self.windows and length >= self.windows[state][0]:
                    spans.append((end - self.windows[state][0], end))
                    matched_states.add(state)
                state = self.link[state]
        return spans, set().union(*(self.windows[state][1] for state in matched_states))


def build(items: Sequence[tuple[str, Sequence[bytes]]], window: int) -> Automaton:
    """Build an automaton from (id, words) items.

    A window is `window` consecutive words, or the whole item if it is shorter.
    """
    automaton = Automaton([{}], [-1], [0], [], {})
    for _, words in items:
        state = 0
        for word in words:
            state = _extend(automaton, state, word)

    _, link, max_len, min_match_len, windows = automaton
    states_by_length = sorted(range(1, len(link)), key=max_len.__getitem__)
    window_state = list(range(len(link)))
    for state in states_by_length:
        if max_len[link[state]] >= window:
            window_state[state] = window_state[link[state]]

    for item_id, words in items:
        state, width = 0, min(window, len(words))
        for end, word in enumerate(words, 1):
            state = automaton.moves[state][word]
            if end >= width:
                windows.setdefault(window_state[state], (width, set()))[1].add(item_id)

    min_match_len += [
        windows[state][0] if state in windows else math.inf
        for state in range(len(link))
    ]
    for state in states_by_length:
        min_match_len[state] = min(min_match_len[state], min_match_len[link[state]])
    return automaton


def _extend(automaton: Automaton, last: int, word: bytes) -> int:
    """Append `word` to the item prefix at state `last` and return the resulting state."""
    transitions, link, max_len, _, _ = automaton
    if word in transitions[last]:
        return _exact_successor(automaton, last, word)
    new_state = _add_state(automaton, {}, 0, max_len[last] + 1)
    while last >= 0 and word not in transitions[last]:
        transitions[last][word] = new_state
        last = link[last]
    if last >= 0:
        link[new_state] = _exact_successor(automaton, last, word)
    return new_state


def _exact_successor(automaton: Automaton, state: int, word: bytes) -> int:
    """Return the transition's target state, cloning it if it also represents longer sequences."""
    transitions, link, max_len, _, _ = automaton
    target = transitions[state][word]
    if max_len[target] == max_len[state] + 1:
        return target
    clone = _add_state(
        automaton, dict(transitions[target]), link[target], max_len[state] + 1
    )
    link[target] = clone
    while state >= 0 and transitions[state].get(word) == target:
        transitions[state][word] = clone
        state = link[state]
    return clone


def _add_state(automaton: Automaton, transitions: dict, link: int, max_len: int) -> int:
    automaton.moves.append(transitions)
    automaton.link.append(link)
    automaton.longest.append(max_len)
    return len(automaton.link) - 1
