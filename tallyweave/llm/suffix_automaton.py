"""Find the runs (maximal repetitions) in a word sequence with an online suffix automaton (Blumer et al., 1985).

The automaton's suffix links form a tree in which each state is labeled with the last end position of its strings.
Appending a word assigns one label to the entire path from the new state to the root. This is the *access*
operation of a link-cut tree (Sleator and Tarjan, 1983) in which all states on a preferred path share a label,
so each append visits an amortized logarithmic number of preferred paths.

An access enters each preferred path at the longest suffix that also ended at that path's label. If the distance to
that position is at most the suffix length, the two occurrences overlap or are adjacent and form a square (tandem
repeat). The distance is its smallest period, since no occurrence lies between them, and the suffix extends back to
where that period begins.
"""

from array import array
from collections.abc import Iterator, Sequence

_NONE = -1


def find_maximal_runs(
    words: Sequence[int], min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return sorted ``(start, length, period)`` for runs of at least ``min_length`` words and ``min_repeats`` periods.

    Each word that extends a run reports a square with the same start and period, so the last one gives the run's end.
    """
    automaton, lengths = _SuffixAutomaton(words), {}
    for end in range(1, len(words) + 1):
        for previous_end, match_length in automaton.append(end):
            period = end - previous_end
            length = match_length + period
            if length >= min_repeats * period and length >= min_length:
                lengths[end - length, period] = length
    return [
        (start, length, period) for (start, period), length in sorted(lengths.items())
    ]


class _SuffixAutomaton:
    """Suffix automaton with a link-cut tree over its suffix links.

    State ``i`` accepts the first ``i`` words and has an implicit transition to ``i + 1`` on the next word. Cloned
    states are numbered after these. ``moves`` stores only the other transitions.

    Each preferred path is a splay tree stored in ``left``, ``right`` and ``above`` (the parent), ordered by length.
    The splay root stores the path's last end position in ``colour`` and its path-parent pointer in ``above``.
    """

    def __init__(self, words: Sequence[int]):
        n_states = len(words) + 1
        self.words = words
        self.length = array("i", range(n_states))
        self.moves: list[dict[int, int] | None] = [None] * n_states
        self.link, self.left, self.right, self.above, self.colour = (
            array("i", [_NONE]) * n_states for _ in range(5)
        )

    def append(self, end: int) -> Iterator[tuple[int, int]]:
        """Append ``words[end - 1]`` and yield the previous end position and match length for each relabeled path."""
        self.link[end] = self.above[end] = self._longest_repeat(end)
        parents = self.above
        right = self.right
        last_end = self.colour
        child, state = end, parents[end]
        while state:
            self._splay(state)
            yield last_end[state], self.length[state]
            if right[state] != _NONE:
                last_end[right[state]] = last_end[state]
            right[state] = child
            child, state = state, parents[state]
        last_end[child] = end

    def _longest_repeat(self, end: int) -> int:
        """Add the transitions into state ``end``, and return the state of its longest suffix that occurred earlier."""
        words = self.words
        transitions = self.moves
        link = self.link
        word, state = words[end - 1], link[end - 1]
        while state != _NONE:
            outgoing = transitions[state]
            target = (
                state + 1
                if state < end and words[state] == word
                else outgoing and outgoing.get(word)
            )
            if target:
                return (
                    target
                    if self.length[target] == self.length[state] + 1
                    else self._clone(state, word, target)
                )
            if outgoing is None:
                transitions[state] = {word: end}
            else:
                outgoing[word] = end
            state = link[state]
        return 0

    def _clone(self, state: int, word: int, target: int) -> int:
        """Split the shorter strings of ``target`` into a clone, inserted just before it on the same preferred path."""
        clone = len(self.length)
        transitions = dict(self.moves[target] or ())
        if target < len(self.words):
            transitions[self.words[target]] = target + 1
        self._splay(target)
        left_child = self.left[target]
        self.length.append(self.length[state] + 1)
        self.moves.append(transitions)
        self.link.append(self.link[target])
        self.left.append(left_child)
        self.right.append(_NONE)
        self.above.append(target)
        self.colour.append(_NONE)
        self.link[target] = self.left[target] = clone
        if left_child != _NONE:
            self.above[left_child] = clone
        while (
            state != _NONE
            and (outgoing := self.moves[state])
            and outgoing.get(word) == target
        ):
            outgoing[word] = clone
            state = self.link[state]
        return clone

    def _splay(self, state: int) -> None:
        """Rotate a state to the root of its splay tree, and copy the path's label from the previous root."""
        left = self.left
        right = self.right
        parents = self.above
        old_root = state
        while left[parent := parents[state]] == state or right[parent] == state:
            old_root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                old_root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)
        self.colour[state] = self.colour[old_root]

    def _rotate(self, state: int) -> None:
        left = self.left
        right = self.right
        parents = self.above
        parent = parents[state]
        grandparent = parents[parent]
        if left[parent] == state:
            inner_child = left[parent] = right[state]
            right[state] = parent
        else:
            inner_child = right[parent] = left[state]
            left[state] = parent
        if inner_child != _NONE:
            parents[inner_child] = parent
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        parents[state], parents[parent] = grandparent, state
