"""A generalised suffix automaton over the words of benchmark items."""

import itertools
import math
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np

_INT32_MAX = 2**31 - 1


def merge_range(ranges: list[list[int]], start: int, end: int) -> None:
    """Append a range to the sorted `ranges`, merging it with any that overlap or are adjacent.

    The new range must not end before any existing range.
    """
    while ranges and ranges[-1][1] >= start:
        start = min(start, ranges.pop()[0])
    ranges.append([start, end])


def window_width(words: list[bytes], min_length: int, min_coverage: float) -> int:
    """Return the number of consecutive `words` of an item required for a match."""
    return min(min_length, math.ceil(min_coverage * len(words)))


class ItemAutomaton:
    """Matches any word sequence that occurs in a benchmark item, in one step per input word.

    An item's windows are its n-grams of `min_length` words, or of `min_coverage` of its words if
    that is fewer. Each window is marked on the state that represents it, so the suffix links lead
    from a long match to every window ending at the same position. The finished automaton is stored
    in flat arrays and takes about 60 bytes per item word.
    """

    def __init__(
        self,
        items: Iterable[tuple[str, list[bytes]]],
        min_length: int,
        min_coverage: float,
    ):
        self._numbers: dict[bytes, int] = {}
        self._item_ids, sequences, widths = [], [], []
        for item_id, words in items:
            if words:
                self._item_ids.append(item_id)
                sequences.append(
                    [self._numbers.setdefault(w, len(self._numbers)) for w in words]
                )
                widths.append(window_width(words, min_length, min_coverage))
        self._narrowest = min(widths, default=_INT32_MAX)

        builder = _AutomatonBuilder()
        for sequence in sequences:
            builder.add(sequence)
        self._link = array("i", builder.link)
        self._length = array("i", builder.length)
        self._first_edge = array(
            "i", itertools.accumulate(map(len, builder.edges), initial=0)
        )
        self._edge_word = array(
            "i", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_target = array(
            "i", (edges[w] for edges in builder.edges for w in sorted(edges))
        )
        self._mark_windows(sequences, widths)

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Return the matched `[start, end)` ranges of `words` and the ids of the matching items."""
        spans, matches = [], set()
        for offset, run in self._known_runs(words):
            for end, (state, match_length) in enumerate(
                self._walk(run), start=offset + 1
            ):
                if match_length >= self._shortest_window[state]:
                    windows = list(self._windows(state, match_length))
                    matches.update(windows)
                    merge_range(
                        spans,
                        end - max(self._window_width[window] for window in windows),
                        end,
                    )
        owners = (
            self._owners[self._first_owner[w] : self._first_owner[w + 1]]
            for w in matches
        )
        return spans, {
            self._item_ids[item] for item in itertools.chain.from_iterable(owners)
        }

    def _known_runs(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Yield the offset and word ids of each in-vocabulary run long enough to contain a window.

        Runs are independent because an out-of-vocabulary word resets the automaton.
        """
        lookups = map(self._numbers.get, words, itertools.repeat(-1))
        word_ids = np.fromiter(
            itertools.chain([-1], lookups, [-1]), np.int32, len(words) + 2
        )
        breaks = np.flatnonzero(word_ids < 0)
        for run in np.flatnonzero(breaks[1:] - breaks[:-1] > self._narrowest):
            yield int(breaks[run]), word_ids[breaks[run] + 1 : breaks[run + 1]].tolist()

    def _walk(self, word_ids: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest match ending at each in-vocabulary word."""
        first_edge = self._first_edge
        edge_word = self._edge_word
        edge_target = self._edge_target
        state = match_length = 0
        for word in word_ids:
            # The start state has an edge for every in-vocabulary word, so this loop terminates.
            while True:
                edges_end = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], edges_end)
                if edge < edges_end and edge_word[edge] == word:
                    break
                state = self._link[state]
                match_length = self._length[state]
            state = edge_target[edge]
            match_length = match_length + 1
            yield state, match_length

    def _windows(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of a match."""
        while state > 0:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self._window_width[window] <= match_length:
                    yield window
            state = self._marked_suffix[state]

    def _mark_windows(self, sequences: list[list[int]], widths: list[int]) -> None:
        marks = array("i")
        for item, (sequence, width) in enumerate(zip(sequences, widths)):
            for state in self._window_states(sequence, width):
                marks.extend((state, width, item))
        marks = np.unique(np.array(marks, np.int32).reshape(-1, 3), axis=0)
        windows, first_owner = np.unique(marks[:, :2], axis=0, return_index=True)
        num_states = len(self._link)
        self._owners = array("i", marks[:, 2])
        self._first_owner = array("i", [*first_owner, len(marks)])
        self._window_width = array("i", windows[:, 1])
        self._first_window = array(
            "i", np.searchsorted(windows[:, 0], range(num_states + 1))
        )

        min_widths = np.full(num_states, _INT32_MAX)
        np.minimum.at(min_widths, windows[:, 0], windows[:, 1])
        self._shortest_window, self._marked_suffix = array("i", min_widths), array(
            "i", [0] * num_states
        )
        for state in sorted(range(1, num_states), key=self._length.__getitem__):
            link = self._link[state]
            self._shortest_window[state] = min(
                min_widths[state], self._shortest_window[link]
            )
            self._marked_suffix[state] = (
                link if min_widths[link] < _INT32_MAX else self._marked_suffix[link]
            )

    def _window_states(self, sequence: list[int], width: int) -> Iterator[int]:
        """Yield the state for each window of `width` words in an item."""
        state = 0
        for end, word in enumerate(sequence, start=1):
            edge_bounds = self._first_edge[state : state + 2]
            state = self._edge_target[bisect_left(self._edge_word, word, *edge_bounds)]
            while self._length[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                yield state


class _AutomatonBuilder:
    """Builds the automaton incrementally, tracking each state's edges, suffix link and max length."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        if word in self.edges[last]:
            return self._exact_target(last, word)
        new_state = self._new_state({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return an edge's target state, cloning it if it also represents longer strings."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.edges) - 1
