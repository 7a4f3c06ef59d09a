"""The suffix automaton (Blumer et al., 1985) of many test items, as flat arrays for use inside tasks.

Its states stand for all runs of words in any item. Reading a text word by word, it always knows the
longest run that ends at the current word. A *window* is a run that is long enough to count for its
item, and is known by its state and its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asset_triage.llm.arrays import pack_arrays, concat_ranges, unpack_arrays

NONE = -1
# A long stretch of text is read in lanes of this many words, side by side.
LANE_WORDS = 96


def build_automaton(items: pa.Table) -> pa.Table:
    """One row with the packed `automaton` of items that have an `item_id`, `words` and the length of their `window`."""
    encoded = pc.dictionary_encode(pc.list_flatten(items["words"]).combine_chunks())
    ends = np.cumsum(pc.list_value_length(items["words"]).to_numpy())
    runs = [run.tolist() for run in np.split(encoded.indices.to_numpy(), ends[:-1])]
    graph = _AutomatonBuilder()
    for run in runs:
        graph.add(run)

    span = pc.max(items["window"]).as_py() + 1
    owners = defaultdict(set)
    for item, (run, window) in enumerate(
        zip(runs, items["window"].to_pylist(), strict=True)
    ):
        for state in graph.window_states(run, window):
            owners[state * span + window].add(item)
    windows = sorted(owners)
    longest_own = {key // span: number for number, key in enumerate(windows)}
    inherited = [NONE] * len(graph.links)
    for state in np.argsort(graph.lengths)[1:].tolist():
        inherited[state] = longest_own.get(
            graph.links[state], inherited[graph.links[state]]
        )

    size = len(encoded.dictionary)
    keys = np.fromiter(
        (
            state * size + word
            for state, edges in enumerate(graph.edges)
            for word in edges
        ),
        np.int64,
    )
    targets = np.fromiter(
        (target for edges in graph.edges for target in edges.values()), np.int32
    )
    packed = pack_arrays(
        vocabulary=encoded.dictionary,
        item_ids=items["item_id"].combine_chunks(),
        window_items=pa.array(
            [list(owners[key]) for key in windows], pa.list_(pa.int32())
        ),
        edge_keys=np.sort(keys),
        edge_targets=targets[np.argsort(keys)],
        links=np.array(graph.links, np.int32),
        lengths=np.array(graph.lengths, np.int32),
        inherited=np.array(inherited, np.int32),
        window_keys=np.array(windows, np.int64),
        span=np.array([span]),
    )
    return pa.table({"automaton": [packed]})


class Automaton:
    """Reads texts with an automaton that `build_automaton` packed."""

    def __init__(self, packed: bytes):
        arrays = unpack_arrays(packed)
        self._vocabulary = arrays["vocabulary"]
        self._item_ids = arrays["item_ids"]
        self._edge_keys = arrays["edge_keys"].to_numpy()
        self._edge_targets = arrays["edge_targets"].to_numpy()
        self._links = arrays["links"].to_numpy()
        self._lengths = arrays["lengths"].to_numpy()
        self._inherited = arrays["inherited"].to_numpy()
        self._window_keys = arrays["window_keys"].to_numpy()
        self._window_items = arrays["window_items"]
        self._span = arrays["span"][0].as_py()
        self._shortest = (self._window_keys % self._span).min()

    def find(
        self, words: pa.DictionaryArray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word at which windows end, the longest of them: its first word, exclusive end and number.

        Args:
            words: The words of several texts, which begin at `text_starts`.
        """
        numbers = (
            pc.index_in(words.dictionary, self._vocabulary).fill_null(NONE).to_numpy()
        )
        tokens = numbers[words.indices.to_numpy()]
        steps = [
            np.empty((3, 0), np.int64),
            *self._read(tokens, *self._lanes(tokens, text_starts)),
        ]
        at, states, matched = np.concatenate(steps, axis=1)
        windows = self._longest_window(states, matched)
        ends = at[windows != NONE] + 1
        windows = windows[windows != NONE]
        return ends - self._window_keys[windows] % self._span, ends, windows

    def items_of(self, windows: np.ndarray) -> list[str]:
        """The ids of the items that have one of these windows, or a shorter one that ends it."""
        found = [np.unique(windows)]
        while len(found[-1]):
            states, lengths = np.divmod(self._window_keys[found[-1]], self._span)
            shorter = self._longest_window(states, lengths - 1)
            found.append(np.unique(shorter[shorter != NONE]))
        return self._item_ids.take(
            self._window_items.take(np.concatenate(found)).flatten().unique()
        ).to_pylist()

    def _lanes(
        self, tokens: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each lane begins and ends.

        At two words that no item has in a row, the automaton forgets all that went before. Stretches
        between such places can be read independently, and need not be if they are too short for a window.
        """
        known = tokens != NONE
        goes_on = known & np.roll(known, 1)
        goes_on[text_starts] = False
        pairs = np.flatnonzero(goes_on)
        # The start state has an edge for every word, so its edges come first and in the words' order.
        goes_on[pairs] = (
            self._step(self._edge_targets[tokens[pairs - 1]], tokens[pairs]) != NONE
        )
        firsts = np.flatnonzero(~goes_on)
        counts = np.diff(firsts, append=len(tokens))
        worthwhile = (counts >= self._shortest) & known[firsts]
        firsts = firsts[worthwhile]
        counts = counts[worthwhile]

        lanes = (counts - self._shortest) // LANE_WORDS + 1
        begins = np.repeat(firsts, lanes) + LANE_WORDS * concat_ranges(
            np.zeros_like(lanes), lanes
        )
        # Each lane reads on into the next, so that every window lies wholly in one.
        return begins, np.minimum(
            begins + LANE_WORDS + self._span - 2, np.repeat(firsts + counts, lanes)
        )

    def _read(
        self, tokens: np.ndarray, at: np.ndarray, ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Read one word in all lanes at a time. Gives the words' places, states and longest matching lengths."""
        states, matched = np.zeros((2, len(at)), np.int64)
        while len(at):
            targets = self._step(states, tokens[at])
            while len(stuck := np.flatnonzero(targets == NONE)):
                states[stuck] = self._links[states[stuck]]
                matched[stuck] = self._lengths[states[stuck]]
                targets[stuck] = self._step(states[stuck], tokens[at[stuck]])
            yield np.stack([at, targets, matched + 1])
            going = at + 1 < ends
            at = at[going] + 1
            ends = ends[going]
            states = targets[going]
            matched = matched[going] + 1

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        keys = states.astype(np.int64) * len(self._vocabulary) + tokens
        edges = np.searchsorted(self._edge_keys, keys, side="right") - 1
        return np.where(self._edge_keys[edges] == keys, self._edge_targets[edges], NONE)

    def _longest_window(self, states: np.ndarray, matched: np.ndarray) -> np.ndarray:
        """The longest window that ends each match: one of its own state, or else of a suffix state."""
        own = (
            np.searchsorted(
                self._window_keys,
                states * self._span + np.minimum(matched, self._span - 1),
                "right",
            )
            - 1
        )
        return np.where(
            (own >= 0) & (self._window_keys[own] // self._span == states),
            own,
            self._inherited[states],
        )


class _AutomatonBuilder:
    """The automaton while it grows. A state has its `edges`, its suffix link, and the length of its longest run."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links, self.lengths = [NONE], [0]

    def add(self, run: list[int]) -> None:
        """Accept all runs within one more item."""
        last = 0
        for word in run:
            last = (
                self._exact_target(last, word)
                if word in self.edges[last]
                else self._extend(last, word)
            )

    def window_states(self, run: list[int], window: int) -> Iterator[int]:
        """The state of each `window` consecutive words of an item that was added."""
        state = 0
        for read, word in enumerate(run, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= window:
                state = self.links[state]
            if read >= window:
                yield state

    def _extend(self, last: int, word: int) -> int:
        new = self._new_state({}, 0, self.lengths[last] + 1)
        state = last
        while state != NONE and word not in self.edges[state]:
            self.edges[state][word] = new
            state = self.links[state]
        if state != NONE:
            self.links[new] = self._exact_target(state, word)
        return new

    def _exact_target(self, state: int, word: int) -> int:
        """The state whose longest run is that of `state` and then `word`. It is split off if need be."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != NONE and self.edges[state][word] == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1
