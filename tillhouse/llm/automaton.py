"""Compile a BPE merge list into a deterministic finite automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the automaton accepts exactly the token sequences that BPE can
produce. It starts as one state with a self-loop for each base symbol. Each merge of ``left`` and
``right`` adds an arc for the merged token parallel to each ``left`` arc, and redirects the ``left``
arcs to a new copy of their target state without the ``right`` arc. Every word has exactly one
accepting path, whose labels are the word's tokens.

Each state has arcs for nearly all tokens, so the transition table stores only gaps: ranges of columns
with no arc. Columns are ordered so that each merge adds one gap. Arcs with the same label share a target.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, ranges

START = 0

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables of a compiled BPE automaton. ``column``, ``target`` and ``length`` are indexed by token id."""

    column: np.ndarray
    target: np.ndarray
    length: np.ndarray
    # Alternating gap start and end offsets in the row-major transition table.
    gaps: np.ndarray
    # Trie of token symbol sequences: sorted (node, symbol) keys, each key's child node, and each node's token.
    trie_keys: np.ndarray
    trie_children: np.ndarray
    trie_tokens: np.ndarray

    def has_arc(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        return (
            np.searchsorted(
                self.gaps, states * len(self.column) + self.column[tokens], "right"
            )
            % 2
            == 0
        )

    def tokenize(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids on each word's accepting path as a ragged array. Vectorized across words."""
        sizes = np.diff(offsets)
        pos_in_word = ranges(0, sizes)
        starts, tokens = self._spelled_tokens(symbols, np.repeat(offsets[1:], sizes))
        order = np.argsort(
            pos_in_word[starts].astype(np.min_scalar_type(sizes.max(initial=0))),
            kind="stable",
        )
        step_offsets = sizes_to_offsets(np.bincount(pos_in_word[starts]))

        # Each word prefix also has a unique accepting path. Record its last token for backtracking.
        last_token = np.zeros(len(symbols), np.int64)
        for step in range(len(step_offsets) - 1):
            candidates = order[step_offsets[step] : step_offsets[step + 1]]
            pos = starts[candidates]
            token = tokens[candidates]
            is_valid = self.has_arc(
                self.target[last_token[pos - 1]] if step else START, token
            )
            last_token[(pos + self.length[token] - 1)[is_valid]] = token[is_valid]

        is_token_end = np.zeros(len(symbols), bool)
        pos = offsets[1:][sizes > 0] - 1
        while len(pos):
            is_token_end[pos] = True
            length = self.length[last_token[pos]]
            pos = (pos - length)[pos_in_word[pos] >= length]
        return (
            last_token[is_token_end].astype(np.uint32),
            sizes_to_offsets(is_token_end)[offsets],
        )

    def _spelled_tokens(
        self, symbols: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and token id of every trie match within a word."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        matches, depth = [(starts[:0], nodes[:0])], 0
        while len(starts):
            keys = nodes * len(self.column) + symbols[starts + depth]
            edges = np.searchsorted(self.trie_keys, keys).clip(
                max=len(self.trie_keys) - 1
            )
            has_edge = self.trie_keys[edges] == keys
            starts = starts[has_edge]
            nodes = self.trie_children[edges[has_edge]]
            depth = depth + 1
            tokens = self.trie_tokens[nodes]
            matches.append((starts[tokens >= 0], tokens[tokens >= 0]))
            has_next = starts + depth < word_ends[starts]
            starts, nodes = starts[has_next], nodes[has_next]
        return tuple(np.concatenate(parts) for parts in zip(*matches))


def compile_automaton(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the automaton from base symbol ids and merge rules, highest priority first."""
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError(
                "Every token must be made by just one merge, from tokens that were made before it."
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    width = max(token_symbols) + 1
    column, gap_widths = _assign_token_columns(symbols, merges, width)

    # Map each token to its target state. A state is represented by its sorted gap boundaries.
    target_states = dict.fromkeys(symbols, ())
    for (left, right, merged), gap_width in zip(merges, gap_widths):
        if left not in target_states or right not in target_states:
            continue
        state, gap_start = target_states[left], column[right]
        if (index := bisect_right(state, gap_start)) % 2 == 0:
            target_states[merged] = target_states[right]
            target_states[left] = (
                *state[:index],
                gap_start,
                gap_start + gap_width,
                *state[index:],
            )

    state_ids = {(): START}
    target, length = np.zeros((2, width), np.int64)
    for token, state in target_states.items():
        target[token], length[token] = state_ids.setdefault(state, len(state_ids)), len(
            token_symbols[token]
        )
    row_offsets = np.repeat(
        np.arange(len(state_ids)) * width, [len(state) for state in state_ids]
    )
    gaps = row_offsets + np.fromiter(chain.from_iterable(state_ids), np.int64)
    trie = _build_trie({token: token_symbols[token] for token in target_states}, width)
    return TokenAutomaton(np.array(column), target, length, gaps, *trie)


def _assign_token_columns(
    symbols: Sequence[int], merges: Sequence[Merge], width: int
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and the width of the gap that each merge adds.

    A state that loses a token's arc never gets the parallel arcs added by later merges. Each token is
    therefore followed by the tokens that extend it, latest first, so that they form one contiguous gap.
    """
    subtree_size = [1] * width
    offset_from_parent = [0] * width
    gap_widths = []
    for left, right, merged in reversed(merges):
        offset_from_parent[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        gap_widths.append(subtree_size[right])
    column = [0] * width
    for symbol, start in zip(
        symbols, accumulate((subtree_size[symbol] for symbol in symbols), initial=0)
    ):
        column[symbol] = start
    for left, _, merged in merges:
        column[merged] = column[left] + offset_from_parent[merged]
    return column, gap_widths[::-1]


def _build_trie(
    token_symbols: dict[int, tuple[int, ...]], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children, terminal_nodes = {}, []
    for symbols in token_symbols.values():
        node = 0
        for symbol in symbols:
            node = children.setdefault(node * width + symbol, len(children) + 1)
        terminal_nodes.append(node)
    tokens = np.full(len(children) + 1, -1)
    tokens[terminal_nodes] = list(token_symbols)
    keys = np.array(list(children))
    return np.sort(keys), np.argsort(keys) + 1, tokens
