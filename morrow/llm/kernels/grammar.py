"""Minimum-cost automaton paths for many sequences, using grammar compression to reuse work on repeated substrings."""

from typing import NamedTuple

import numpy as np

from morrow.llm.kernels.arrays import (
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

INFINITE_COST = 1 << 56


def re_pair(
    symbols: np.ndarray, offsets: np.ndarray, num_terminals: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run Re-Pair (Larsson and Moffat, 2000) and return each round's rules and each sequence's root symbol.

    A rule is a pair of earlier symbols, and rule ids start at ``num_terminals``. Each round replaces the most frequent
    pair, along with pairs more than half as frequent wherever they do not overlap a more frequent one. Once no pair
    repeats, the remaining symbols of each sequence are paired in the same way. Sequences must not be empty.
    """
    symbols, sequence_ids, num_symbols, rounds = (
        symbols.astype(np.int64),
        offsets_to_segment_ids(offsets),
        num_terminals,
        [],
    )
    while len(pair_starts := np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])):
        pairs = symbols[pair_starts] * num_symbols + symbols[pair_starts + 1]
        distinct, pair_ids, counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        pair_scores = (
            counts << 32 | (mix64(distinct.view(np.uint64)) >> 32).view(np.int64)
        ) * (2 * counts > counts.max())
        score = np.zeros(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        score[pair_starts] = pair_scores[pair_ids]
        # In a run of one repeated symbol, every second pair overlaps the previous one.
        run_offset = positions - np.maximum.accumulate(
            positions * mark_run_starts(score)
        )
        selected = (
            (score > 0)
            & (score >= np.roll(score, 1))
            & (score >= np.roll(score, -1))
            & (run_offset % 2 == 0)
        )
        rules, rule_ids = np.unique(pairs[selected[pair_starts]], return_inverse=True)
        rounds.append(np.column_stack(np.divmod(rules, num_symbols)))
        symbols[selected], num_symbols = num_symbols + rule_ids, num_symbols + len(
            rules
        )
        symbols, sequence_ids = (
            values[~np.roll(selected, 1)] for values in (symbols, sequence_ids)
        )
    return rounds, symbols


class Transfers(NamedTuple):
    """Min-plus transfer matrices of shape (symbol, source state, target state), with ranks for breaking ties.

    ``ranks`` orders the audit trails of the minimum-cost paths from one state. No trail is a prefix of another, so
    the order of concatenated trails follows from the order of their parts, without materializing them.
    """

    costs: np.ndarray
    ranks: np.ndarray

    def take(self, symbols: np.ndarray) -> "Transfers":
        """Select the matrices for the given symbols."""
        return Transfers(self.costs[symbols], self.ranks[symbols])

    def then(self, other: "Transfers") -> tuple["Transfers", np.ndarray]:
        """Return the pairwise min-plus products with ``other`` and the intermediate state of each minimum-cost path."""
        num_matrices, num_states, _ = self.costs.shape
        path_scores = (
            self.costs[..., None] + other.costs[:, None]
        ) * num_states + self.ranks[..., None]
        mid_state = path_scores.argmin(axis=2)
        right_ranks = other.ranks[
            np.arange(num_matrices)[:, None, None], mid_state, np.arange(num_states)
        ]
        sort_keys = (
            np.take_along_axis(self.ranks, mid_state, axis=2) * num_states + right_ranks
        )
        return (
            Transfers(
                np.minimum(path_scores.min(axis=2) // num_states, INFINITE_COST),
                sort_keys.argsort().argsort(),
            ),
            mid_state,
        )


class Grammar:
    """Grammar-compressed sequences of terminals. Each rule's transfer matrix is computed once, bottom-up.

    A rule's audit trail between two states is stored as a rope: the trails of its two symbols, concatenated at the
    intermediate state recorded in ``middles``.
    """

    def __init__(self, terminals: Transfers, symbols: np.ndarray, offsets: np.ndarray):
        self.first_rule = num_symbols = len(terminals.costs)
        rounds, self.roots = re_pair(symbols, offsets, num_symbols)
        self.parts = np.concatenate([np.zeros((num_symbols, 2), np.int64), *rounds])
        padding = (0, len(self.parts) - num_symbols), (0, 0), (0, 0)
        self.transfers = Transfers(
            *(np.pad(matrices, padding) for matrices in terminals)
        )
        self.middles = np.zeros(self.transfers.costs.shape, np.int8)
        for rules in rounds:
            rule_ids = slice(num_symbols, num_symbols + len(rules))
            num_symbols = num_symbols + len(rules)
            left, right = map(self.transfers.take, rules.T)
            (
                self.transfers.costs[rule_ids],
                self.transfers.ranks[rule_ids],
            ), self.middles[rule_ids] = left.then(right)

    def wholes(self) -> Transfers:
        """Return the transfer matrix of each full sequence."""
        return self.transfers.take(self.roots)

    def states_along(
        self, start_states: np.ndarray, end_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the rules and return the states before and after each terminal on each sequence's best path."""
        symbols, before, after = self.roots, start_states, end_states
        while (is_rule := symbols >= self.first_rule).any():
            rules = symbols[is_rule]
            left = lengths_to_offsets(1 + is_rule)[:-1][is_rule]
            mid_state = self.middles[rules, before[is_rule], after[is_rule]]
            symbols, before, after = (
                values.repeat(1 + is_rule) for values in (symbols, before, after)
            )
            symbols[left], symbols[left + 1] = self.parts[rules].T
            after[left] = before[left + 1] = mid_state
        return before, after
