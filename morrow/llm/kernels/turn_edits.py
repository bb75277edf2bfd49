"""Minimum-cost edits that enforce role alternation: an optional system turn, then pairs of user and assistant turns."""

from dataclasses import astuple, dataclass
from itertools import product

import numpy as np

from morrow.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from morrow.llm.kernels.grammar import INFINITE_COST, Transfers

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Each row is encoded as the symbol role + len(ROLES) * condition.
OTHER_ROLE, SYSTEM, USER, ASSISTANT = ROLES = range(4)
SOUND, TRUNCATED, UNUSABLE = CONDITIONS = range(3)
# Sentinel exit state: the conversation ends here, in the state with the lowest total cost including closing turns.
END = -1

_TRANSITIONS = {
    (START, SYSTEM): AFTER_SYSTEM,
    (START, USER): AFTER_USER,
    (AFTER_SYSTEM, USER): AFTER_USER,
    (AFTER_USER, ASSISTANT): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, USER): AFTER_USER,
}
# Indexed by state: the role an edit assigns to the next turn, and the turns needed to complete the conversation.
_EXPECTED_ROLE = USER, USER, ASSISTANT, USER
_MISSING_FINAL_ROLES = (), (USER, ASSISTANT), (ASSISTANT,), ()
# A third consecutive insert would only return to the state reached after the first.
_MAX_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; ``truncated`` is a penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                f"no cost may be negative, and inserting must cost something, got {self}"
            )


class TurnEdits:
    """Lookup table of the cheapest edit script per symbol and state pair: any inserts, then Keep, Rerole or Delete."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        shape = (len(CONDITIONS) * len(ROLES), len(STATES), len(STATES))
        scripts = [
            self._cheapest(*case) for case in product(CONDITIONS, ROLES, STATES, STATES)
        ]
        script_costs, audits, roles = map(list, zip(*scripts))
        self.terminals = Transfers(
            np.reshape(script_costs, shape),
            np.reshape(audits, shape).argsort().argsort(),
        )
        self.closing_costs = costs.insert * np.array(
            [len(missing) for missing in _MISSING_FINAL_ROLES]
        )
        # Concatenate the audit strings of all edit scripts, followed by those that close a conversation from each state.
        self.first_closing = len(scripts)
        audits = audits + ["I" * len(missing) for missing in _MISSING_FINAL_ROLES]
        self.starts = lengths_to_offsets(list(map(len, audits)))
        self.letters = np.frombuffer("".join(audits).encode(), "S1")
        self.roles = np.array(
            [
                role
                for script_roles in (*roles, *_MISSING_FINAL_ROLES)
                for role in script_roles
            ],
            np.int32,
        )

    def exits(
        self, transfers: Transfers, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> np.ndarray:
        """Return ``exit_states`` with each ``END`` replaced by the state with the lowest cost including closing turns."""
        costs, ranks = (
            matrices[np.arange(len(entry_states)), entry_states]
            for matrices in transfers
        )
        return np.where(
            exit_states == END,
            ((costs + self.closing_costs) * len(STATES) + ranks).argmin(axis=1),
            exit_states,
        )

    def spell(
        self,
        symbols: np.ndarray,
        entry_states: np.ndarray,
        exit_states: np.ndarray,
        offsets: np.ndarray,
        closing_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each edit's operation code, assigned role and row position in its sequence, plus per-sequence offsets."""
        script_ids = np.ravel_multi_index(
            (symbols, entry_states, exit_states), self.terminals.costs.shape
        )
        script_ids = np.insert(
            script_ids, offsets[1:], self.first_closing + closing_states
        )
        lengths = self.starts[script_ids + 1] - self.starts[script_ids]
        offsets = offsets + np.arange(len(offsets))
        edit_ids = concat_ranges(self.starts[script_ids], lengths)
        positions = (
            np.arange(len(script_ids)) - offsets[offsets_to_segment_ids(offsets)]
        )
        return (
            self.letters[edit_ids],
            self.roles[edit_ids],
            positions.repeat(lengths),
            lengths_to_offsets(lengths)[offsets],
        )

    def _cheapest(
        self, condition: int, role: int, state: int, target_state: int
    ) -> tuple[int, str, tuple[int, ...]]:
        """Return the cheapest edit script as its cost, its audit string, and the role each edit assigns, if any."""
        costs, inserted_roles, candidates = self.costs, (), [(INFINITE_COST, "", ())]
        penalty = costs.truncated * (condition == TRUNCATED)
        for num_inserts in range(_MAX_INSERTS + 1):
            expected_role = _EXPECTED_ROLE[state]
            edits = [("D", costs.delete, state, OTHER_ROLE)]
            if condition != UNUSABLE:
                edits.append(
                    ("K", penalty, _TRANSITIONS.get((state, role)), OTHER_ROLE)
                )
                edits.append(
                    (
                        "R",
                        penalty + costs.rerole,
                        _TRANSITIONS[state, expected_role],
                        expected_role,
                    )
                )
            candidates += [
                (
                    num_inserts * costs.insert + cost,
                    "I" * num_inserts + op_code,
                    (*inserted_roles, assigned_role),
                )
                for op_code, cost, next_state, assigned_role in edits
                if next_state == target_state
            ]
            state, inserted_roles = _TRANSITIONS[state, expected_role], (
                *inserted_roles,
                expected_role,
            )
        return min(candidates)
