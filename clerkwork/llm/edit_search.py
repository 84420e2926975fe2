"""Depth-first branch-and-bound search for the minimum-cost edits that make a conversation's roles well formed.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs.
Each row is represented only by its role initial and its fault code.
"""

from array import array
from collections.abc import Iterator
from dataclasses import astuple, dataclass

SOUND = "."
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# State machine over the turns emitted so far. Each state has an expected role and a next state for that role.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
EXPECTED_ROLE = ("u", "u", "a", "u")
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ACCEPTING_STATES = (NOTHING, AFTER_ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; ``truncated`` is a penalty for a truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class EditSearch:
    """Search over ``(rows consumed, state)`` nodes. A node's prefix is the sequence of edits leading to it."""

    def __init__(self, initials: str, faults: str, costs: EditCosts):
        self.initials = initials
        self.faults = faults
        self.costs = costs
        self.rows = len(faults)
        self.bounds = self._suffix_bounds()
        self.expanded = 0

    def cheapest(self) -> tuple[int, str]:
        """Return the minimum ``(cost, audit)``, where the audit is the string of edit codes in order.

        Children are visited in alphabetical order, so the first prefix to reach a node wins all ties, and a
        later one is expanded only if it is cheaper. The initial incumbent is within one insertion and one
        deletion of the root's bound, which limits re-expansions and keeps the work linear in the number of rows.
        """
        incumbent = self._dive()
        best_prefix_cost = [
            array("q", [incumbent[0] + 1]) * (self.rows + 1) for _ in STATES
        ]
        stack, path = [(0, NOTHING, 0, 0, "")], []
        while stack:
            row, state, cost, depth, edit = stack.pop()
            if (
                cost >= best_prefix_cost[state][row]
                or cost + self.lower_bound(row, state) > incumbent[0]
            ):
                continue
            best_prefix_cost[state][row] = cost
            path[depth:] = edit
            self.expanded += 1
            if row == self.rows and state in ACCEPTING_STATES:
                incumbent = min(incumbent, (cost, "".join(path)))
                continue
            for next_edit, edit_cost, next_row, next_state in reversed(
                [*self._edits(row, state)]
            ):
                if (
                    cost + edit_cost + self.lower_bound(next_row, next_state)
                    <= incumbent[0]
                ):
                    stack.append(
                        (next_row, next_state, cost + edit_cost, len(path), next_edit)
                    )
        return incumbent

    def lower_bound(self, row: int, state: int) -> int:
        """Return a lower bound on the remaining cost. In the initial state, keeping a system turn may save one deletion."""
        bound = self.bounds[EXPECTED_ROLE[state]][row]
        return max(0, bound - self.costs.delete) if state == NOTHING else bound

    def _edits(self, row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Yield ``(edit, cost, next_row, next_state)`` for each valid edit, in alphabetical order."""
        if row < self.rows:
            yield DELETE, self.costs.delete, row + 1, state
        yield INSERT, self.costs.insert, row, NEXT_STATE[state]
        if row < self.rows and self.faults[row] in (SOUND, TRUNCATED):
            if self.initials[row] == "s" and state == NOTHING:
                yield KEEP, self._price_as(row, "s"), row + 1, AFTER_SYSTEM
            edit = KEEP if self.initials[row] == EXPECTED_ROLE[state] else REROLE
            yield edit, self._price_as(row, EXPECTED_ROLE[state]), row + 1, NEXT_STATE[
                state
            ]

    def _price_as(self, row: int, initial: str) -> int:
        penalty = self.costs.truncated if self.faults[row] == TRUNCATED else 0
        return penalty if self.initials[row] == initial else penalty + self.costs.rerole

    def _suffix_bounds(self) -> dict[str, array]:
        """Compute the relaxed suffix cost per expected role and row: roles must alternate but may end on either one."""
        bounds = {role: array("q", [0]) * (self.rows + 1) for role in "ua"}
        user_bound, assistant_bound = 0, 0
        for row in reversed(range(self.rows)):
            user_cost = user_bound + self.costs.delete
            assistant_cost = assistant_bound + self.costs.delete
            if self.faults[row] in (SOUND, TRUNCATED):
                user_cost = min(user_cost, self._price_as(row, "u") + assistant_bound)
                assistant_cost = min(
                    assistant_cost, self._price_as(row, "a") + user_bound
                )
            user_bound = bounds["u"][row] = min(
                user_cost, self.costs.insert + assistant_cost
            )
            assistant_bound = bounds["a"][row] = min(
                assistant_cost, self.costs.insert + user_cost
            )
        return bounds

    def _dive(self) -> tuple[int, str]:
        """Find an initial incumbent by greedily taking the edit with the lowest cost plus bound."""
        row, state, cost, path = 0, NOTHING, 0, []
        while row < self.rows or state not in ACCEPTING_STATES:
            edit, edit_cost, row, state = min(
                self._edits(row, state),
                key=lambda step: step[1] + self.bounds[EXPECTED_ROLE[step[3]]][step[2]],
            )
            cost += edit_cost
            path.append(edit)
        return cost, "".join(path)


def iter_written_roles(initials: str, audit: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(row, edit, role initial)`` for each edit that emits a turn.

    An insertion is attributed to the following row, so a trailing insertion's index is one past the last row.
    """
    row, state = 0, NOTHING
    for edit in audit:
        if edit != DELETE:
            initial = initials[row] if edit == KEEP else EXPECTED_ROLE[state]
            yield row, edit, initial
            state = AFTER_SYSTEM if initial == "s" else NEXT_STATE[state]
        row += edit != INSERT
