"""Finds the minimum-cost edits that give a conversation a valid role order, using weighted CYK parsing.

A valid conversation is either empty, or an optional system turn followed by complete user/assistant exchanges.
The grammar is in Chomsky normal form. Nonterminal ``(p, r)`` derives the spans of turns that take a conversation
from stage ``p`` to stage ``r``, and the binary rules are ``(p, r) -> (p, q) (q, r)``. Terminal rules keep,
re-role or delete one turn, and are closed under insertions before that turn.

A cell maps each nonterminal of a span to its minimum ``(cost, edits)``. The edit script has one letter per edit:
Keep, Rerole, Delete or Insert. No script for a span is a prefix of another, since each ends with the span's last
turn. The minimal script of a span is therefore the concatenation of the minimal scripts of its parts, so ties
can be broken cell by cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

OPEN, PROMPTED, ASKED, ANSWERED, CLOSED = STAGES = range(5)

# Maps (current stage, role initial) to the next stage.
STAGE_TRANSITIONS = {
    (OPEN, "s"): PROMPTED,
    (OPEN, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# The role assigned to an inserted or re-roled turn in each stage.
EXPECTED_ROLE = {OPEN: "user", PROMPTED: "user", ASKED: "assistant", ANSWERED: "user"}

# A turn's terminal is its role's initial, in upper case if its text is truncated.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
MUST_GO = "-"
END = "$"

Nonterminal = tuple[int, int]
Cell = dict[Nonterminal, tuple[int, str]]

START_SYMBOL = OPEN, CLOSED
# Binary rules indexed by left child. Each entry is (right child, parent).
RULES = {
    (p, q): [((q, r), (p, r)) for r in STAGES if r >= min(q, ASKED)]
    for p, q in product(STAGES, repeat=2)
}

CHART_WIDTH = 12
MAX_CACHED_CELLS = 20_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for each truncated turn not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "edits must have positive costs, and truncation no negative one"
            )

    def of_edit(self, edit: str, is_truncated: bool) -> int:
        penalty = self.truncated if is_truncated else 0
        return {
            "K": penalty,
            "R": self.rerole + penalty,
            "D": self.delete,
            "I": self.insert,
        }[edit]

    def terminal_cells(self) -> dict[str, Cell]:
        """Build the cell for each terminal, including any insertions before it."""
        base_cells = {END: {(stage, CLOSED): (0, "") for stage in (OPEN, ANSWERED)}}
        for terminal in (
            MUST_GO + ROLE_INITIALS + OTHER_ROLE + (ROLE_INITIALS + OTHER_ROLE).upper()
        ):
            cell = base_cells[terminal] = {}
            for stage, edit in product(
                EXPECTED_ROLE, "D" if terminal == MUST_GO else "DKR"
            ):
                if (next_stage := get_next_stage(stage, edit, terminal)) is not None:
                    entry = self.of_edit(edit, terminal.isupper()), edit
                    cell[stage, next_stage] = min(
                        entry, cell.get((stage, next_stage), entry)
                    )
        insertions = self._insertion_closure()
        return {
            terminal: combine_cells(insertions, cell, {})
            for terminal, cell in base_cells.items()
        }

    def _insertion_closure(self) -> Cell:
        """Build the cell for the empty span by applying the rules to single insertions until reaching a fixed point."""
        cell = {(stage, stage): (0, "") for stage in EXPECTED_ROLE}
        cell |= {
            (stage, get_next_stage(stage, "I")): (self.insert, "I")
            for stage in EXPECTED_ROLE
        }
        while (updated := combine_cells(cell, cell, dict(cell))) != cell:
            cell = updated
        return cell


def get_next_stage(stage: int, edit: str, terminal: str = "") -> int | None:
    """Return the stage after applying ``edit``, or None if the turn cannot be kept in the current stage."""
    return (
        stage
        if edit == "D"
        else STAGE_TRANSITIONS.get(
            (stage, terminal.lower() if edit == "K" else EXPECTED_ROLE[stage][0])
        )
    )


def combine_cells(left: Cell, right: Cell, best: Cell) -> Cell:
    """Apply every binary rule to the cells of two adjacent spans, update ``best`` in place with the minima and return it."""
    for left_symbol, (cost, edits) in left.items():
        for right_symbol, parent in RULES[left_symbol]:
            if right_entry := right.get(right_symbol):
                entry = cost + right_entry[0], edits + right_entry[1]
                if parent not in best or entry < best[parent]:
                    best[parent] = entry
    return best


class Chart:
    """Memoised CYK chart. Identical spans of terminals share one cell, even across conversations."""

    def __init__(self, terminals: Mapping[str, Cell]):
        self.terminals = terminals
        self.cells = dict(terminals)

    def parse(self, span: str) -> Cell:
        """Return the cell for a non-empty span.

        Spans up to ``CHART_WIDTH`` are filled bottom-up from all their splits. The rules allow any derivation to
        be split at any position, so a longer span needs only its two halves, which bounds the cubic cost.
        """
        if len(span) > CHART_WIDTH:
            return combine_cells(
                self.parse(span[: len(span) // 2]),
                self.parse(span[len(span) // 2 :]),
                {},
            )
        if span not in self.cells:
            self._fill(span)
        return self.cells[span]

    def _fill(self, full_span: str) -> None:
        if len(self.cells) > len(self.terminals) + MAX_CACHED_CELLS:
            self.cells = dict(self.terminals)
        for length in range(2, len(full_span) + 1):
            for start in range(len(full_span) - length + 1):
                if (span := full_span[start : start + length]) not in self.cells:
                    cell = self.cells[span] = {}
                    for split in range(1, length):
                        combine_cells(
                            self.cells[span[:split]], self.cells[span[split:]], cell
                        )


def replay_edits(
    span: str, edits: str, stage: int
) -> Iterator[tuple[int | None, str, str | None]]:
    """Replay ``edits`` from ``stage``, yielding each edit's turn index (if any), letter and new role (if any)."""
    turn_index = 0
    for edit in edits:
        yield None if edit == "I" else turn_index, edit, (
            EXPECTED_ROLE[stage] if edit in "IR" else None
        )
        stage = get_next_stage(stage, edit, span[turn_index])
        turn_index += edit != "I"
