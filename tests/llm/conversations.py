"""Pure-Python reference implementation of conversation repair, processing one conversation at a time."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def group_by_conversation(rows) -> dict:
    """Map each conversation ID to its sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(grouped)


def find_faults(turns) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns) -> tuple[int, str, tuple]:
    """Return the cost, edit operations and repaired ``(role, text)`` messages of the minimum-cost edit script.

    Uses dynamic programming: scripts are extended turn by turn, keeping only the cheapest one per final role.
    """

    def extend_scripts(scripts, options) -> list:
        best_by_role = {}
        for cost, ops, messages in scripts:
            for added_cost, added_ops, added_messages in options:
                tail = "^" * (not messages) + "".join(
                    role[:1] or "?" for role, _ in messages[-1:] + added_messages
                )
                if all(
                    a + b in ("^s", "^u", "su", "ua", "au") for a, b in pairwise(tail)
                ):
                    script = (
                        cost + added_cost,
                        ops + added_ops,
                        messages + added_messages,
                    )
                    best_by_role[tail[-1]] = min(
                        script, best_by_role.get(tail[-1], script)
                    )
        return list(best_by_role.values())

    user, assistant = ("user", ""), ("assistant", "")
    insertions = [(), (user,), (assistant,), (user, assistant), (assistant, user)]
    scripts = [(0, "", ())]
    for (_, role, text), fault in zip(turns, find_faults(turns)):
        edits, penalty = [(2, "D", ())], 5 * (fault == "truncated")
        if fault in (None, "truncated"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (1 + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        options = [
            (5 * len(inserted) + cost, "I" * len(inserted) + op, inserted + messages)
            for inserted in insertions
            for cost, op, messages in edits
        ]
        scripts = extend_scripts(scripts, options)
    final_scripts = extend_scripts(
        scripts,
        [(5 * len(inserted), "I" * len(inserted), inserted) for inserted in insertions],
    )
    return min(
        script
        for script in final_scripts
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in script[2]))
    )


def count_faults(turns) -> tuple[int, ...]:
    """Count missing turn numbers, blank rows, duplicate rows, truncated rows and invalid role transitions."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
    )
