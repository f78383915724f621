from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tasteloom.llm.conversation_repair import (
    ConversationRepair,
    build_fault_report,
    apply_edits,
)
from tasteloom.llm.repair_grammar import END, START_SYMBOL, Chart, EditCosts
from tasteloom.session import materialize
from tests.llm.conversations import (
    group_by_conversation,
    find_min_cost_repair,
    count_faults,
)

CONFLICTING_COLUMNS = "row said opening ending copies position conversation fault piece span goal edit step cost"

# All chat turns in this file are synthetic test data.
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = ["Hi.", "Why?", "Fine! \t\n", "cut off", "é🙂", "", " \x0b", None, "\x85"]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def random_rows(conv_id: int | None, count: int, rng: random.Random) -> list[tuple]:
    def random_text() -> str | None:
        return rng.choice(TEXTS) if rng.random() < 0.3 else f"{rng.random()}."

    turn_numbers = [None, *range(2 * count)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), random_text())
        for _ in range(count)
    ]


def brute_force_repair(span: str, costs: EditCosts) -> tuple[int, str]:
    def list_edits(terminal: str) -> list[tuple]:
        penalty = costs.truncated * terminal.isupper()
        keep_or_relabel = [
            (penalty, "K", terminal.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        return [(costs.delete, "D", ""), *(keep_or_relabel if terminal != "-" else [])]

    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua")
    ]
    scripts = (
        tuple(zip(*script))
        for script in product(
            insertions,
            *(step for turn in span for step in (list_edits(turn), insertions)),
        )
    )
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(step_costs), "".join(ops))
        for step_costs, ops, roles in scripts
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=3, insert=1, truncated=1)]
)
def test_chart_parser_finds_min_cost_edit_script(costs):
    chart = Chart(costs.terminal_cells())
    spans = [
        "".join(span)
        for length in range(3)
        for span in product("suao-SUA", repeat=length)
    ]
    for span in spans + [
        "".join(random.Random(seed).choices("suao-SUA", k=3)) for seed in range(40)
    ]:
        assert chart.parse(span + END)[START_SYMBOL] == brute_force_repair(
            span, costs
        ), span


@pytest.mark.parametrize(
    "repair",
    [ConversationRepair(), ConversationRepair(turns_per_piece=3, pieces_per_parse=14)],
)
def test_edge_case_and_long_conversations_match_reference_regardless_of_chunking(
    spark, repair
):
    rng = random.Random(0)
    rows = [
        row
        for conv_id in range(150)
        for row in random_rows(conv_id, 1 + conv_id % 12, rng)
    ]
    rows += random_rows(None, 500, rng) + rows[:40] + [(7, 1, "user", "Again.")] * 300
    rows += [
        (900, 0, "user", "long " * 300_000 + "." + " " * 100_000),
        (900, 1, "user", "Reply."),
    ]
    edits_df = materialize(repair.edits(make_turns_df(spark, rows)))
    reports = {
        conv_id: tuple(counts)
        for conv_id, *counts in build_fault_report(edits_df).collect()
    }
    repaired = group_by_conversation(apply_edits(edits_df).collect())
    edit_rows = edits_df.orderBy("step").collect()

    assert reports.keys() == group_by_conversation(rows).keys()
    for conv_id, turns in group_by_conversation(rows).items():
        cost, ops, messages = find_min_cost_repair(turns)
        assert reports[conv_id] == (*count_faults(turns), cost)
        assert (
            "".join(
                row.edit + "D" * (row.copies - 1)
                for row in edit_rows
                if row.conv_id == conv_id
            )
            == ops
        )
        assert repaired.get(conv_id, []) == [
            (turn, *message) for turn, message in enumerate(messages)
        ]


def test_inserts_missing_turns_when_insertion_is_cheapest(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 5, "assistant", "Yes."),
        (1, 6, "user", "Thanks!"),
    ]
    edits_df = ConversationRepair(EditCosts(rerole=9, delete=9, insert=1)).edits(
        make_turns_df(spark, rows)
    )
    assert list(
        map(
            tuple,
            edits_df.orderBy("step")
            .select("edit", "turn", "role", "text", "cost")
            .collect(),
        )
    ) == [
        ("K", 0, "system", "Be brief.", 0),
        ("I", None, "user", "", 1),
        ("K", 5, "assistant", "Yes.", 0),
        ("K", 6, "user", "Thanks!", 0),
        ("I", None, "assistant", "", 1),
    ]


def test_empty_input_produces_no_edits(spark):
    assert build_fault_report(
        ConversationRepair().edits(make_turns_df(spark, []))
    ).isEmpty()
