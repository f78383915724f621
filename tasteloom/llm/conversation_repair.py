"""Detects faults in conversations and repairs their structure with minimum-cost edits.

Turns are numbered and compared without their texts, then split into pieces of bounded length, which tasks parse
with ``repair_grammar``. For a long conversation, the chart cells of its pieces become the terminals of a parse one
level up, recursively up to the root; a top-down pass then assigns each piece the nonterminal it must derive. As a
result, no task has to hold a whole conversation, and texts are shuffled only once, to be joined to the final edits.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    isnull,
    left,
    length,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tasteloom.llm.repair_grammar import (
    END,
    MUST_GO,
    OTHER_ROLE,
    ROLE_INITIALS,
    START_SYMBOL,
    Cell,
    Chart,
    EditCosts,
    replay_edits,
)
from tasteloom.operators.joins import lookup
from tasteloom.operators.ordering import with_row_number
from tasteloom.session import Store, materialize, scratch

WHITESPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = [".", "!", "?"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
SORT_PREFIX_LENGTH = 48

# A nonterminal is an array of two stages. A cell is serialized as (nonterminal, cost) entries, sorted by audit string.
GOAL_TYPE = pa.list_(pa.int32())
PACKED_CELL_TYPE = pa.list_(pa.struct({"goal": GOAL_TYPE, "cost": pa.int64()}))
EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "place": pa.int32(),
            "edit": pa.string(),
            "role": pa.string(),
            "cost": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class ConversationRepair:
    """Computes repair edits. Each parse covers at most ``turns_per_piece`` turns or ``pieces_per_parse`` cells."""

    costs: EditCosts = EditCosts()
    turns_per_piece: int = 1024
    pieces_per_parse: int = 256

    def __post_init__(self) -> None:
        if self.turns_per_piece < 1 or self.pieces_per_parse < 2:
            raise ValueError(
                "a piece needs at least one turn, and a parse at least two pieces"
            )

    def edits(self, turns: DataFrame) -> DataFrame:
        """Return the edit script for ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

        The result has one row per distinct input row and one per inserted turn, ordered within a conversation by
        ``step``. ``edit`` is K(eep), R(erole), D(elete) or I(nsert); ties in cost go to the lexicographically
        smallest edit sequence. ``role`` and ``text`` are the repaired values, and ``old_role`` is the original role.
        ``fault`` is the first match among 'blank', 'duplicate' (same role and text as an earlier turn) and
        'truncated' (no sentence terminator at the end); the first two are always deleted. ``out_of_order`` flags an
        invalid transition from the previous original role. ``copies`` counts identical input rows: all but the first
        are deleted immediately after it, and ``cost`` includes those deletions.

        Null turn numbers sort first. Rows with the same turn number sort by role, then by the first
        ``SORT_PREFIX_LENGTH`` characters of the text, then by a digest. A null role or text is treated as empty, and
        only the first letter of a role is significant. Rows with a null ``conv_id`` form one conversation. Other
        columns are ignored, and empty input returns no rows.
        """
        keyed = _with_row_key(turns)
        with scratch(turns.sparkSession) as store:
            pieces = store(
                self._pieces(_with_faults(_deduplicate_and_number_turns(keyed, store)))
            )
            multi_piece = pieces.where("piece > 0 OR NOT is_last")
            goals = self._goals(
                multi_piece.withColumn("cell", self._cell_of_turns()), store
            )
            edited = _with_goals(pieces, goals).withColumn(
                "edits", self._edits_of_turns()
            )
            # A piece has at most three edits per turn.
            steps = f"""transform(edits, (edit, nth) -> struct(piece * {3 * self.turns_per_piece} + nth AS step,
                                                               edit AS chosen, get(turns, edit.place) AS found))"""
            edit_script = materialize(
                edited.selectExpr("conversation.conv_id", f"inline({steps})")
            )
        texts = keyed.groupBy("row").agg(first("text").alias("text"))
        inserted = edit_script.where("chosen.edit = 'I'").withColumn("text", lit(""))
        original = (
            edit_script.where("chosen.edit <> 'I'")
            .withColumn("row", col("found.row"))
            .join(texts, "row")
        )
        return (
            original.drop("row")
            .unionByName(inserted)
            .selectExpr(
                "conv_id",
                "step",
                "chosen.edit",
                "found.row.turn",
                "coalesce(chosen.role, found.role) AS role",
                "text",
                "found.role AS old_role",
                "found.fault",
                "found.out_of_order IS TRUE AS out_of_order",
                "coalesce(found.copies, 0) AS copies",
                f"chosen.cost + {self.costs.delete} * coalesce(found.copies - 1, 0) AS cost",
            )
        )

    def _pieces(self, turns: DataFrame) -> DataFrame:
        """Return one row per ``piece``, with its sorted ``turns`` and their terminals concatenated as ``span``."""
        fields = struct(
            "position", "terminal", "row", "role", "fault", "out_of_order", "copies"
        )
        piece = expr(f"(position - 1) DIV {self.turns_per_piece} AS piece")
        pieces = turns.groupBy("conversation", piece).agg(
            sort_array(collect_list(fields)).alias("turns")
        )
        span = array_join("turns.terminal", "")
        return pieces.withColumns({"span": span, "is_last": span.endswith(END)})

    def _goals(self, spans: DataFrame, store: Store) -> DataFrame | None:
        """Recursively compute the ``goal`` nonterminal of each span, or return None if there are no spans.

        ``spans`` must contain every piece of its conversations, each with its ``cell``.
        """
        if spans.isEmpty():
            return None
        parent = expr(f"piece DIV {self.pieces_per_parse} AS parent")
        cells = expr("sort_array(collect_list(struct(piece, cell))).cell AS cells")
        parents = spans.groupBy("conversation", parent).agg(
            cells, F.max("is_last").alias("is_last")
        )
        parents = store(parents.withColumnRenamed("parent", "piece"))
        multi_piece = parents.where("piece > 0 OR NOT is_last").withColumn(
            "cell", _merge_cells_udf()
        )
        assigned = _with_goals(parents, self._goals(multi_piece, store))
        assigned = assigned.select(
            "conversation",
            "piece",
            posexplode(_assign_goals_udf()).alias("nth", "goal"),
        )
        return store(
            assigned.selectExpr(
                "conversation",
                f"piece * {self.pieces_per_parse} + nth AS piece",
                "goal",
            )
        )

    def _cell_of_turns(self) -> Column:
        terminals = self.costs.terminal_cells()

        def parse(spans: pa.Array) -> pa.Array:
            chart = Chart(terminals)
            return pa.array(
                [_pack_cell(chart.parse(span)) for span in spans.to_pylist()],
                PACKED_CELL_TYPE,
            )

        return arrow_udf(parse, from_arrow_type(PACKED_CELL_TYPE))("span")

    def _edits_of_turns(self) -> Column:
        costs = self.costs
        terminals = self.costs.terminal_cells()

        def compute_edits(span: str, goal: list[int], chart: Chart) -> list[tuple]:
            _, audit = chart.parse(span)[tuple(goal)]
            return [
                (
                    index,
                    edit,
                    role,
                    costs.of_edit(edit, edit != "I" and span[index].isupper()),
                )
                for index, edit, role in replay_edits(span, audit, goal[0])
            ]

        def parse(spans: pa.Array, goals: pa.Array) -> pa.Array:
            chart = Chart(terminals)
            return pa.array(
                [
                    compute_edits(*piece, chart)
                    for piece in zip(spans.to_pylist(), goals.to_pylist())
                ],
                EDITS_TYPE,
            )

        return arrow_udf(parse, from_arrow_type(EDITS_TYPE)).asNondeterministic()(
            "span", "goal"
        )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations: ``conv_id``, ``turn`` renumbered from 0, ``role`` and ``text``."""
    retained = edits.where("edit <> 'D'").select("conv_id", "step", "role", "text")
    return with_row_number(retained, ["conv_id"], ["step"]).selectExpr(
        "conv_id", "position - 1 AS turn", "role", "text"
    )


def build_fault_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation: turn number gaps, row counts by fault, invalid role transitions and repair cost."""
    extra_copies = "greatest(copies - 1, 0)"
    return edits.groupBy("conv_id").agg(
        expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps"),
        expr("sum(IF(fault = 'blank', copies, 0)) AS blank"),
        expr(
            f"sum(IF(fault = 'blank', 0, {extra_copies})) + count_if(fault = 'duplicate') AS duplicate"
        ),
        expr("count_if(fault = 'truncated') AS truncated"),
        expr(f"sum({extra_copies}) + count_if(out_of_order) AS illegal"),
        expr("sum(cost) AS cost"),
    )


def _with_row_key(turns: DataFrame) -> DataFrame:
    """Return ``role``, ``text`` and a ``row`` key shared by identical rows. The struct key is null-safe in joins."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    digest = unhex(
        sha2(concat(length(role).cast("string"), lit(":"), role, text), 256)
    ).alias("said")
    return turns.select(
        struct("conv_id", col("turn").cast("long").alias("turn"), digest).alias("row"),
        role,
        text,
    )


def _deduplicate_and_number_turns(df: DataFrame, store: Store) -> DataFrame:
    """Deduplicate rows and drop their texts, adding the ``copies`` count and the ``position`` in the conversation."""
    prefix = left("text", lit(SORT_PREFIX_LENGTH)).alias("opening")
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1)).alias("ending")
    distinct = store(
        df.groupBy("row", "role", prefix, last_char).agg(count("*").alias("copies"))
    )
    numbered = with_row_number(
        distinct,
        ["row.conv_id"],
        ["row.turn", "role", "opening", "row.said"],
        stored=True,
    )
    return store(
        numbered.drop("opening").withColumn("conversation", struct("row.conv_id"))
    )


def _with_faults(numbered: DataFrame) -> DataFrame:
    """Add ``fault``, ``out_of_order`` and ``terminal``, and append an end marker row to each conversation."""
    turns = numbered.withColumns(
        {"said": col("row.said"), "initial": left("role", lit(1))}
    )
    occurrences = turns.groupBy("conversation", "said").agg(
        F.min("position").alias("earliest"), count("*").alias("times")
    )
    turns = lookup(turns, occurrences.where("times > 1"), ["conversation", "said"])
    previous = numbered.selectExpr(
        "conversation", "position + 1 AS position", "left(role, 1) AS initial_before"
    )

    last_char = col("ending")
    initial = col("initial")
    fault = when(last_char == "", "blank").when(
        col("position") > col("earliest"), "duplicate"
    )
    fault = fault.when(~last_char.isin(SENTENCE_TERMINATORS), "truncated")
    role_code = when(initial.isin(*ROLE_INITIALS), initial).otherwise(OTHER_ROLE)
    terminal = (
        when(isnull("row"), END)
        .when(isnull(fault), role_code)
        .when(fault == "truncated", upper(role_code))
    )
    return turns.join(previous, ["conversation", "position"], "full").withColumns(
        {
            "fault": fault,
            "out_of_order": ~concat("initial_before", initial).isin(
                VALID_ROLE_TRANSITIONS
            ),
            "terminal": terminal.otherwise(MUST_GO),
        }
    )


def _with_goals(spans: DataFrame, goals: DataFrame | None) -> DataFrame:
    """Join ``goals`` to ``spans``. An unmatched span is a whole conversation and defaults to the start symbol."""
    start_symbol = lit(list(START_SYMBOL))
    if goals is None:
        return spans.withColumn("goal", start_symbol)
    return spans.join(goals, ["conversation", "piece"], "left").withColumn(
        "goal", coalesce("goal", start_symbol)
    )


def _pack_cell(cell: Cell) -> list[tuple]:
    return [
        (goal, cost)
        for goal, (cost, _) in sorted(cell.items(), key=lambda entry: entry[1][1])
    ]


def _parse_packed_cells(cells: list[list[dict]]) -> Cell:
    """Merge adjacent packed cells into one. Its audit strings have one character per child: that child's audit rank."""
    terminals = {
        chr(index): {
            tuple(entry["goal"]): (entry["cost"], chr(rank))
            for rank, entry in enumerate(cell)
        }
        for index, cell in enumerate(cells)
    }
    return Chart(terminals).parse("".join(terminals))


def _merge_cells_udf() -> Column:
    def parse(cell_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_cell(_parse_packed_cells(cells.as_py())) for cells in cell_lists],
            PACKED_CELL_TYPE,
        )

    return arrow_udf(parse, from_arrow_type(PACKED_CELL_TYPE))("cells")


def _assign_goals_udf() -> Column:
    def get_child_goals(cells: list[list[dict]], goal: list[int]) -> list[list[int]]:
        return [
            cell[ord(rank)]["goal"]
            for cell, rank in zip(cells, _parse_packed_cells(cells)[tuple(goal)][1])
        ]

    def parse(cell_lists: pa.Array, goals: pa.Array) -> pa.Array:
        return pa.array(
            [
                get_child_goals(cells.as_py(), goal.as_py())
                for cells, goal in zip(cell_lists, goals)
            ],
            pa.list_(GOAL_TYPE),
        )

    return arrow_udf(parse, from_arrow_type(pa.list_(GOAL_TYPE))).asNondeterministic()(
        "cells", "goal"
    )
