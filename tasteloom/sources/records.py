"""Reassemble multiline CSV records, whose quoted fields contain line breaks, across file split boundaries.

A task that starts mid-file cannot know whether it is inside quotes. However, each line either sets the quote state
regardless of its previous value, toggles it, or leaves it unchanged, and the same holds for any run of lines. Each
split can therefore be summarized by two flags. A prefix scan over a file's splits gives each split's initial state,
and the same scan within a split gives each line's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, concat, expr, lit

from tasteloom.operators.joins import lookup
from tasteloom.session import materialize, scratch

# A quote left open for this many lines is treated as corrupt data. Those lines form one record, which every
# format rejects, and each following line becomes its own record until the quote closes.
LINES_PER_RECORD = 131_072

FILE_KEY = ["delivery_id", "file_name"]
SPLIT_KEY = [*FILE_KEY, "split"]

# Match a line that ends inside a quoted field. Only a quote at the start of a field opens a quoted field.
_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Merge rows of ``SPLIT_KEY``, ``line_no`` and ``content`` into one row per record, numbered by its first line."""
    text = col("content").cast("string")
    open_if_outside = text.rlike(_UNCLOSED_QUOTE_PATTERN)
    open_if_inside = concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN)
    with scratch(lines.sparkSession) as store:
        lines = store(
            lines.withColumns(
                {
                    "sets": open_if_outside == open_if_inside,
                    "flips": open_if_outside.cast("int"),
                }
            )
        )
        split_states = _with_quote_state(
            _summarize_splits(lines).withColumn("entry", lit(0)), FILE_KEY, "split"
        )
        lines_with_entry_state = lookup(
            lines, split_states.selectExpr(*SPLIT_KEY, "inside AS entry"), SPLIT_KEY
        )
        record_start = F.max(expr("IF(inside = 0, line_no, NULL)")).over(
            _cumulative_window(SPLIT_KEY, "line_no", Window.currentRow)
        )
        annotated_lines = materialize(
            _with_quote_state(lines_with_entry_state, SPLIT_KEY, "line_no").withColumn(
                "first", record_start
            )
        )

    last_starts = annotated_lines.groupBy(SPLIT_KEY).agg(F.max("first").alias("first"))
    carried_starts = last_starts.select(
        *SPLIT_KEY,
        F.max("first").over(_cumulative_window(FILE_KEY, "split", -1)).alias("carried"),
    )
    fragments = lookup(
        annotated_lines.filter("inside + flips > 0"), carried_starts, SPLIT_KEY
    )
    fragments = fragments.withColumn("first", coalesce("first", "carried"))
    record_line_no = expr(
        f"IF(line_no - first < {LINES_PER_RECORD}, first, line_no) AS line_no"
    )
    concat_lines_sql = "binary(array_join(sort_array(collect_list(struct(line_no, string(content) AS text))).text, chr(10)))"
    multiline_records = fragments.groupBy(*FILE_KEY, record_line_no).agg(
        expr(concat_lines_sql).alias("content")
    )
    return (
        annotated_lines.filter("inside + flips = 0")
        .select(multiline_records.columns)
        .union(multiline_records)
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return, per split, whether any line ``sets`` the state and the parity of ``flips`` from the last such line on."""
    last_set = lines.groupBy(SPLIT_KEY).agg(
        expr("max(IF(sets, line_no, 0)) AS last_set")
    )
    trailing_lines = lookup(lines, last_set, SPLIT_KEY).filter("line_no >= last_set")
    return trailing_lines.groupBy(SPLIT_KEY).agg(
        F.max("sets").alias("sets"), bit_xor("flips").alias("flips")
    )


def _with_quote_state(
    transitions: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``inside``, which is 1 if a row starts inside quotes: the parity of flips since the state was last set."""
    preceding_window = _cumulative_window(keys, order_by, -1)
    with_flip_count = transitions.withColumn(
        "flipped", coalesce(F.sum("flips").over(preceding_window), lit(0))
    )
    flips_before_last_set = coalesce(
        F.max(expr("IF(sets, flipped, NULL)")).over(preceding_window), -col("entry")
    )
    return with_flip_count.withColumn(
        "inside", (col("flipped") - flips_before_last_set) % 2
    ).drop("flipped", "entry")


def _cumulative_window(
    keys: Sequence[Column | str], order_by: str, frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
