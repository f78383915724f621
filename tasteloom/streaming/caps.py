"""Limit plays per member using keyed state, so each micro-batch reads state only for the members it contains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, StructField, StructType


def cap_plays_per_member(stream_df: DataFrame, limit: int) -> DataFrame:
    """Emit plays that rank in their member's first ``limit`` by ``row_id`` on arrival, adding a ``slot`` column.

    Each play takes a free slot or the slot of the play it evicts. A table keyed by member and slot therefore holds
    only the capped plays, and a late play upserts a single row. The state stores the ``row_id`` in each slot.
    """

    def assign_slots(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        slot_row_ids = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        candidates = None
        for plays in batches:
            candidates = (
                plays
                if candidates is None
                else pd.concat([candidates, plays]).nsmallest(limit, "row_id")
            )
        row_ids, first_indices = np.unique(
            np.append(slot_row_ids, candidates["row_id"]), return_index=True
        )
        row_ids = row_ids[:limit]
        first_indices = first_indices[:limit]

        new_plays = candidates.iloc[
            first_indices[first_indices >= len(slot_row_ids)] - len(slot_row_ids)
        ]
        if len(new_plays):
            slots = np.append(
                np.flatnonzero(slot_row_ids > row_ids[-1]),
                np.arange(len(slot_row_ids), len(row_ids)),
            )
            slot_row_ids = np.resize(slot_row_ids, len(row_ids))
            slot_row_ids[slots] = new_plays["row_id"]
            state.update((slot_row_ids.tobytes(),))
            yield new_plays.assign(slot=slots)

    schema = StructType([*stream_df.schema, StructField("slot", IntegerType())])
    by_member = stream_df.groupBy("msno")
    return by_member.applyInPandasWithState(
        assign_slots, schema, "row_ids BINARY", "update", GroupStateTimeout.NoTimeout
    )
