"""Weighted sampling with replacement from a table of any size, using one alias table per shard.

A request's draws are first split across shards in proportion to shard weight. Each shard then samples in constant
time per draw (Walker 1977). The two stages reproduce the distribution of the full table exactly. Only one total per
shard is collected to the driver, and hot shards are replicated across as many tasks as their draws require.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

from tasteloom.session import Store

IDS_PER_SHARD = 200_000
DRAWS_PER_TASK = 4_000_000


def build_alias_table(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each equally likely slot's acceptance probability and the alias index to use on rejection.

    Overfull slots fill the underfull ones in order. An overfull slot that becomes underfull is filled by the next one.
    """
    scaled_weights = weights * len(weights) / weights.sum()
    is_underfull = scaled_weights < min(1, scaled_weights.max())
    underfull = np.flatnonzero(is_underfull)
    overfull = np.flatnonzero(~is_underfull)
    cum_deficit = np.append(0, np.cumsum(1 - scaled_weights[underfull]))
    cum_surplus = np.cumsum(scaled_weights[overfull] - 1)
    accept_probs = scaled_weights.copy()
    aliases = np.empty(len(scaled_weights), int)
    aliases[underfull] = overfull.take(
        np.searchsorted(cum_surplus, cum_deficit[:-1], "right"), mode="clip"
    )
    aliases[overfull] = np.append(overfull[1:], overfull[-1])
    accept_probs[overfull] = 1 - (
        cum_deficit.take(np.searchsorted(cum_deficit, cum_surplus), mode="clip")
        - cum_surplus
    )
    return accept_probs, aliases


@dataclass(frozen=True)
class NoiseDistribution:
    """A sharded alias table: ``slots`` is ``(shard, id, chance, alias)`` and ``shares`` is each shard's probability."""

    slots: DataFrame
    shares: np.ndarray

    @classmethod
    def of(cls, weighted_ids: DataFrame, store: Store) -> NoiseDistribution:
        """Build the distribution from a materialized table of distinct ``id``s with positive ``weight``s."""
        num_shards = max(1, math.ceil(weighted_ids.count() / IDS_PER_SHARD))
        sharded = weighted_ids.selectExpr(
            f"int(pmod(xxhash64(id), {num_shards})) AS shard", "id", "weight"
        )

        def build_shard_slots(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            accept_probs, aliases = build_alias_table(shard["weight"].to_numpy())
            return shard.append_column("chance", [accept_probs]).append_column(
                "alias", shard["id"].take(aliases)
            )

        schema = "shard INT, id BIGINT, weight DOUBLE, chance DOUBLE, alias BIGINT"
        slots = store(sharded.groupBy("shard").applyInArrow(build_shard_slots, schema))
        weights = np.zeros(num_shards)
        for shard, weight in slots.groupBy("shard").sum("weight").collect():
            weights[shard] = weight
        return cls(slots.drop("weight"), weights / (weights.sum() or 1))

    def draw(self, requests: DataFrame, seed: int) -> DataFrame:
        """Sample ``draws`` ids per integer ``request`` and return ``(request, id, times)``. Deterministic given ``seed``."""
        shard_probs = self.shares
        total_draws = requests.agg(F.sum("draws")).first()[0] or 0
        replica_counts = (
            np.ceil(total_draws * shard_probs / DRAWS_PER_TASK).clip(1).astype(int)
        )
        task_offsets = np.append(0, np.cumsum(replica_counts))

        def split_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                draws = np.random.default_rng([seed, row["request"]]).multinomial(
                    row["draws"], shard_probs
                )
                task_ids = task_offsets[:-1] + row["request"] % replica_counts
                request_ids = np.full(len(draws), row["request"])
                yield pa.record_batch(
                    {
                        "task": task_ids.astype(np.int32),
                        "request": request_ids,
                        "draws": draws,
                    }
                )

        def sample_shard(shard_requests: pa.Table, slots: pa.Table) -> pa.Table:
            slots, results = slots.sort_by("id"), [np.empty((3, 0), np.int64)]
            ids, accept_probs, aliases = (
                slots[name].to_numpy() for name in ("id", "chance", "alias")
            )
            for row in shard_requests.to_pylist():
                rng = np.random.default_rng(
                    [seed, row["request"], 1 + slots["shard"][0].as_py()]
                )
                indices = rng.integers(len(ids), size=row["draws"])
                id_counts = np.unique_counts(
                    np.where(
                        rng.random(len(indices)) < accept_probs[indices],
                        ids[indices],
                        aliases[indices],
                    )
                )
                results.append(np.broadcast_arrays(row["request"], *id_counts))
            return pa.table(
                list(np.concatenate(results, axis=1)), ["request", "id", "times"]
            )

        shard_requests = requests.mapInArrow(
            split_requests, "task INT, request BIGINT, draws BIGINT"
        ).filter("draws > 0")
        slots_with_offsets = self.slots.withColumn(
            "firsts", from_json(lit(str(task_offsets.tolist())), "array<int>")
        )
        task_expr = "explode(sequence(firsts[shard], firsts[shard + 1] - 1)) AS task"
        replicated_slots = slots_with_offsets.selectExpr(task_expr, *self.slots.columns)
        left, right = (
            df.repartitionById(int(task_offsets[-1]), "task").groupBy("task")
            for df in (shard_requests, replicated_slots)
        )
        return left.cogroup(right).applyInArrow(
            sample_shard, "request BIGINT, id BIGINT, times BIGINT"
        )
