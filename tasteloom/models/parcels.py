"""Exchange of embedding vectors and their updates between shards and training blocks.

Tokens are partitioned into shards, each holding its tokens' input and output vectors. A shard serializes the replicas
a block needs into a few binary messages, which Spark shuffles as opaque bytes. The block replies with update messages,
which the shard sums. This avoids joining, sorting or aggregating replicas as individual Spark rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tasteloom.functions.arrays import to_list_array, to_matrix
from tasteloom.models.blocks import VECTOR_KEY, LocalVectors

VECTORS_PER_MESSAGE = 1024
MESSAGE_SCHEMA = "to INT, sender INT, packed BINARY"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"to": pa.int32(), "sender": pa.int32(), "packed": pa.binary()}
)


class VectorShard:
    """One shard loaded in a task. A vector's ``slot`` is its row index: inputs first, then outputs, each sorted by id."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by([(key, "ascending") for key in VECTOR_KEY])
        self.keys = vectors.select(VECTOR_KEY)
        self.values = to_matrix(vectors["vec"])
        self.number, self.size = vectors["shard"][0].as_py(), self.values.shape[1]

    def copies(self, requests: pa.Table) -> pa.Table:
        """Build messages with each requested token's output vector, plus its input vector where ``occurs`` is true."""
        ids = self.keys["id"].to_numpy()[: len(self.keys) // 2]
        input_idx = np.flatnonzero(requests["occurs"].to_numpy())
        request_idx = np.append(input_idx, np.arange(len(requests)))
        replicas = np.empty(len(request_idx), _replica_dtype(self.size))
        for name in ("id", "times", "log_odds"):
            replicas[name] = requests[name].to_numpy()[request_idx]
        replicas["side"] = np.arange(len(request_idx)) >= len(input_idx)
        replicas["slot"] = np.searchsorted(ids, replicas["id"]) + np.where(
            replicas["side"], len(ids), 0
        )
        replicas["vec"] = self.values[replicas["slot"]]
        return _pack_messages(
            replicas, requests["block"].to_numpy()[request_idx], self.number
        )

    def summed(self, messages: pa.Table) -> pa.Table:
        """Pre-aggregate updates into messages addressed to this shard, with sender -1 so they are summed first."""
        return _pack_messages(
            self._totals(messages), np.full(len(self.values), self.number), -1
        )

    def stepped(self, messages: pa.Table, longest_move: float) -> pa.Table:
        """Apply the summed updates and return ``(side, id, vec)``.

        Each update is divided by its weight if that exceeds 1, and its norm is clipped to ``longest_move``.
        """
        totals = self._totals(messages)
        norms = np.sqrt(np.square(totals["change"]).sum(axis=1, dtype=float))
        divisors = np.maximum(totals["weight"], norms / longest_move).clip(1)
        updated = (self.values + totals["change"] / divisors[:, None]).astype(
            np.float32
        )
        return self.keys.append_column("vec", to_list_array(updated))

    def _totals(self, messages: pa.Table) -> np.ndarray:
        totals = np.zeros(len(self.values), _update_dtype(self.size))
        totals["slot"] = np.arange(len(totals))
        for index in np.argsort(messages["sender"].to_numpy(), kind="stable"):
            updates = np.frombuffer(messages["packed"][index].as_buffer(), totals.dtype)
            for name in ("weight", "change"):
                totals[name][updates["slot"]] += updates[name]
        return totals


class ReceivedVectors:
    """The messages received by one ``block``, deserialized into a ``vectors`` table."""

    def __init__(self, messages: pa.Table, size: int):
        chunks = [
            np.frombuffer(payload.as_buffer(), _replica_dtype(size))
            for payload in messages["packed"]
        ]
        replicas = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in _replica_dtype(size).names
        }
        order = np.lexsort([replicas["id"], replicas["side"]])
        self.block = messages["block"][0].as_py()
        self.size = size
        self.slots = replicas.pop("slot")[order]
        self.senders = (
            messages["sender"].to_numpy().repeat(list(map(len, chunks)))[order]
        )
        sides = pa.array(["input", "output"]).take(replicas["side"])
        self.vectors = pa.table(
            {**replicas, "side": sides, "vec": to_list_array(replicas["vec"])}
        )

    def answer(self, inputs: LocalVectors, outputs: LocalVectors) -> pa.Table:
        """Build messages with each replica's net update, addressed to its source shard."""
        updates = np.empty(len(self.slots), _update_dtype(self.size))
        updates["slot"] = self.slots
        for side_updates, side_vectors in zip(
            np.split(updates, [len(inputs.ids)]), (inputs, outputs)
        ):
            side_updates["change"], side_updates["weight"] = side_vectors.net_steps()
        return _pack_messages(updates, self.senders, self.block)


def _replica_dtype(size: int) -> np.dtype:
    key_fields = [("id", "<i8"), ("side", "<i4"), ("slot", "<i4")]
    return np.dtype(
        [*key_fields, ("times", "<i4"), ("log_odds", "<f4"), ("vec", "<f4", (size,))]
    )


def _update_dtype(size: int) -> np.dtype:
    return np.dtype([("slot", "<i4"), ("weight", "<f8"), ("change", "<f4", (size,))])


def _pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    order = np.argsort(receivers, kind="stable")
    unique_receivers, starts = np.unique(receivers[order], return_index=True)
    messages = [
        {
            "to": receiver,
            "sender": sender,
            "packed": records.take(rows[start : start + VECTORS_PER_MESSAGE]).tobytes(),
        }
        for receiver, rows in zip(
            unique_receivers.tolist(), np.split(order, starts[1:])
        )
        for start in range(0, len(rows), VECTORS_PER_MESSAGE)
    ]
    return pa.Table.from_pylist(messages, MESSAGE_ARROW_SCHEMA)
