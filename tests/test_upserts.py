from __future__ import annotations

from pathlib import Path

import pytest
from tasteloom.sources import keyed
from tasteloom.sources.keyed import UpsertTable
from tasteloom.sources.store import VersionedTable
from tests import tables
from tests.frames import to_sorted_tuples


def write_single_delivery(data_dir, delivery_id: int) -> str:
    edge_cases = tables.edge_case_tables()
    return tables.write_tables(
        data_dir,
        **{
            **edge_cases,
            "file_lines": [
                line for line in edge_cases["file_lines"] if line[1] == delivery_id
            ],
        },
    )


def write_delivery_file(
    root: Path, delivery: str, file_name: str, *lines: bytes
) -> str:
    """Write a raw delivery file under ``root``, seeding a new root with all edge-case tables except ``file_lines``."""
    if not root.exists():
        tables.write_tables(
            root,
            **{
                name: rows
                for name, rows in tables.edge_case_tables().items()
                if name != "file_lines"
            },
        )
    (root / delivery).mkdir()
    (root / delivery / file_name).write_bytes(b"\n".join(lines))
    return str(root)


def make_member_lines(*members_and_cities: bytes) -> list[bytes]:
    return [
        tables.MEMBERS_HEADER,
        *(line + b",30,male,7,20100101,20200101" for line in members_and_cities),
    ]


def test_compaction_merges_only_delta_layers_until_they_exceed_base_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(keyed, "LAYERS_PER_COMPACTION", 2)
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 30)
    table = UpsertTable(output.table("numbers"), ["id"], "id BIGINT, mark INT")
    for batch_id, num_keys in enumerate([100, 1, 1]):
        table.upsert(spark.range(num_keys).selectExpr("id", f"{batch_id} AS mark"))
    assert table.notes()["layers"] == [[1, 100, 4, []], [3, 1, 1, []]]
    assert to_sorted_tuples(table.read()) == [
        (0, 2),
        *((key, 0) for key in range(1, 100)),
    ]

    table.upsert(spark.range(90, 210).selectExpr("id", "3 AS mark"))
    assert table.notes()["layers"] == [[4, 210, 8, []]]
    assert to_sorted_tuples(table.read(spark.range(0, 300, 70))) == [
        (0, 2),
        (70, 0),
        (140, 3),
    ]
