from __future__ import annotations

import gc
import sys
import weakref
from types import ModuleType

import pytest

from tasteloom.models.blocks import freeze_worker_gc


@pytest.fixture(autouse=True)
def settled():
    freeze_worker_gc()
    yield
    gc.unfreeze()


def test_freezes_modules_imported_after_initial_freeze(monkeypatch):
    late_module = ModuleType("late")
    monkeypatch.setitem(sys.modules, "late", late_module)
    freeze_worker_gc()
    assert not any(obj is late_module for obj in gc.get_objects())


def test_reference_cycles_created_after_initial_freeze_are_collected():
    class Cycle:
        def __init__(self):
            self.itself = self

    cycle = Cycle()
    cycle_ref = weakref.ref(cycle)
    freeze_worker_gc()
    del cycle
    gc.collect()
    assert cycle_ref() is None
