"""Garbage collection tuning for Python workers, which are reused across tasks."""

from __future__ import annotations

import gc
import sys
from functools import lru_cache


def exclude_imports_from_gc() -> None:
    """Exclude this worker's imports from the garbage collection that runs after every task.

    Scanning NumPy, Arrow and pandas objects takes longer than running a short task.
    """
    _freeze_gc(len(sys.modules))


@lru_cache(maxsize=1)
def _freeze_gc(module_count: int) -> None:
    gc.collect()
    gc.freeze()
