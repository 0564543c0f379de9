"""Memory of Python workers, which serve one stage after another."""

from __future__ import annotations

import ctypes

import pyarrow as pa

_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def return_memory() -> None:
    """Give what this process has freed back to the system. Spark reuses its
    workers, and the next stage's Java side needs the room."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)
