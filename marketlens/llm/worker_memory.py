"""What a Python worker remembers between tasks, and when it lets go of it.

Spark hands the same workers to one stage after another. Words that one stage
looks up again and again would stay in memory beside what the next stage needs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa

_forget: dict[str, Callable[[], None]] = {}


def _nothing() -> None:
    """Forget nothing, for work that remembers no words."""


def remember_for(work: str, forget: Callable[[], None] = _nothing) -> None:
    """Keep what this worker remembers for ``work``, to be dropped by ``forget``, and drop everything else."""
    others = [other for other in _forget if other != work]
    for other in others:
        _forget.pop(other)()
    _forget[work] = forget
    if others:
        pa.default_memory_pool().release_unused()
        # The C library keeps what is freed between pieces still in use, unless it is asked to hand it back.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)
