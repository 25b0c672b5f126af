"""Give memory back between tasks.

Python workers live on from task to task and from stage to stage. What a task has
freed stays with the allocators of its worker unless they are asked to return it, so
without that, an executor's memory grows to the sum of the largest tasks of all stages.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the operating system, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy[T](run: Callable[[Iterable], Iterator[T]]) -> Callable[[Iterable], Iterator[T]]:
    """`run`, a function over the batches of a task, giving memory back at its end."""

    @wraps(run)
    def tidied(batches: Iterable) -> Iterator[T]:
        try:
            yield from run(batches)
        finally:
            give_back()

    return tidied
