"""Utilities for releasing a Python worker's unused memory to the operating system.

Spark reuses workers between tasks, and their allocators retain freed memory. An idle worker would
otherwise hold the peak memory of its largest task, which counts against the executor's limit.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release unused pages from Arrow's memory pool and, where supported, the libc allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a batch generator to call `release_memory` once it finishes and its locals are freed."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator:
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper
