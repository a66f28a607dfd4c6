"""Memory cleanup for Python workers. Spark reuses them, so retained memory affects later stages."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
