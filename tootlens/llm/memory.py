"""Keep Python workers small between tasks."""

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Give memory that this process has freed back to the system.

    Python workers live on after a task, next to an executor that needs the
    memory.  The C library keeps what was freed for later use unless it is
    told to trim; one without that function is left alone.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
