"""Memory tuning for Python workers that allocate many large, short-lived arrays."""

import numpy as np

# Just under glibc's maximum mmap threshold, the largest allocation it serves from the heap.
LARGE_ALLOCATION_BYTES = 31 * 2**20


def reuse_freed_memory() -> None:
    """Let this process retain about 60 MB of freed memory to avoid repeated page faults.

    glibc retains up to twice the size of the largest block freed so far. This block is never
    written to, so it costs nothing, even with other allocators where it has no effect.
    """
    np.empty(LARGE_ALLOCATION_BYTES, np.uint8)
