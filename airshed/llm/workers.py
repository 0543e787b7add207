"""Memory tuning for Python workers that run many short tasks over large arrays. Results are unaffected."""

import ctypes
import gc
import platform
from functools import cache

import pyarrow as pa

# glibc mallopt parameters, from malloc.h.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


@cache
def settle_worker() -> None:
    """Exclude existing objects from garbage collection and, on glibc, retain up to 256 MB of freed memory for reuse."""
    # Workers run garbage collection after every task and would otherwise scan all of pandas and PySpark each time.
    gc.freeze()
    if platform.libc_ver()[0] == "glibc":
        # Otherwise each block's arrays are released to the OS, and the next block page-faults the memory back in.
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_MMAP_THRESHOLD, 32 * 2**20)
        mallopt(_M_TRIM_THRESHOLD, 256 * 2**20)
        pa.set_memory_pool(pa.system_memory_pool())
