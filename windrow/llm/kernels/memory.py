"""Memory cleanup so that reused Python workers do not retain buffers between operators."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory held by the Arrow memory pool and the C allocator to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing(kernel: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a kernel to release memory after each input batch.

    The batches must be the kernel's last argument. Memory is released again after the kernel
    finishes, because its local variables are only freed then.
    """

    def iter_with_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            release_memory()

    @wraps(kernel)
    def wrapper(*args) -> Iterator:
        yield from kernel(*args[:-1], iter_with_release(args[-1]))
        release_memory()

    return wrapper
