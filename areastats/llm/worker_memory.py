"""Memory of Python workers, which outlive their tasks and keep what these freed unless told otherwise."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Have this session send rows to Python workers in batches of a few megabytes, unless it sets a limit itself.

    Otherwise a batch is 10,000 rows. Of long texts that is much memory, as both the executor and the
    worker hold more than one batch at a time for every task."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def free_memory() -> None:
    """Hand memory that Arrow and NumPy no longer use back to the system.

    NumPy's arrays come from the C library, which keeps freed ones unless it is glibc and told to let go."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`run`, a function for `mapInArrow`, that leaves no unused memory with the worker when its task is done."""
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            free_memory()
    return released
