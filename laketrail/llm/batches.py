"""Helpers for Python UDFs that process Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target size of a slice's first column; a single large value can exceed it. Working memory is
# tens of times this size, regardless of how many rows Spark sends per batch.
TARGET_SLICE_SIZE = 2**21
ROW_OVERHEAD = 256

# Each batch sent to Python has several off-heap copies. Spark's default limit is 64 MiB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * TARGET_SLICE_SIZE

MEMO_BYTES = 2**25

# Cache misses are computed in batches of this size to bound the memory used by Python objects.
CACHE_BATCH_SIZE = 2**14


def batched_udf(
    start: Callable[[], Callable[..., pa.Array]], result: str
) -> Callable[..., Column]:
    """Create an Arrow UDF with the SQL return type ``result``.

    Each task calls the ``start`` factory once and applies the returned function to each slice of
    the input columns. The first column must be a non-null string or array. Also sets
    ``BATCH_SETTING`` on the active session unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(BATCH_BYTES)))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = None
        for batch in batches:
            process_slice = process_slice or start()
            columns = batch.flatten()
            for slice_start, slice_end in iter_slice_bounds(columns[0]):
                yield process_slice(
                    *[column[slice_start:slice_end] for column in columns]
                )
        # Python workers are reused, so release unused memory for the next task.
        pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(process_batches, result)
    return lambda *columns: udf(
        F.struct(*[c.alias(f"_{i}") for i, c in enumerate(columns)])
    )


def iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive slices of about ``TARGET_SLICE_SIZE`` bytes or items."""
    length_func = (
        pc.list_value_length if hasattr(values, "value_lengths") else pc.binary_length
    )
    sizes = length_func(values).to_numpy().astype(np.int64) + ROW_OVERHEAD
    _, slice_starts = np.unique(
        (np.cumsum(sizes) - sizes) // TARGET_SLICE_SIZE, return_index=True
    )
    return pairwise([*slice_starts.tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class WordCache:
    """Memoize a function's result per word. The cache resets once it exceeds ``MEMO_BYTES``."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses. Words must be distinct."""
        if self._words is None or self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._words, self._values = words, self._compute(words)
            return self._values
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        return self._values.take(cache_indices)

    def _compute(self, words: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(words), 1), CACHE_BATCH_SIZE)
        return pa.concat_arrays(
            [self._function(words[i : i + CACHE_BATCH_SIZE]) for i in batch_starts]
        )
