"""NumPy and Arrow helpers for executor-side code, and two wrappers for applying such code to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 1 << 21
_MIN_ROW_BYTES = 512
_CHUNK_ROWS = 512
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that any subset of the output bits can be used as a hash."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO
    return values ^ (values >> np.uint64(29))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map uint64 hashes to indices in a table of 2**bits entries using Fibonacci hashing."""
    return ((hashes * GOLDEN_RATIO) >> np.uint64(64 - bits)).view(np.int64)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of `width` consecutive items."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix_hash64(combined)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than hash-based `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, start + 1, ...` of all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment of `values`, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists in `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and the offset of each text."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of a text or list array, each with at most `limit` bytes or items plus one row."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(
        np.maximum(sizes.fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    )[:-1]
    boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `limit` bytes of `column`."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[column], limit)
    )
    _release_memory()


def with_text_metrics(
    documents: DataFrame,
    metrics_fn: Callable[[pa.Array], Mapping[str, np.ndarray]],
    **column_types: str,
) -> DataFrame:
    """Add the columns that `metrics_fn` computes for each chunk of texts, with the given SQL types.

    Only `text` is sent to Python, and nulls are passed as empty strings. Each task holds several off-heap copies of
    its batch, so a small Arrow batch size is set on the session unless one is already configured.
    """
    conf = documents.sparkSession.conf
    conf.set(
        _MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, None) or 4 * CHUNK_BYTES
    )

    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = (
            pa.record_batch(metrics_fn(texts[rows].fill_null(""))).select(
                list(column_types)
            )
            for rows in iter_chunk_slices(texts)
        )
        result = pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])
        _release_memory()
        return result

    metrics = F.arrow_udf(
        compute_metrics,
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()),
    )("text")
    return documents.withColumns({name: metrics[name] for name in column_types})


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through `func` as tuples, using Arrow batches for serialization."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _CHUNK_ROWS)
            for batch in batches
            for start in range(0, len(batch), _CHUNK_ROWS)
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        for results in batched(func(rows), _CHUNK_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(map_partition, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive tasks and would otherwise hold their peak usage when idle."""
    pa.default_memory_pool().release_unused()
