"""Helpers for running this package's vectorized code in Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymix.sources.shipping import ship_library

# A task's arrays use tens of bytes per byte of text. Texts are never split, so an oversized text gets its own slice.
SLICE_BYTES = 1600 << 10


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, and their allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    _release_memory()
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + slice_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over non-empty batches, each limited to about `slice_bytes` of the `text` column."""
    ship_library(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch["text"], slice_bytes)
        )

    return df.mapInArrow(apply_to_slices, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It must return one value per input text."""
    ship_library(spark)

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(over_slices, result_type)("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct.alias("added")).select("added.*").columns
    return (
        df.drop(*field_names)
        .select(F.struct("*").alias("kept"), struct.alias("added"))
        .select("kept.*", "added.*")
    )


def flat(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a single NumPy array."""
    return pc.list_flatten(list_array).to_numpy()
