"""Apply vectorized functions to Arrow slices of a partition that are small enough to fit in executor memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return size-balanced row ranges of at most ``slice_bytes`` plus one text each. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    target_bytes = sizes.sum() // (sizes.sum() // slice_bytes + 1) + 1
    return pairwise(
        [
            *find_run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist(),
            len(texts),
        ]
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices sized by their ``text`` column. It must return the columns of ``schema``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch["text"], slice_bytes):
                yield pa.record_batch(list(func(batch[start:end])), schema=arrow_schema)
                # Python workers are reused across tasks and would otherwise hold on to their peak memory.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each group. The caller must bound group sizes."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
