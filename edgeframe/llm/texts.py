"""Helpers for computing a column from whole texts in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BLOCK_BYTES = 2 * 1024 * 1024


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def map_texts(
    df: DataFrame, compute: Callable[[pa.Array], pa.Array], field_ddl: str
) -> DataFrame:
    """Replace ``text`` with the column defined by ``field_ddl`` ("name type"), keeping the others.

    ``compute`` receives batches of whole texts, with nulls replaced by empty strings, and must
    return one value per text.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(field_ddl)])
    map_partition = partial(map_text_batches, compute=compute, name=schema.names[-1])
    return df.mapInArrow(map_partition, schema)


def map_text_batches(
    batches: Iterable[pa.RecordBatch],
    compute: Callable[[pa.Array], pa.Array],
    name: str,
) -> Iterator[pa.RecordBatch]:
    """Apply the :func:`map_texts` transformation to a task's Arrow batches."""
    for batch in filter(len, batches):
        texts = batch["text"].fill_null("")
        other_columns = batch.drop_columns("text")
        for start, end in size_bounded_ranges(
            get_bytes_and_offsets(texts)[1], _BLOCK_BYTES
        ):
            yield other_columns[start:end].append_column(
                name, compute(texts[start:end])
            )
    # The worker outlives the task and would otherwise retain the memory of its largest batch.
    pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its value offsets."""
    _, offsets_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data``, delimited by consecutive byte ``offsets``."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def size_bounded_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group items delimited by ``offsets`` into ranges that exceed ``size`` by at most one item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])
