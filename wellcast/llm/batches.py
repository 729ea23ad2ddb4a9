"""Running Python over Arrow batches of text, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BYTES = 2**21
_BYTES_PER_FIELD = 32


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``max_bytes`` of ``text``. A longer text is never cut."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _BYTES_PER_FIELD
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of some batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def flat_map_rows(
    df: DataFrame, work: Callable[..., Iterable[Sequence]], schema: StructType | str
) -> DataFrame:
    """The rows that ``work`` yields for each row's values. They are passed on as they come, never all held."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (made for row in iter_rows(batches) for made in work(*row)), layout
        )

    return df.mapInArrow(run, struct)


def rows_to_batches(
    rows: Iterable[Sequence], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of a few megabytes."""

    def batch(held: list[Sequence]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*held), layout, strict=True)
        ]
        return pa.record_batch(columns, schema=layout)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(
            _BYTES_PER_FIELD + (len(value) if hasattr(value, "__len__") else 0)
            for value in row
        )
        if size >= _OUTPUT_BYTES:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)
