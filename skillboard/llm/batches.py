"""Helpers for applying Python functions to Arrow batches in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for the arrays built from one chunk to fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024


def map_texts(
    text: Column, make_mapper: Callable[[], Callable[[list], Any]], result_type: str
) -> Column:
    """Map each string or binary value to a value of `result_type`. Inputs must not be null.

    `make_mapper` runs once per task and returns a function that maps a list of texts to results.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for chunk in _split_into_chunks(batch):
                yield pa.array(mapper(chunk.to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, result_type)(text)


def map_partitions(
    df: DataFrame,
    mapper: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    chunk_size: int = 256,
) -> DataFrame:
    """Stream each partition's rows as tuples through `mapper`, whose output matches `schema`."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield from zip(
                    *(column.to_pylist() for column in chunk.columns), strict=True
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(mapper(iter_rows(batches)), chunk_size):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_batches, schema)


def _split_into_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))
