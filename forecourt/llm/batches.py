"""Arrow helpers for running NumPy code over a text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 4096


def iter_text_chunks(
    texts: pa.Array, *extra_cols: pa.Array, size: int = 1 << 20
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row-aligned chunks of about ``size`` bytes of text, treating null texts as empty."""
    texts = texts.fill_null("")
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield tuple(column[start:end] for column in (texts, *extra_cols))


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    schema: str,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the columns computed by applying ``func`` to chunks of ``text`` and ``extra_cols``.

    Only these inputs leave the JVM, so the remaining columns may be of any type.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(*chunk)), arrow_schema)
            for chunk in iter_text_chunks(*columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't inline and rerun it in downstream filters.
    batch_udf = F.arrow_udf(process_batch, struct_type).asNondeterministic()
    struct_col = struct_type.names[0]
    output_cols = {name: F.col(struct_col)[name] for name in struct_type.names}
    return df.withColumn(struct_col, batch_udf("text", *extra_cols)).withColumns(
        output_cols
    )


def flat_map_texts(
    df: DataFrame, func: Callable[..., Mapping[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks of texts and IDs, producing zero or more rows per document."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(*batch.columns):
                yield pa.record_batch(dict(func(*chunk)), arrow_schema)

    return df.select("text", F.col("doc_id").cast("bigint")).mapInArrow(
        process_partition, schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func`` and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), rows_per_batch):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
