"""Helpers for creating DataFrames, materializing them and collecting bounded results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.session import resolve_output_dir, get_shared_dir

Record = dict[str, Any]
Action = Callable[[DataFrame], Any]


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame as a local relation, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def collect_records(
    df: DataFrame, limit: int = 10_000, description: str = "rows"
) -> list[Record]:
    """Collect rows as dictionaries, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return [row.asDict(recursive=True) for row in rows]


def collect_single_record(df: DataFrame) -> Record:
    """Collect a single-row DataFrame, such as a global aggregate, as a dictionary."""
    return collect_records(df, limit=1)[0]


def observe_aggregates(action: Action, df: DataFrame, *aggregates: Column) -> DataFrame:
    """Run ``action`` on ``df`` and return ``df.agg(*aggregates)``, computed in the same pass.

    The action must read every row exactly once without shuffling, as a plain write does.
    Upstream of a shuffle, a task rerun to recover lost output would be double-counted.
    """
    observation = Observation()
    action(df.observe(observation, *aggregates))
    schema = df.agg(*aggregates).schema.toDDL()
    return create_local_df(df.sparkSession, [list(observation.get.values())], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for repeated scans that benefit from column pruning."""
    scratch_dir = resolve_output_dir(df.sparkSession, "scratch", None)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
