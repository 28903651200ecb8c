"""Small helpers shared by the operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then read the rows instead of computing them again, also after an executor
    is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[dict]], schema: str, end: Callable[[], object] | None = None
) -> DataFrame:
    """Apply ``step`` to each Arrow batch; it yields output columns by name.

    ``schema`` names the output columns and their types, as in ``"a bigint, b string"``. ``end``
    is called when a task is through or fails, to free what its Python worker, which other tasks
    use again, needn't keep.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        return (values if isinstance(values, pa.Array) else pa.array(values)).cast(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for columns in step(batch):
                    yield pa.RecordBatch.from_arrays([column(columns[f.name], f.type) for f in arrow], schema=arrow)
        finally:
            if end:
                end()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def type_of(df: DataFrame, name: str) -> str:
    """The type of a column as text."""
    return df.schema[name].dataType.simpleString()
