"""Row-wise Python over Arrow batches, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from airtime.session import fresh_dir
from airtime.sources.tables import table_path


SLICE = 500  # rows whose results a task holds at once


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quoted(name: str) -> str:
    """A column name as a reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have yet: ``name``, with underscores before it if need be."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_result(
    df: DataFrame, column: str, out: str, kind: str, make: Callable[[], Callable], keep: list[str] | None = None
) -> DataFrame:
    """``df`` with column ``out`` of DDL type ``kind``: ``make()`` of each value of ``column``.

    ``make`` runs once per task and returns the function applied to each value (null
    comes as None), so that tables are loaded once. ``keep`` names the columns to carry
    along (default: all). An existing column named ``out`` is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != out.lower()]
    field = T.StructField(out, T._parse_datatype_string(kind))
    schema = T.StructType([*(df.schema[c] for c in kept), field])
    arrow = to_arrow_type(field.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = make()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                results = pa.array((of(value.as_py()) for value in batch.column(0)), arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], results], names=schema.names)
        pa.default_memory_pool().release_unused()

    # The value comes first, so that it may also be a kept column. Plain names, since Spark can't hand
    # every name to Python.
    source = df.select(F.col(quoted(column)).alias("_value"), *(F.col(quoted(c)).alias(f"_{i}") for i, c in enumerate(kept)))
    return source.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read again.

    Cuts the lineage: a lost executor costs its own tasks, not the steps before."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
