"""Run vectorized code inside Spark tasks, on Arrow batch slices of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.arrays import chunks
from roadrisk.workspace import add_package_to_worker_path

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

# Target slice size, small enough for derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Fixed overhead counted per row, which also caps the number of rows in a slice.
ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_column() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_column() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks call to convert named arrays into an Arrow table with ``schema``."""
    add_package_to_worker_path(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_pydict(columns, arrow_schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes of string and binary data. Rows are never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in chunks(row_sizes, limit):
            yield batch[row_slice]


def release_buffers() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition's iterator of batch slices and return the resulting rows."""
    make_table = make_table_builder(df.sparkSession, schema)

    def process_partition(batches):
        for columns in compute(slice_batches(batches, limit)):
            yield from make_table(columns).to_batches()
        release_buffers()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``inputs``.

    Existing columns with the same names are replaced. Columns not in ``inputs`` never leave the JVM.
    """
    make_table = make_table_builder(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), limit
        ):
            yield from make_table(compute(*batch.columns)).to_struct_array().chunks
        release_buffers()

    result_type = StructType.fromDDL(schema)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    compute_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    temp_column = f"computed_{uuid.uuid4().hex}"
    fields = {name: F.col(temp_column)[name] for name in result_type.names}
    return (
        df.withColumn(temp_column, compute_udf(input_struct))
        .withColumns(fields)
        .drop(temp_column)
    )


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``compute`` to each group. The caller must choose a key that bounds group size."""
    make_table = make_table_builder(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: make_table(compute(group)), schema
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as soon as each write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
