"""Apply an Arrow kernel to a column in size-limited chunks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from trendloom.llm.columns import unique_column_name

MAX_CHUNK_BYTES = 2 << 20


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    kernel: Callable[[pa.Array], Sequence[pa.Array]],
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to ``input_col`` and add the results as the columns in ``output_ddl``.

    The ``consumed`` columns are dropped first to avoid serializing them to Python and back.
    """
    output_fields = StructType.fromDDL(output_ddl)
    temp_col_name = unique_column_name(df, "kernel_argument")
    input_df = df.withColumn(temp_col_name, input_col).drop(
        *output_fields.names, *consumed
    )
    # Rename columns by position, since Arrow functions cannot handle names that need quoting.
    positional_df = input_df.toDF(
        *(f"_{position}" for position in range(len(input_df.columns)))
    )
    schema = StructType([*positional_df.schema.fields[:-1], *output_fields])

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                *passthrough_cols, values = chunk.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_cols, *kernel(values)], schema.names
                )

    return positional_df.mapInArrow(apply_kernel, schema).toDF(
        *input_df.columns[:-1], *output_fields.names
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > MAX_CHUNK_BYTES and len(batch) > 1:
        middle = len(batch) // 2
        yield from _split_batch(batch.slice(0, middle))
        yield from _split_batch(batch.slice(middle))
    elif len(batch):
        yield batch
