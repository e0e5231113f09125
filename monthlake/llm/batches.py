"""Process a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_CHUNK_BYTES = 1 << 20


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list]:
    """Yield lists of row tuples, each about ``chunk_bytes`` in size."""
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * chunk_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, chunk_rows):
            yield list(
                zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, chunk_rows).columns
                    )
                )
            )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def map_chunks(
    func: Callable[[list], list], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each chunk of rows in an Arrow UDF. It must return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in iter_row_chunks(map(pa.RecordBatch.from_struct_array, arrays)):
            yield pa.array(func(rows), arrow_type)

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return arrow_udf(evaluate, spark_type).asNondeterministic()(struct(*columns))


def map_rows(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` per row via ``map_chunks``, for array code that takes one text at a time."""
    return map_chunks(lambda rows: [func(*row) for row in rows], return_type, *columns)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in one table."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        keys = table[key].to_numpy()
        split_index = int(np.searchsorted(keys, keys[-1]))
        pending_batches = table.slice(split_index).to_batches()
        if split_index:
            yield table.slice(0, split_index)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
