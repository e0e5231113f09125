"""Helpers for streaming queries that can be safely stopped and restarted at any point."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from monthlake import schemas
from monthlake.session import cached, settings
from monthlake.storage.folders import Folder
from monthlake.storage.partitioned import PartitionedTable

_SEEN_FOLDER = "_seen"
# Limit AQE coalescing: even a small batch can span many partitions, each needing its own file.
_MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: Checkpoint location on shared storage. Must stay the same across restarts.
        interval: Trigger interval, such as ``10 minutes``. If unset, the query processes all
            available data and then stops.
    """

    progress: str
    interval: str | None = None


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path`` using the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_path)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its unique key.

    The last batch may be replayed. The key combines the checkpoint's query id with the batch id,
    so it is stable across restarts, even if the checkpoint path is written differently.
    """
    checkpoint_folder = Folder(stream_df.sparkSession, options.progress)

    def process_with_key(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, f"{checkpoint_folder.read_json('metadata')['id']}-{batch_id}"
        )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_with_key).trigger(**trigger)
    return writer.start(checkpointLocation=options.progress)


def start_daily_totals(
    stream_df: DataFrame,
    date_col: str,
    key_cols: Sequence[str],
    write_totals: Callable[[DataFrame], None],
    table: PartitionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes all deduplicated rows for each batch's dates to ``write_totals``.

    Previously seen rows are kept in a hidden state table inside the table's folder. It has the same
    partitioning and is sorted by ``date_col`` for data skipping. Each batch appends only rows whose
    ``key_cols`` are new for their date. This handles arbitrarily late data, keeps the work per
    batch independent of the history size, and makes replays idempotent.
    """
    state_path = (table.folder / _SEEN_FOLDER).path

    def process_batch(batch_df: DataFrame, _batch_key: str) -> None:
        state_table = PartitionedTable(
            batch_df.sparkSession, state_path, batch_df.schema, table.partition_by
        )
        with cached(batch_df.distinct()) as incoming_df:
            date_to_partition = dict(
                incoming_df.select(date_col, state_table.partition_by)
                .distinct()
                .collect()
            )
            partitions = set(map(str, date_to_partition.values()))
            date_filter = _isin_dates(date_col, date_to_partition)
            existing_df = state_table.read(partitions).filter(date_filter)
            state_table.append(
                incoming_df.join(existing_df, [date_col, *key_cols], "left_anti"),
                sort_by=[date_col],
            )
        write_totals(state_table.read(partitions).filter(date_filter))

    with settings(stream_df.sparkSession, _MAX_PARALLELISM_CONF):
        return start_foreach_batch(stream_df, process_batch, options)


def _isin_dates(column: str, dates: Collection[date]) -> Column:
    """Build a single SQL IN predicate, since ``isin`` makes several Py4J calls per value."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if dates else lit(False)
