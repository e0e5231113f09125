"""Materialize intermediate results to shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from monthlake.session import settings
from monthlake.storage.folders import Folder
from monthlake.storage.retry import describe_error
from monthlake.storage.writes import add_files

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    On a cluster, ``spark.checkpoint.dir`` must point to storage that all nodes can access. Only
    local mode falls back to a temporary folder.
    """
    if folder := spark.conf.get(CHECKPOINT_SETTING, None):
        return folder
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="monthlake-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch folder, for output the caller may want to inspect."""
    return f"{get_scratch_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, bulky: bool = False) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. Files last until the application exits.

    This truncates the lineage and, unlike a checkpoint, gives the planner accurate size statistics.
    Set ``bulky`` to compress large rows, such as full texts or token ids, with Zstandard. That
    costs some CPU time but uses about a third less disk than Spark's default codec.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_scratch_folder(spark)).temporary(purpose)
    return _write_and_reload(rows, folder, "zstd" if bulky else None)


def materialize_if_readable(
    rows: Callable[[], DataFrame], purpose: str
) -> DataFrame | None:
    """Materialize an optional input, or return None if it cannot be read.

    The input is read eagerly so that a missing or corrupt table cannot fail the job later.
    """
    try:
        return materialize(rows(), purpose)
    except Exception as error:
        log.warning("going on without %s: %s", purpose, describe_error(error))
        return None


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes intermediate tables, which are deleted on context exit.

    Each step's shuffle files are cleaned up once it is written, so a multi-step job only needs
    enough disk for its largest step. Results needed after exit must be written elsewhere.
    """
    scratch_folder = Folder(spark, get_scratch_folder(spark))
    with scratch_folder.transient(purpose) as folder, settings(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda rows: _write_and_reload(rows, folder / uuid.uuid4().hex)


def _write_and_reload(
    rows: DataFrame, folder: Folder, codec: str | None = None
) -> DataFrame:
    add_files(rows, folder.path, codec=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
