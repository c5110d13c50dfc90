"""Helpers for keeping intermediate data on shared storage so that it survives executor loss."""

import itertools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local, using_settings
from tickloom.sinks.files import save_table

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder. A cluster is refused, because its
    executors could not see one another's files.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique run path in the checkpoint folder, logging it so output can be found."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for results read more than once."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def make_checkpointer(spark: SparkSession, prefix: str) -> CheckpointFn:
    """Return a checkpoint function to use instead of :func:`materialize` in iterative jobs.

    The function writes a table, which gives Spark accurate size statistics. A regular checkpoint
    would inherit the size estimate of its upstream joins, whose digit count multiplies on each
    iteration until query planning stalls. Upstream shuffle files are not read again once the table
    is written, so immediate shuffle cleanup is enabled.
    """
    folder = new_run_folder(spark, prefix)
    counter = itertools.count()

    def checkpoint(df: DataFrame) -> DataFrame:
        with using_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
            return save_table(df, f"{folder}/{next(counter)}")

    return checkpoint


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, independent of the default file system."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parents."""
    fs, path = _resolve_filesystem(spark, folder)
    fs.mkdirs(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, path = _resolve_filesystem(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    fs, path = _resolve_filesystem(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_filesystem(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> set[str]:
    """Return the partition values of ``column`` for the table at ``table_path``."""
    prefix = f"{column}="
    names = list_child_names(spark, table_path)
    return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system."""
    fs, path = _resolve_filesystem(spark, source)
    if not fs.rename(path, _resolve_filesystem(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def _resolve_filesystem(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any URI that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
