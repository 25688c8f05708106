"""File and folder utilities built on the Hadoop FileSystem API."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import RDD
from pyspark.sql import SparkSession

STAGING, REPLACED = "_staging", "_replaced"
_PUBLISHED_MARKER = "_PUBLISHED"
_SUCCESS_MARKER = "_SUCCESS"
# Write options that enable the _SUCCESS marker, which the cluster config may have disabled.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *parts)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the latest modification time of any file at or under ``path``, in milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    modification_times = (
        (
            status.getModificationTime()
            if status.isFile()
            else get_modification_time(spark, status.getPath())
        )
        for status in fs.listStatus(hadoop_path)
    )
    return max(modification_times, default=0)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to ``folder`` with the ``MARK_SUCCESS`` options has committed."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``publishing`` has finished moving its output to ``path``."""
    return exists(spark, join_path(path, _PUBLISHED_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files of ``rdd``, if it has been checkpointed."""
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = _get_filesystem_and_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and move it to ``path`` if the ``with`` block succeeds.

    Existing output is backed up to a sibling ``_replaced`` folder, so a wrong path causes no data
    loss, and is restored if the move fails. Moves are not atomic on object stores, where a killed
    process can leave a partial copy, so only ``is_published`` guarantees the output is complete.
    """
    parent, name = posixpath.split(str(path).rstrip("/"))
    version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = join_path(parent, STAGING, version)
    backup = join_path(parent, REPLACED, version)
    yield staging
    if exists(spark, path):
        _move(spark, path, backup)
    try:
        _move(spark, staging, path)
    except BaseException:
        if exists(spark, path):
            _move(spark, path, f"{staging}-unfinished")
        if exists(spark, backup):
            _move(spark, backup, path)
        raise
    fs, marker_path = _get_filesystem_and_path(
        spark, join_path(path, _PUBLISHED_MARKER)
    )
    fs.create(marker_path).close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")
