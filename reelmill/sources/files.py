"""Utilities for small files and folders on any Hadoop-compatible file system."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URL and may have a trailing slash."""
    return "/".join([folder.rstrip("/"), *names])


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may do without the setting; it gets a folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the URL, size and modification time (epoch ms) of every file, including hidden ones."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    for status in file_system.listStatus(path):
        if status.isDirectory():
            yield from list_files(spark, status.getPath().toString())
        else:
            yield status.getPath().toUri().toString(), status.getLen(), status.getModificationTime()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent folders."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by renaming a temporary file. The target must not already exist."""
    temp_file = f"{file_path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_file, text)
    file_system, path = _get_filesystem_and_path(spark, file_path)
    _, temp_path = _get_filesystem_and_path(spark, temp_file)
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{file_path} was written by another process.")


def _get_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reelmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
