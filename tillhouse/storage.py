"""Helpers for directory listings and small metadata files on any Hadoop-compatible file system."""

import os
import re
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        location,
    )


def validate_path_segment(name: str) -> str:
    """Return `name` if it is a plain path segment, rejecting anything that could allow path traversal."""
    if not re.fullmatch(r"\w[\w.-]*", name):
        raise ValueError(f"not a plain name: {name!r}")
    return name


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.exists(location) and fs.getFileStatus(location).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, location = _get_filesystem_and_path(spark, folder)
    if not fs.exists(location):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(location))


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a directory, including subdirectories."""
    fs, location = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(location)
    return summary.getFileCount(), summary.getLength()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving mount points and symlinks."""
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(location).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, location = _get_filesystem_and_path(spark, path)
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, never overwriting an existing file."""
    fs, location = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    created = _rename_if_absent(fs, temp_path, location)
    fs.delete(temp_path, False)
    if not created:
        raise (
            FileExistsError(path)
            if fs.exists(location)
            else OSError(f"could not create {path}")
        )


def _rename_if_absent(fs, temp_path, location) -> bool:
    """Link or rename `temp_path` to `location` unless it exists, and return whether that succeeded.

    On local or mounted file systems, try a hard link first: a rename could overwrite a concurrent writer's file.
    """
    if fs.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(
                *(
                    fs.makeQualified(path).toUri().getPath()
                    for path in (temp_path, location)
                )
            )
            return True
    return not fs.exists(location) and fs.rename(temp_path, location)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary directory. Use only for directories that this run named and created."""
    fs, location = _get_filesystem_and_path(spark, folder)
    fs.delete(location, True)
