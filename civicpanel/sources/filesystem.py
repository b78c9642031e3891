"""Helpers for marker files, write-ahead records and scratch folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

_allocated_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted child names, excluding markers and hidden files, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if name[0] not in "._")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder, raising ``OSError`` if the target already exists or the rename fails."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. An empty file is a safe marker because it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_write_ahead_record(spark: SparkSession, path: str) -> dict:
    """Read a JSON write-ahead record, returning an empty dict if it is missing or malformed.

    The record is written before the operation starts, so a partial record means the operation never began.
    """
    try:
        return json.loads(read_text(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}


@cache
def _create_local_scratch_dir() -> str:
    return "file://" + tempfile.mkdtemp(prefix="civicpanel-")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may do without it and use a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_scratch_dir()


def allocate_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Register and return a unique folder path under ``parent``, which defaults to the shared scratch folder."""
    folder = f"{parent or scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _allocated_folders.add(folder)
    return folder


def delete_allocated_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by :func:`allocate_folder` in this run. Raise ``ValueError`` for any other path."""
    if folder not in _allocated_folders:
        raise ValueError(f"{folder} was not made by this run")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    _allocated_folders.remove(folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared scratch folder."""
    return output_dir.rstrip("/") if output_dir else allocate_folder(spark, "output")
