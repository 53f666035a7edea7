"""File and directory helpers for tables, on any Hadoop file system that Spark is configured to access."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from contextlib import suppress
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` that Spark does not treat as hidden, or ``[]`` if it does not exist."""
    return [
        name
        for name in list_matching(spark, folder, "*")
        if not name.startswith(("_", "."))
    ]


def list_matching(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``root`` that match a glob, fetching them all in one Py4J call."""
    root = qualify_path(spark, root)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        _glob_status(spark, root, pattern)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return sorted(
        path.removeprefix(f"{root}/") for path in joined_paths.split("\0") if path
    )


def count_matching(spark: SparkSession, root: str, pattern: str) -> int:
    """Count the paths under ``root`` that match a glob."""
    return len(_glob_status(spark, root, pattern) or ())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def build_paths_glob(paths: Iterable[str]) -> str:
    """Build a glob that matches exactly the given ``paths``."""
    return (
        "{"
        + ",".join(escape_glob(path).replace(",", "\\,") for path in sorted(paths))
        + "}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute form of ``path``, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_latest_log_entry(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Return the number and text of the latest log entry in ``folder``, or ``(0, None)`` if there is none.

    Entries are small files numbered consecutively from 1. A binary search avoids listing the directory.
    """

    def is_missing(entry_number: int) -> bool:
        return not exists(spark, f"{folder}/{entry_number}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    entry_number = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    return entry_number, (
        read_text(spark, f"{folder}/{entry_number}") if entry_number else None
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_exclusive_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory and return a callback that deletes it. Raise ``FileExistsError`` if ``path`` exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)

    def remove() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    try:
        fs.mkdirs(hadoop_path)
    except Exception:
        # Stopping a stream can interrupt the call after the directory is created. Delete it only if it is empty.
        with suppress(Py4JJavaError):
            if fs.isDirectory(hadoop_path):
                fs.delete(hadoop_path, False)
        raise
    return remove


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Like ``create_exclusive_dir``, but also mark the directory for deletion when the application exits."""
    remove = create_exclusive_dir(spark, path)
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    return remove


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or directory ``draft`` to its final ``path``, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise OSError(f"could not rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _glob_status(spark: SparkSession, root: str, pattern: str) -> JavaObject | None:
    fs, hadoop_path = _locate(spark, f"{escape_glob(root)}/{pattern}")
    return fs.globStatus(hadoop_path)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
