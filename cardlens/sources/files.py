"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that every reader resolves it the same way."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in ``folder``, skipping those Spark treats as hidden. Empty if the folder is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_paths_at_depth(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths of the entries that ``list_names`` finds ``depth`` levels below ``folder``."""
    names = list_names(spark, folder)
    if depth == 0:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_paths_at_depth(spark, f"{folder}/{name}", depth - 1)
    ]


def glob_recursive(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list paths under ``folder`` whose base name matches the glob ``pattern``, including hidden ones."""

    def glob(path: str) -> Sequence[JavaObject]:
        fs, hadoop_path = get_fs_and_path(spark, path)
        return fs.globStatus(hadoop_path) or []

    matches = [status.getPath().toString() for status in glob(f"{folder}/{pattern}")]
    return (
        matches + glob_recursive(spark, f"{folder}/*", pattern)
        if glob(f"{folder}/*/*")
        else matches
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
