"""Helpers for file metadata and small control files, using the Hadoop FileSystem API."""

import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Schema of Spark's ``binaryFile`` source. Unless ``content`` is selected, the source only lists
# files, and does so in parallel.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StorageUsage(NamedTuple):
    """The file count and total bytes under a path."""

    files: int
    bytes: int


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_globs(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise ``ValueError`` if the paths overlap, since overwriting one would corrupt the other."""
    a, b = (join(qualify_path(spark, path), "") for path in (first, second))
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"paths must not overlap: {first} and {second}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_recursively(spark: SparkSession, *paths: str) -> DataFrame:
    """List all non-empty data files under the paths as ``LISTING_SCHEMA`` rows."""
    escaped_paths = [escape_globs(str(path)) for path in paths]
    return spark.read.load(
        escaped_paths, "binaryFile", LISTING_SCHEMA, recursiveFileLookup=True
    )


def listing_digest() -> Column:
    """Build an aggregate hash of a listing's metadata to detect changes to any file."""
    return F.bit_xor(F.xxhash64("path", "length", "modificationTime"))


def usage(spark: SparkSession, path: str) -> StorageUsage:
    """Return the file count and total bytes under a path, or zeros if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return StorageUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = resolve(spark, source)
    _, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small control file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small control file, failing if it already exists."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
