"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from loanlake.storage import files

_application_folders: dict[tuple[str, str], str] = {}
_allocated_paths: set[str] = set()
_paths_in_scope: ContextVar[list[str]] = ContextVar("taken_in_scope")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a path accessible to all executors, deleted on release or application exit."""
    parent_dir = shared_folder(spark)
    key = spark.sparkContext.applicationId, parent_dir
    if key not in _application_folders:
        _application_folders[key] = files.make_temp_folder(
            spark, parent_dir, "loanlake"
        )
    path = files.join(_application_folders[key], f"{prefix}-{uuid.uuid4().hex[:12]}")
    _allocated_paths.add(path)
    _paths_in_scope.get([]).append(path)
    return path


def release(spark: SparkSession, path: str) -> None:
    """Delete a path allocated by :func:`scratch_path`. Raise ``ValueError`` for any other path."""
    if path not in _allocated_paths:
        raise ValueError(f"not a scratch path of this application: {path}")
    _allocated_paths.remove(path)
    fs, hadoop_path = files.resolve(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[set[str]]:
    """On exit, release every scratch path that this thread allocated within the block.

    Paths added to the yielded set are retained and transferred to the enclosing scope.
    """
    scoped_paths: list[str] = []
    retained_paths: set[str] = set()
    token = _paths_in_scope.set(scoped_paths)
    try:
        yield retained_paths
    finally:
        _paths_in_scope.reset(token)
        for path in scoped_paths:
            if path in retained_paths:
                _paths_in_scope.get([]).append(path)
            elif path in _allocated_paths:
                release(spark, path)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
