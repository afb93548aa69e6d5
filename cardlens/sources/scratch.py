"""Intermediate tables that survive executor loss.

They are written to a new per-application directory under the shared directory set by ``spark.checkpoint.dir``.
Only that per-application directory is deleted when the process exits.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cardlens.session import is_local_mode
from cardlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_dirs: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_get_run_dir(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer an accurate size for
    choosing join strategies. Unlike a checkpoint, it still allows column pruning and row group skipping.
    """
    spark = rows.sparkSession
    path = new_path(spark, "rows")
    rows.write.parquet(path)
    if cleanup := _scope.get():
        cleanup.callback(_remove_run_dir, *files.get_fs_and_path(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block so several writes can reuse them. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scope() -> Iterator[None]:
    """Delete the files that ``materialize`` writes inside this block or decorated function when it exits.

    Use this for jobs that have saved all results to tables by then, especially streaming jobs, which would
    otherwise accumulate files.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def _get_run_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    with _lock:
        if shared_dir not in _run_dirs:
            run_dir = files.make_dirs(
                spark, files.qualify_path(spark, f"{shared_dir}/cardlens-{uuid4().hex}")
            )
            atexit.register(_remove_run_dir, *files.get_fs_and_path(spark, run_dir))
            _run_dirs[shared_dir] = run_dir
        return _run_dirs[shared_dir]


def _remove_run_dir(system: JavaObject, made: JavaObject) -> None:
    """Recursively delete a randomly named directory that this module created during the current run."""
    with suppress(Py4JError, ConnectionError):
        system.delete(made, True)
