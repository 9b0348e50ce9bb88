"""Helpers for accessing shared storage and staging intermediate results in it.

Nothing is stored on executor-local disks, so results survive executor loss.
Paths may be on any file system that Spark is configured for.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writer options for data that is mostly ids: the default codec barely compresses it, while zstd halves its size.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_RUN_ID = uuid.uuid4().hex

_run_folders: set[str] = set()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch", default=None)
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for clients that do not know Spark's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under a folder, fetched from the JVM in one call. Return [] if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    paths_str = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{paths_str[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written")


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


class RetentionPolicy:
    """Deletes the folders created by one writer once they have been superseded for ``grace_seconds``."""

    def __init__(self, spark: SparkSession, grace_seconds: float = 6 * 3600):
        self.spark = spark
        self.grace_seconds = grace_seconds
        self._in_use: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def add(self, folder: str, supersedes: set[str]) -> None:
        """Register a new folder and delete expired ones. Those it supersedes are kept until at least the next write."""
        now = time.monotonic()
        while self._superseded and now - self._superseded[0][0] >= self.grace_seconds:
            _remove_own_folder(self.spark, self._superseded.popleft()[1])
        self._superseded.extend(
            (now, old_folder) for old_folder in self._in_use & supersedes
        )
        self._in_use = self._in_use - supersedes | {folder}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="docviews-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder that holds data staged inside the block and is deleted on exit.

    Long-running jobs wrap each cycle or batch in this block so that staged data does not accumulate.
    """
    folder = new_folder_path(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield folder
    finally:
        _scratch_folder.reset(token)
        _remove_own_folder(spark, folder)


def stage(
    rows: DataFrame,
    path: str | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write rows as a new Parquet table, with any writer ``options``, and read them back.

    Besides truncating lineage, this gives the planner accurate size statistics, so later joins
    broadcast the rows when they are small and shuffle them otherwise.
    """
    spark = rows.sparkSession
    folder = path or _new_staging_folder(spark)
    rows.write.options(**options or {}).parquet(folder)
    staged = spark.read.schema(rows.schema).parquet(folder)
    if path is None:
        _staged_folders[staged] = folder
    return staged


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate results it staged."""
    folder = _new_staging_folder(spark)
    with scratch_folder(spark):
        staged = stage(compute(), folder)
    _staged_folders[staged] = folder
    return staged


def _new_staging_folder(spark: SparkSession) -> str:
    """Return a new staging path scoped to the current scratch block, or to the application if there is none."""
    if scratch := _scratch_folder.get():
        return f"{scratch}/stage-{uuid.uuid4().hex}"
    return new_app_scoped_folder(spark)


def new_app_scoped_folder(spark: SparkSession) -> str:
    """Return a new staging path that outlives any scratch block and is deleted when the application exits."""
    folder = f"{get_checkpoint_root(spark)}/staged-{_RUN_ID}"
    if folder not in _run_folders:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders.add(folder)
    return f"{folder}/stage-{uuid.uuid4().hex}"


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete staged results that will not be read again. Results staged to an explicit path are left in place."""
    for df in staged_dfs:
        if folder := _staged_folders.pop(df, None):
            _remove_own_folder(df.sparkSession, folder)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, rather than at a later garbage collection.

    Intended for iterative jobs that stage every step, whose disk usage would otherwise grow with each iteration.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which preserves partitions and their row order."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_root(rows.sparkSession))
    return rows.checkpoint()
