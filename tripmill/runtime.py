"""Spark session utilities: shared scratch storage, concurrent jobs and scoped configuration."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

# Per-session reference count of the active `unsorted_writes` blocks that rely on its setting.
_UNSORTED_WRITES: Counter = Counter()
_WRITES_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may do without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_name() -> str:
    """Generate a unique name for a directory or database."""
    return f"tripmill_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{unique_name()}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and return a DataFrame backed by the files.

    Use this for results that are read several times. The files survive executor loss and give
    Spark accurate size statistics for planning broadcast joins.
    """
    return Scratch(rows.sparkSession).hold(rows, **options)


class Scratch:
    """A scratch directory for intermediate tables, deleted on exit when used as a context manager.

    Set `max_files` to avoid writing many small files when the shuffle partition count is high.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.max_files: int | None = None
        self._spark = spark
        self._folder = scratch_path(spark)

    def path(self) -> str:
        """Return a unique path under the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def hold(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write `rows` as Parquet and return a DataFrame backed by the files."""
        path = self.path()
        output_df = rows.coalesce(self.max_files) if self.max_files else rows
        output_df.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so no writes are left in progress. Each job
    should build its own plans: Spark evaluates constant expressions during planning, and some of
    them are not thread-safe.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply `overrides`, plus any `defaults` that are not already set on the session.

    Blocks may be nested. A lock serializes blocks from different threads, as they share the session.
    """
    with _SETTINGS_LOCK:
        unset_defaults = {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }
        applied_conf = {**unset_defaults, **(overrides or {})}
        previous_conf = {key: spark.conf.get(key, None) for key in applied_conf}
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let tasks keep one writer open per output partition instead of sorting all rows.

    A task falls back to sorting its remaining rows once `_MAX_OPEN_FILES` files are open. A limit
    already set on the session is preserved. Blocks from different threads may overlap, and the
    last one to exit unsets the setting.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _WRITES_LOCK:
        manages_setting = (
            session_id in _UNSORTED_WRITES
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _UNSORTED_WRITES[session_id] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _WRITES_LOCK:
                _UNSORTED_WRITES[session_id] -= 1
                if not _UNSORTED_WRITES[session_id]:
                    del _UNSORTED_WRITES[session_id]
                    spark.conf.unset(_OPEN_FILES_SETTING)
