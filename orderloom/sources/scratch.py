"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.sources.filesystem import FileSystem, OwnFolder
from orderloom.sources.zone import Zone

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each checkpoint root to this application's subfolder.
_application_folders: dict[str, str] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new folder accessible to all executors. It is deleted when the application exits."""
    app_folder = _application_folder(spark, _checkpoint_root(spark))
    return FileSystem(spark, app_folder).new_folder(app_folder, prefix)


def scratch_zone(spark: SparkSession) -> Zone:
    """Create an empty temporary zone for tables that are not needed after the application exits."""
    return Zone(spark, scratch_folder(spark, "zone").path)


class ScratchTable:
    """A DataFrame written to scratch storage and read back to truncate its lineage and get accurate size statistics.

    ``metrics`` are aggregates observed during the write. Their values are stored in :attr:`measured`.
    """

    def __init__(self, rows: DataFrame, prefix: str, /, **metrics: Column):
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, prefix)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.parquet(self._folder.path)
        self.measured = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the scratch files early. Call only when :attr:`rows` will not be read again."""
        self._folder.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that can be reused without recomputation."""
    return ScratchTable(rows, prefix).rows


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step, unless the session already configures it.

    If a job's steps exchange materialized tables, peak disk usage is then that of the largest step, not the sum.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession, root: str) -> str:
    if root not in _application_folders:
        folder = FileSystem(spark, root).new_folder(root, "orderloom")
        folder.remove_at_exit()
        _application_folders.setdefault(root, folder.path)
    return _application_folders[root]
