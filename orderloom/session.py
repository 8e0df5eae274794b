"""A Spark session tuned for these jobs. The settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Let AQE choose broadcast joins from runtime sizes and split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids both sorts, if every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One staging batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state on executor disks instead of the JVM heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with :data:`SETTINGS`, overridden by ``settings``. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
