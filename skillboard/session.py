"""SparkSession factory with default configuration tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of players, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job generates more classes than the default cache size of 100; each micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs a dozen JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `conf_overrides` on top of the library defaults.

    The library works in any session. Master, memory, shuffle partitions and
    `spark.checkpoint.dir` are cluster-specific and are left to `spark-submit`.
    """
    conf = {**_DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName("skillboard").config(map=conf).getOrCreate()
