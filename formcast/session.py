"""SparkSession setup with the recommended configuration for the jobs.

The jobs also run on any caller-provided session and never modify its configuration.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from formcast.sources.folders import size_in_bytes

# Static settings that must be set at application startup.
_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache size of 100, and recompiling is costly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Applied unless overridden by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Target on-disk bytes per partition, allowing for roughly 10x expansion in memory.
_STORED_BYTES_PER_PARTITION = 32 * 2**20
# Beyond this many partitions, tracking shuffle blocks costs more than spilling does.
_MAX_PARTITIONS = 200_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder_conf = {**_APPLICATION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("formcast").config(map=builder_conf).getOrCreate()
    )
    context_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if name not in builder_conf and not context_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the size of ``data_dir``, unless set at startup.

    Adaptive query execution coalesces small partitions, but doesn't split oversized partitions
    for windows or aggregations.
    """
    sc = spark.sparkContext
    if not sc.getConf().contains(_PARTITIONS_SETTING):
        num_partitions = estimate_shuffle_partitions(
            size_in_bytes(spark, data_dir), sc.defaultParallelism
        )
        spark.conf.set(_PARTITIONS_SETTING, num_partitions)


def estimate_shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Estimate the partition count needed to use all cores and fit each partition in task memory."""
    return max(
        2 * cores, min(input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    )
