"""Build a Spark session tuned for text workloads. The jobs also run in any other session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that must be set before Spark starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # One pass of an iterative job can generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming queries keep every post id in state, which is too large for the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Defaults that the cluster configuration or spark-submit can override.
_DEFAULT_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled text costs far more to process per byte than typical tabular data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Number of active ``configured`` blocks that rely on each (session, config key) pair.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under spark-submit; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("lexiloom").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set.

    Settings are reference-counted: when threads share a session, each stays set until the last block using it exits.
    """
    with _conf_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
