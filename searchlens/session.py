"""SparkSession builder with recommended settings for these jobs. The jobs themselves run on any session."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires, so keep it on disk in RocksDB and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "searchlens", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend and override the recommended settings."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
