"""SparkSession builder and default Spark configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A decision run compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the plan description after every re-optimization, which is slow in the default mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

SCALE_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Avoid the sort-based fallback: sketches and medians by category, band and month have a few thousand groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}


def apply_defaults(
    spark: SparkSession, settings: Mapping[str, str] = SCALE_SETTINGS
) -> list[str]:
    """Apply the settings not already configured on the session or cluster, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    app_name: str = "shelfspark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the default configuration, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark
