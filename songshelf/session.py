"""Spark session creation and configuration for this library."""

from pyspark.sql import SparkSession

# The library's results and plans depend on these. ``apply_required_settings`` sets them on caller-provided sessions.
REQUIRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys in an object. Keep the last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
SETTINGS = {
    **REQUIRED_SETTINGS,
    # Timestamps in sheets and logs are UTC.
    "spark.sql.session.timeZone": "UTC",
    # The larger jobs reuse more generated code than the default cache of 100 classes holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "songshelf", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to the session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
