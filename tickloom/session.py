"""SparkSession setup and default configuration for tickloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Master, memory and partition counts are left to `spark-submit`.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Concurrent services use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `conf_overrides` taking precedence over the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    ).getOrCreate()
