"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams only join lookup tables, and replanning those joins takes a third of a small micro-batch's runtime.
    "spark.sql.adaptive.streaming.stateless.enabled": "false",
    # The streaming pipeline exceeds the default cache of 100 generated classes and would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation adds a class loader per session (and so per stream), which slows codegen. No job adds its own JARs.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    app_name: str = "roadrisk", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
