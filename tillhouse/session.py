"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The pipeline runs many short jobs, so planning and codegen take much of its runtime. No job adds
# JARs at runtime, and without a per-session class loader Spark compiles each plan only once.
SHORT_JOB_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. The master and resources come from ``spark-submit``.

    In local mode, unless configured otherwise, shuffles use one partition per core and
    directories are listed on the driver instead of by a Spark job.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SHORT_JOB_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        local_defaults = {
            "spark.sql.shuffle.partitions": sc.defaultParallelism,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
        }
        for key, value in local_defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark
