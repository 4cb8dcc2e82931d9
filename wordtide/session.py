"""SparkSession creation and scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Streaming jobs build the same plans for every micro-batch. The last three settings avoid
# capturing a stack trace per expression and recompiling generated code.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "wordtide", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. The master and its resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | dict(options or {})
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def current_query_id(spark: SparkSession) -> str | None:
    """Return the current micro-batch's query ID, which is stable across restarts from the same checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or enough to use every core if unset."""
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so its current core count is only a lower bound.
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
