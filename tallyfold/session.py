"""Spark session configuration. The CLI creates its own session, but jobs accept any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Defaults for keys that neither the cluster nor spark-submit sets.
RECOMMENDED_CONF = {
    # Payloads can be megabytes per row, so far fewer rows than usual fit in a batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.session.timeZone": "UTC",
}

# Static configs that can only be set at session startup.
_STARTUP_CONF = {
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams reuse generated classes in every micro-batch, and the default cache is too small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def start_session(app_name: str, conf: SparkConf | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_CONF)
    spark = builder.config(conf=conf or SparkConf()).getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core.

    With many small paths, the overhead of one task per path outweighs the listing itself.
    """
    n_cores = str(spark.sparkContext.defaultParallelism)
    return conf_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost, so that scans pack files into tasks by size.

    By default, Spark counts every file as at least 4 MB.
    """
    return conf_defaults(spark, {"spark.sql.files.openCostInBytes": "64k"})


def disable_variant_shredding(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable variant shredding, which writes a separate column for each key."""
    return conf_defaults(spark, {"spark.sql.variant.writeShredding.enabled": "false"})
