"""Size estimates available before a job runs, used to choose task and file counts."""

from pyspark.sql import DataFrame, SparkSession

_ADVISORY_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Spark reports at least this size for a source that has no statistics, such as a database.
_UNKNOWN_BYTES = 1 << 62


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a session config value such as ``64m`` in bytes."""
    java_utils = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return java_utils.byteStringAsBytes(spark.conf.get(conf_key))


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    return get_conf_bytes(spark, _ADVISORY_SIZE_CONF)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``df`` without reading any data.

    A source of unknown size is assumed to fill all of the session's shuffle partitions.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    total_bytes = sum(
        int(str(relation.stats().sizeInBytes())) for relation in relations.values()
    )
    if total_bytes < _UNKNOWN_BYTES:
        return total_bytes
    return advisory_partition_bytes(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
