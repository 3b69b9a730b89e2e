"""Choose a partition count for work that adaptive query execution cannot size."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_num_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, or else one based on available cores.

    A cluster may still be scaling up, so it never gets fewer partitions than Spark's default.
    """
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None:
        return partitions
    context = spark.sparkContext
    cores = context.defaultParallelism
    return cores if context.master.startswith("local") else max(partitions, cores)
