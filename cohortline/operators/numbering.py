"""Row numbering for groups that may be too large for a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.sources.storage import materialise


def with_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each group, ordered by ``order_col``.

    Rows are range-partitioned, numbered within each partition, and offset by the group's row count
    in earlier partitions. Range bounds are sampled, so the partitioned data is materialised to keep
    them consistent across its two uses.
    """
    partitioned_df = materialise(
        df.repartitionByRange(group_col, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    row_count = F.col("count")
    preceding_count = (
        F.sum(row_count).over(Window.partitionBy(group_col).orderBy("_range"))
        - row_count
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .count()
        .withColumn("_offset", preceding_count)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(order_col)
    )
    return (
        null_safe_join(partitioned_df, offsets_df.drop("count"), [group_col, "_range"])
        .withColumn(output_col, F.col("_offset") + local_row_number)
        .drop("_range", "_offset")
    )
