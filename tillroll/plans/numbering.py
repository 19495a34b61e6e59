"""Dense row numbers without a single-partition sort or Python rows.

Rows are range-partitioned and sorted on a unique key; within each sorted
partition a row's position comes from ``monotonically_increasing_id`` (its low
33 bits count records in the partition). The numbered rows are written once,
so both uses below see the same partitioning, and a table with one row per
partition gives each partition its starting offset. The result depends only on
the key order, so a rerun numbers the same rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_LOW_BITS = (1 << 33) - 1


def dense_numbers(spark: SparkSession, df: DataFrame, key: str, out: str, start: int = 0) -> DataFrame:
    """``df`` plus ``out``: start, start + 1, ... in ascending order of the
    unique column ``key``."""
    staged = (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    staged = materialize(spark, staged, "numbering")
    sizes = staged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a window over all of them is tiny.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_offset")
