"""Numbering all rows of a table in order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored


def numbered(rows: DataFrame, order: str, name: str) -> DataFrame:
    """``rows`` with ``name``: their place, from 0, in the order of column ``order`` (distinct values, null last).

    Rows are range-partitioned once; the sizes of the partitions before a row's
    own, one number each, place it in the whole.
    """
    last = F.col(order).isNull()
    dealt = stored(rows.repartitionByRange(last, F.col(order)).withColumn("_part", F.spark_partition_id()), "numbered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    sizes = dealt.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(last, order)) - 1
    return dealt.withColumn("_within", within).join(F.broadcast(sizes), "_part").withColumn(
        name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")
