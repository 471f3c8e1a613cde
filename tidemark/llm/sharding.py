"""Contiguous shards of nearly equal size from prefix sums over partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

ROW_BYTES = 16  # stored beside each text


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``size``, ``text_crc32``, ``shard`` and ``slot`` of every row, in contiguous runs of the id order.

    A row's size is its text's UTF-8 bytes (null: none) plus ``ROW_BYTES``.
    Rows are range-partitioned by id once; a sum over the partitions' totals
    places each partition in the whole, and a row goes to the shard that holds
    its middle byte.  A shard's size thus differs from an equal share by no
    more than one row.  Ties of the id (null ids come first) are ordered by
    text checksum and then by place in the input.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    order = ["id", "text_crc32", "place"]
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place"),
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "shards")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    totals = (
        dealt.groupBy("part")
        .agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("part_size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
        )
    )
    running = Window.partitionBy("part").orderBy(*order)
    placed = stored(
        dealt.withColumn("end", F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(running) - 1)
        .join(F.broadcast(totals), "part")
        .select(
            "id",
            "size",
            "text_crc32",
            F.expr(f"cast(((bytes_before + end) * 2 - size) * {shards} div (total * 2) as int)").alias("shard"),
            (F.col("rows_before") + F.col("nth")).alias("row"),
        ),
        "shards",
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
