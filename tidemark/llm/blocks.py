"""Comparing all members of a bucket in tasks of bounded size, however large the bucket is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored

FEW = 1_000_000  # rows of a side that may be sent to every task


def join_few(rows: DataFrame, others: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with a table of distinct keys, without bringing a key's rows together if those keys are few."""
    others = stored(others, "keys")
    return rows.join(F.broadcast(others) if others.count() <= FEW else others, on, how)


def pair_blocks(members: DataFrame, bucket: str, member: str, size: int = 256) -> DataFrame:
    """``members`` with ``(first, second)``: the pairs of chunks that a member takes part in.

    A bucket is dealt into chunks of about ``size`` members.  Each group
    ``(bucket, first, second)`` then holds two chunks (or one, when the numbers
    are equal), and every two members of a bucket meet in at least one group.
    The added column ``chunk`` says which chunk a row belongs to.
    """
    chunks = members.groupBy(bucket).agg(F.ceil(F.count("*") / size).cast("int").alias("chunks")).where("chunks > 1")
    own = F.pmod(F.xxhash64(member), F.col("chunks")).cast("int")
    return (
        members.join(chunks, bucket, "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("first", F.least("chunk", "other"))
        .withColumn("second", F.greatest("chunk", "other"))
        .drop("chunks", "other")
    )


def search_blocks(members: DataFrame, bucket: str, member: str, asks: str, size: int = 512) -> DataFrame:
    """Groups ``(bucket, first, second)`` in which each member that ``asks`` meets every member of its bucket once.

    The asking members of a bucket are dealt into chunks, and all members are;
    a group holds one chunk of either.  ``asks`` is true on the rows of the
    former.  A row is copied once for each chunk of the other side only.
    """
    chunks = members.groupBy(bucket).agg(
        F.ceil(F.count(F.when(F.col(asks), 1)) / size).cast("int").alias("asking"),
        F.ceil(F.count("*") / size).cast("int").alias("asked"),
    )
    drawn = F.xxhash64(member)
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_asked = F.transform(numbers("asking"), lambda i: F.struct(F.lit(False).alias(asks), i.alias("first"), F.pmod(drawn, "asked").cast("int").alias("second")))
    as_asking = F.transform(numbers("asked"), lambda i: F.struct(F.lit(True).alias(asks), F.pmod(drawn, "asking").cast("int").alias("first"), i.alias("second")))
    return (
        join_few(members, chunks.where("asking > 0"), bucket)
        .withColumn("place", F.explode(F.when(F.col(asks), F.concat(as_asked, as_asking)).otherwise(as_asked)))
        .drop(asks, "asking", "asked")
        .select("*", "place.*")
        .drop("place")
    )
