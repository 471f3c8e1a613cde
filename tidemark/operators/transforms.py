"""Projections, filters, routing and set operations over readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.strings import java_split, utf16_length


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep, reorder and rename columns; a mapping renames source to target."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (pushed to the scan)."""
    return df.where(F.col(column) == F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, compared character by character."""
    return df.where(F.startswith(F.col(column), F.lit(prefix)))


def label_readings(df: DataFrame, column: str = "id", suffix: str = " temperature", name: str = "label") -> DataFrame:
    """Append ``column`` followed by ``suffix`` as ``name``."""
    return df.withColumn(name, F.concat(F.col(column), F.lit(suffix)))


def above(value: Column, threshold: float) -> Column:
    """Strictly above ``threshold``; NaN is not above anything (Spark orders it last)."""
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))


def split_select(
    df: DataFrame,
    names: Sequence[str] = ("high", "low"),
    value: str = "temperature",
    threshold: float = 30.0,
    tag: str = "tag",
) -> DataFrame:
    """Tag each row ``high`` above the threshold, else ``low``; keep selected tags."""
    tagged = df.withColumn(tag, F.when(above(F.col(value), threshold), "high").otherwise("low"))
    return tagged.where(F.col(tag).isin(list(names)))


def side_output(
    df: DataFrame, value: str = "temperature", threshold: float = 30.0, side: str = "low", main: str = "high"
) -> dict[str, DataFrame]:
    """Main output (strictly above the threshold) and the complementary side output."""
    cond = above(F.col(value), threshold)
    return {main: df.where(cond), side: df.where(~cond)}


def route(df: DataFrame, value: str = "temperature", threshold: float = 30.0, name: str = "output") -> DataFrame:
    """Both outputs of :func:`side_output` in one frame, tagged by ``name``."""
    return df.withColumn(name, F.when(above(F.col(value), threshold), "high").otherwise("low"))


def connect_map(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    threshold: float = 30.0,
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """Merge the high and low streams into one status stream.

    High rows keep their value with status ``warning``; low rows become
    ``healthy`` with a null value, so both branches share one schema.
    """
    high = above(F.col(value), threshold)
    return df.where(F.col(value).isNotNull()).select(
        *keep, key, F.when(high, F.col(value)).alias(value), F.when(high, "warning").otherwise("healthy").alias("status"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def lateral_split(df: DataFrame, column: str = "id", separator: str = "_", keep: Sequence[str] = ("seq", "id")) -> DataFrame:
    """One row per piece of ``column`` split on ``separator`` (inner lateral join).

    Pieces follow JVM split rules (trailing empty pieces dropped); ``length``
    counts UTF-16 units and ``pos`` is 1-based.
    """
    cols = [c for c in keep]
    pieces = df.select(*cols, F.posexplode(java_split(F.col(column), separator)).alias("pos0", "word"))
    return pieces.select(
        *cols,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "word",
        utf16_length(F.col("word")).alias("length"),
    )


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
