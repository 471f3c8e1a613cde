"""Event-time and processing-time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = {
    "s": F.timestamp_seconds,
    "ms": F.timestamp_millis,
    "us": F.timestamp_micros,
}


def with_event_time(df: DataFrame, column: str = "timestamp", unit: str = "s", name: str = "ts") -> DataFrame:
    """Append ``name``, the UTC instant ``column`` units after the epoch (null stays null)."""
    if unit not in _UNITS:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}, not {unit!r}")
    return df.withColumn(name, _UNITS[unit](F.col(column)))


def with_processing_time(df: DataFrame, name: str = "pt") -> DataFrame:
    """Append the wall clock at which the query (or micro-batch) runs."""
    return df.withColumn(name, F.current_timestamp())
