"""Running streams over the input that is there."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination(timeout)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
