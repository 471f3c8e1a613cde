"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidemark.functions.numeric import exact_average, nan_aware_min
from tidemark.functions.strings import (
    double_text,
    java_split,
    java_string_hash,
    scaled_hash,
    utf16_length,
)
from tidemark.functions.time import with_event_time, with_processing_time

__all__ = [
    "double_text",
    "exact_average",
    "java_split",
    "java_string_hash",
    "nan_aware_min",
    "scaled_hash",
    "utf16_length",
    "with_event_time",
    "with_processing_time",
]
