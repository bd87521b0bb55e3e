"""Column expressions shared by the operators."""

from eddyflow.functions.text import (
    java_split,
    java_trim,
    piece,
    tokens,
    utf16_length,
)
from eddyflow.functions.parse import to_double, to_int32, to_int64
from eddyflow.functions.format import compact_bytes, java_string, tuple_line

__all__ = [
    "java_split",
    "java_trim",
    "piece",
    "tokens",
    "utf16_length",
    "to_double",
    "to_int32",
    "to_int64",
    "compact_bytes",
    "java_string",
    "tuple_line",
]
