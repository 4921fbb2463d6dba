"""Column expressions shared by the readers, reports and sinks."""

from tradelens.functions.parsing import (
    JVM_DOUBLE_PATTERN,
    JVM_INT_PATTERN,
    field,
    is_jvm_double,
    is_jvm_int,
    parse_measure,
    split_fields,
)
from tradelens.functions.text import (
    jvm_double_text,
    two_decimals_text,
)

__all__ = [
    "JVM_DOUBLE_PATTERN",
    "JVM_INT_PATTERN",
    "field",
    "is_jvm_double",
    "is_jvm_int",
    "jvm_double_text",
    "parse_measure",
    "split_fields",
    "two_decimals_text",
]
