"""Field splitting and number grammar of trade lines, as Spark column expressions.

Landed files are produced by JVM programs and were historically read by them,
so a field is a number exactly when the JVM would parse it:

* an integer field is an optionally signed run of ASCII digits that fits in 32
  bits (``+2016`` is fine, `` 2016`` is not);
* a floating-point field follows the grammar of ``java.lang.Double.valueOf``:
  optional surrounding characters up to U+0020, an optional sign, then
  ``NaN``, ``Infinity``, a decimal with optional exponent, or a hexadecimal
  form with a binary exponent, each optionally followed by a type suffix
  ``d``, ``D``, ``f`` or ``F``.

Spark's own casts are more lenient (they accept ``inf`` and trim around
integers), so the grammar is checked with a regular expression first and the
cast only converts values already known to be valid. Both run inside the JVM,
so whole-stage code generation covers the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed ASCII digits.
JVM_INT_BODY = r"[+-]?[0-9]+"

# The floating-point literal grammar accepted by java.lang.Double.valueOf.
JVM_DOUBLE_BODY = (
    r"[\x00-\x20]*[+-]?(?:"
    r"NaN|Infinity|"
    r"(?:"
    r"[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
    r"|\.[0-9]+(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?"
    r")[\x00-\x20]*"
)

JVM_INT_PATTERN = r"\A" + JVM_INT_BODY + r"\z"
JVM_DOUBLE_PATTERN = r"\A" + JVM_DOUBLE_BODY + r"\z"


def split_fields(value: Column, sep: str = ";") -> Column:
    """Split a line on ``sep`` without quoting and drop trailing empty fields.

    This is how the JVM's ``String.split`` behaves: inner and leading empty fields
    stay, trailing ones vanish, so a line whose last field is empty has one
    field fewer.
    """
    stripped = F.regexp_replace(value, "(" + _quote(sep) + r")+\z", "")
    return F.split(stripped, _quote(sep), -1)


def field(fields: Column, index: int) -> Column:
    """The field at 0-based ``index``, or NULL past the end of the array."""
    return F.get(fields, index)


def is_jvm_int(text: Column) -> Column:
    """True when ``text`` parses as a 32-bit JVM ``int``."""
    return text.rlike(JVM_INT_PATTERN) & text.try_cast("int").isNotNull()


def is_jvm_double(text: Column) -> Column:
    """True when ``text`` parses as a JVM ``double``."""
    return text.rlike(JVM_DOUBLE_PATTERN)


def parse_measure(text: Column) -> Column:
    """A measure field as a double: 0.0 when empty, else the parsed value.

    Callers check :func:`is_jvm_double` first; for valid text Spark's cast
    gives the same value as the JVM parser.
    """
    return F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))


def _quote(sep: str) -> str:
    return "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
