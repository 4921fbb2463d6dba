"""Text layouts used when reports are written as lines.

Counts print as plain decimal digits (``cast('string')`` of a long), means as
two decimals with a point, and weight totals the way the JVM prints a double:
the shortest digits that read back to the same value, plain for magnitudes in
[10^-3, 10^7) and in ``d.dddE<exp>`` form otherwise. Spark on JDK 17 casts
doubles with the older JDK printer, which sometimes emits more digits than
needed (``2.82879384806159008E17``), so the shortest form is looked for here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_DIGITS = 17  # enough for any double
SURE_DIGITS = 15  # up to here, every JVM prints a double's shortest digits


def two_decimals_text(value: Column) -> Column:
    """``%.2f`` with a point and no grouping; ``NaN`` and ``Infinity`` as words.

    The value is rounded half-up first (Spark's ``round``), so the printed
    digits never depend on the formatter's own rounding.
    """
    return F.format_string("%.2f", F.round(value, 2))


def _without_zeros(digits: Column) -> Column:
    """A decimal text without the zeros at its end, but with one digit after the point."""
    return F.regexp_replace(digits, r"(\.[0-9]+?)0+$", "$1")


def jvm_double_text(value: Column) -> Column:
    """The shortest text of a double that reads back to it, in the JVM's layout; NULL stays NULL."""
    size = F.abs(value)
    printed = F.format_string(f"%.{MOST_DIGITS}e", value)

    def reads_back(text: Column) -> Column:
        return text.cast("double") == value

    def distance(text: Column) -> Column:
        return F.abs(text.try_cast("decimal(20, 0)") - value.try_cast("long"))

    attempts = []
    # Two digits at least: of the short texts for a value the nearest one counts (4.9E-324, not 5.0E-324).
    for n in range(2, MOST_DIGITS + 1):
        rounded = F.format_string(f"%.{n - 1}e", value)
        if n > SURE_DIGITS:
            # The printed digits may be rounded up already; rounding them again can go too far.
            cut = F.regexp_replace(printed, rf"^(-?[0-9]\.[0-9]{{{n - 1}}})[0-9]*", "$1")
            nearer = (size >= 2**53) & (distance(cut) < distance(rounded))
            attempts += [F.when(nearer & reads_back(cut), cut), F.when(reads_back(rounded), rounded), F.when(reads_back(cut), cut)]
        else:
            attempts.append(F.when(reads_back(rounded), rounded))
    shortest = F.coalesce(*attempts, printed)
    plain = _without_zeros(shortest.try_cast("decimal(38, 22)").cast("string"))
    parts = F.split(shortest, "e")
    scientific = F.concat(_without_zeros(parts[0]), F.lit("E"), parts[1].cast("int").cast("string"))
    return (
        F.when((value == 0) | F.isnan(value) | (size == float("inf")), value.cast("string"))
        .when((size >= 1e-3) & (size < 1e7), plain)
        .when(value.isNotNull(), scientific)
    )
