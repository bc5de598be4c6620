"""Text result lines: one ``(SYMBOL,VALUE)`` line per symbol of a window.

The value is printed the way a JVM prints a double (``8785.015``, ``1.0E-4``,
``1.0E7``, ``NaN``), which reads back as the same double. A NULL symbol or value is
written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"


def format_line(symbol: Column, value: Column) -> Column:
    """'(' + symbol + ',' + value + ')' with no spaces."""
    return F.concat(
        F.lit("("),
        F.coalesce(symbol, F.lit(NULL_TEXT)),
        F.lit(","),
        F.coalesce(value.cast("string"), F.lit(NULL_TEXT)),
        F.lit(")"),
    )


def line_symbol(line: Column) -> Column:
    """The text between the first '(' and the last comma, exactly as written."""
    return F.regexp_extract(line, r"^[^(]*\(([\s\S]*),[^,]*$", 1)


def line_value(line: Column) -> Column:
    """The text after the last comma up to the final ')', read as a double.

    Decimal and E notation, NaN, Infinity and -Infinity are accepted; anything else
    gives NULL.
    """
    text = F.regexp_extract(line, r",([^,]*)\)[\s]*$", 1)
    return F.when(text != "", text.try_cast("double"))
