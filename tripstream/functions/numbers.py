"""Reading numbers from feed text without ever raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number without a fractional part other than zeros.
WHOLE_PATTERN = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"

#: White space stripped around numbers: space, tab, newline, vertical tab,
#: form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def decimal_number(text: Column) -> Column:
    """The decimal number in a text field as double, surrounding white space
    ignored; null for null, empty or any other text (``abc``, ``1e5``,
    ``NaN``)."""
    # Without other characters the cast accepts plain decimal numbers only.
    others = F.translate(text, WHITE_SPACE + "0123456789.+-", "")
    return F.when(others == "", text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """A decimal number that has no fractional part, as int; null otherwise
    (``2`` and ``2.0`` give 2, ``2.5`` and out-of-range values give null)."""
    s = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("decimal(38,0)").try_cast("int"))
