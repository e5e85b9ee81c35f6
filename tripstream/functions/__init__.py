"""Column expressions: every function returns a ``Column`` built from Spark
SQL built-ins, so it runs inside whole-stage code generation and works the
same in batch and streaming plans."""

from tripstream.functions.times import epoch_seconds, feed_time, floor_seconds_between, utc_text
from tripstream.functions.numbers import decimal_number, whole_number
from tripstream.functions.csvline import field_columns, is_blank, split_fields, strip_one_cr
from tripstream.functions.geometry import strictly_inside
from tripstream.functions.text import split_words

__all__ = [
    "epoch_seconds",
    "feed_time",
    "floor_seconds_between",
    "utc_text",
    "decimal_number",
    "whole_number",
    "field_columns",
    "split_fields",
    "strip_one_cr",
    "is_blank",
    "strictly_inside",
    "split_words",
]
