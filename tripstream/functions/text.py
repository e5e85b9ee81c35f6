"""Word splitting for the word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(value: Column) -> Column:
    """Cut text at every space character (U+0020) only.

    Pieces are kept exactly, including empty pieces from leading, trailing or
    doubled spaces; tabs and other white space are not separators.  ``split``
    with limit -1 keeps trailing empty pieces.
    """
    return F.split(value, " ", -1)
