"""Splitting raw feed lines into positional text fields.

Rules: fields are separated by commas; a field wholly enclosed in double
quotes loses them, may contain commas, and ``""`` inside stands for one quote;
any other text is kept exactly (no trimming); an empty field is null.  The
split is one ``regexp_extract_all`` in the JVM: the line is prefixed with a
comma so every field token starts with its separator and no match is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One field with the comma before it: a quoted field that ends at a comma or
#: at the end of the line, else everything up to the next comma.  The loops
#: never give back what they matched, so long fields need no stack.
FIELD_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

#: A token that is a well-formed quoted field.
QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for a line that is empty or holds only spaces."""
    return line.rlike(r"^ *\z")


def split_fields(line: Column) -> Column:
    """All fields of a line (already stripped of its trailing carriage
    return), as ``array<string>`` with empty fields as null."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), F.lit(1))
    return F.transform(
        tokens,
        lambda t: F.nullif(
            F.when(
                t.rlike(QUOTED_FIELD),
                F.replace(F.regexp_replace(t, r'^"|"\z', ""), F.lit('""'), F.lit('"')),
            )
            .otherwise(t),
            F.lit(""),
        ),
    )


def field_columns(fields: Column, names: list[str]) -> list[Column]:
    """The fields one by one under ``names``; missing ones are null."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(names)]
