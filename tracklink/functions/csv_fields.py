"""Field splitting for ``;``-separated manifest lines.

A field may be quoted with ``"``; inside quotes ``""`` is one literal quote and
``;`` is text.  Lines are split on the separators outside quotes and quoted
fields are then unquoted, all with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Missing-value tokens: a manifest field equal to one of these reads as null.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A separator followed by an even number of quotes up to the end of the line
# lies outside any quoted field.
_SPLIT_OUTSIDE_QUOTES = SEPARATOR + r'(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and collapse doubled quotes."""
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """The raw field texts of a line, unquoted, empty fields kept as ``''``."""
    return F.transform(F.split(line, _SPLIT_OUTSIDE_QUOTES, -1), unquote)


def null_if_token(value: Column) -> Column:
    """Null for a missing-value token, the value itself otherwise."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)
