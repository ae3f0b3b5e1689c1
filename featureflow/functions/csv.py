"""Standard CSV field splitting as a column expression.

A field that starts with a double quote runs to its matching closing quote;
commas and newlines inside it are text and a doubled quote stands for one
quote. Any other field runs to the next comma. Possessive quantifiers keep the
Java regex engine from backtracking on fields that are tens of KB long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each field is matched with the comma before it; the record gets a leading
# comma, so no match is empty and no separator is skipped.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def strip_trailing_cr(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\r\z", "")


def raw_fields(line: Column | str) -> Column:
    """Fields of one CSV record, still quoted."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Unquoted fields of one CSV record; a blank field is ''."""
    return F.transform(raw_fields(line), unquote)
