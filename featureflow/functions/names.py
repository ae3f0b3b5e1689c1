"""Passenger name expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureflow.presets import OTHER_TITLE_GROUP, TITLE_GROUPS


def extract_title(name: Column | str) -> Column:
    """Honorific title: the text after the first comma up to the next period or
    comma (or the end), trimmed of spaces. NULL when the name has no comma."""
    c = F.col(name) if isinstance(name, str) else name
    return F.when(F.instr(c, ",") > 0, F.trim(F.regexp_extract(c, r"^[^,]*,([^.,]*)", 1)))


def map_categories(col: Column | str, mapping: Mapping[str, float], other: float) -> Column:
    """Exact, case-sensitive dictionary lookup; unknown and NULL keys give
    ``other``. The dictionary is a literal map, so no join is needed."""
    c = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(float(value))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(float(other)))


def title_group(title: Column | str) -> Column:
    """Preset title group of a title, 0.0 for any other or missing title."""
    return map_categories(title, TITLE_GROUPS, OTHER_TITLE_GROUP)
