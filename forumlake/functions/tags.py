"""Tag lists as stored on questions: ``<a><b>`` on most sites, ``|a|b|`` on some."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_names(tags: Column | str) -> Column:
    """Array of the non-empty tag names in a tags value, in order, case kept.

    Both delimiter styles are handled; a null value gives null.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    parts = F.split(c, r"[<>|]")
    return F.filter(parts, lambda t: t != F.lit(""))
