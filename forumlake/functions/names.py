"""The CamelCase to snake_case rule for dump attribute names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An underscore goes between any character but an ASCII capital and an ASCII
# capital right after it: PostTypeId -> post_type_id, RevisionGUID -> revision_guid.
_WORD_BREAK = r"([^A-Z])([A-Z])"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def snake_case(name: str) -> str:
    """Python form of the rule, for column names known on the driver."""
    marked = re.sub(_WORD_BREAK, r"\1_\2", name)
    return marked.translate(str.maketrans(_UPPER, _LOWER))


def snake_case_column(name: Column | str) -> Column:
    """Column form of the rule, for attribute names held in data.

    Only ASCII capitals are marked and lower-cased, as in ``snake_case``.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.translate(F.regexp_replace(c, _WORD_BREAK, "$1_$2"), _UPPER, _LOWER)
