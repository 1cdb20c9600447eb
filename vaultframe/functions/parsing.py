"""Lenient parsing of hand-typed keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits only: a whole decimal number.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def parse_whole_number(text: Column | str) -> Column:
    """Read text as a whole number, or NULL; never raises.

    Surrounding blanks are removed first; an optional sign and leading zeros
    are allowed. Anything else (``'n/a'``, ``''``, ``'C-12'``, ``'1.5'``,
    NULL) gives NULL. The result is ``decimal(38,0)``.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("decimal(38,0)"))
