"""Entity keys made from grain columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

KEY_SEPARATOR = "|"


def entity_key(*parts: Column) -> Column:
    """Join the parts with '|'; NULL if any part is NULL.

    concat (not concat_ws) so that a NULL part is never silently skipped and
    two different grains cannot produce the same key.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


def date_text(c: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(c.cast(DateType()), "yyyy-MM-dd")
