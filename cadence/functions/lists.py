"""List columns: comma-separated text on the way in, arrays inside the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a list item: ASCII white space.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim ASCII white space from both ends of a string."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_items(c) -> Column:
    """Split text on commas, trim items and drop empty ones; null stays null."""
    return F.filter(F.transform(F.split(_col(c), ","), strip_ws), lambda x: x != "")


def parse_list(c) -> Column:
    """Comma-separated text to an array of trimmed non-empty items; null gives [].

    Order and repeats are kept, and other scalars are split in their string
    form.  Array columns go through ``parse_array``.
    """
    return F.coalesce(split_items(_col(c).cast("string")), F.array().cast("array<string>"))


def parse_array(c) -> Column:
    """An array of strings trimmed item by item, empty items dropped; null gives []."""
    items = F.filter(F.transform(_col(c), strip_ws), lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(items, F.array().cast("array<string>"))


def format_list(c, sentinel: str = "Unknown") -> Column:
    """Array back to ', '-joined text; an empty or null array gives the sentinel."""
    c = _col(c)
    return F.when(F.size(c) > 0, F.array_join(c, ", ")).otherwise(F.lit(sentinel))
