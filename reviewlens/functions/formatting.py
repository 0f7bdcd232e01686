"""Shares and their text captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part, whole) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def whole_percent_text(c) -> Column:
    """Percent rounded half up to a whole number, right-aligned in five
    characters and followed by '%' (12.5 gives '   13%')."""
    return F.format_string("%5d%%", F.round(_col(c), 0).cast("long"))


def caption_one_decimal(c) -> Column:
    """Percent rounded half up to one decimal, then '%' (27.14 gives '27.1%')."""
    return F.format_string("%.1f%%", F.round(_col(c), 1))
