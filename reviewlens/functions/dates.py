"""Review dates are exported text, 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'.

They are kept as text; these helpers validate, order and bucket them without
depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _full_text(c) -> Column:
    """The date with a midnight time added when it has none."""
    col = _col(c)
    return F.when(F.length(col) == 10, F.concat(col, F.lit(" 00:00:00"))).otherwise(col)


def is_valid_review_date(c) -> Column:
    """True for a real calendar date (and time of day) in one of the two forms."""
    col = _col(c)
    parsed = F.try_to_timestamp(_full_text(col), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(col.rlike(DATE_PATTERN) & parsed.isNotNull(), F.lit(False))


def review_time_key(c) -> Column:
    """Sortable text key: the full timestamp text, '' for NULL or invalid dates,
    so that a date without time sorts as midnight and bad dates sort first."""
    return F.when(is_valid_review_date(c), _full_text(c)).otherwise(F.lit(""))


def review_year(c) -> Column:
    return F.substring(_col(c), 1, 4)


def review_month(c) -> Column:
    return F.substring(_col(c), 1, 7)


def review_day(c) -> Column:
    return F.substring(_col(c), 1, 10)


def utc_epoch_micros(c) -> Column:
    """Microseconds since the epoch of a date read as UTC (midnight when it has
    no time); NULL when the date is not valid."""
    col = _col(c)
    day = F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")
    seconds = (F.unix_date(day).cast("long") * 86400
               + F.coalesce(F.substring(col, 12, 2).try_cast("long"), F.lit(0)) * 3600
               + F.coalesce(F.substring(col, 15, 2).try_cast("long"), F.lit(0)) * 60
               + F.coalesce(F.substring(col, 18, 2).try_cast("long"), F.lit(0)))
    return F.when(is_valid_review_date(col), seconds * 1_000_000)
