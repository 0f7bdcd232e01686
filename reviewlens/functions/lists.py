"""Comma-separated list columns (business categories, elite years).

Two readings of a list are offered:

* raw: split at every separator and keep every token as written, spaces, case,
  empty strings and repeats included; NULL stays NULL.
* clean: trim white space from each token, drop empty tokens and keep each
  distinct token once, preserving first-seen order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from both ends of a token by the clean reading.
WHITESPACE = " \t\n\r\f\v"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def raw_tokens(c, sep: str = ",") -> Column:
    """Every token as stored; ``''`` gives ``['']`` and NULL gives NULL."""
    return F.split(_col(c), re.escape(sep), -1)


def clean_tokens(c, sep: str = ",") -> Column:
    """Trimmed, non-empty, distinct tokens; NULL input gives NULL."""
    trimmed = F.transform(raw_tokens(c, sep), trim_space)
    return F.array_distinct(F.filter(trimmed, lambda t: t != F.lit("")))


def raw_token_count(c, sep: str = ",") -> Column:
    """Number of raw tokens; NULL when the list is NULL (in either ANSI mode)."""
    return F.when(_col(c).isNotNull(), F.size(raw_tokens(c, sep)).cast("long"))


def clean_token_count(c, sep: str = ",") -> Column:
    """Number of clean tokens; 0 when the list is NULL or blank.

    The NULL case is explicit because ``size(NULL)`` is -1 when ANSI mode is off.
    """
    return F.when(_col(c).isNotNull(), F.size(clean_tokens(c, sep)).cast("long")).otherwise(F.lit(0).cast("long"))


def explode_keep_all(df, column: str, out: str, sep: str = ","):
    """Every column of ``df`` once per raw token of ``column`` (named ``out``).

    The list column itself appears once; NULL lists give no row.
    """
    return df.select("*", F.explode(raw_tokens(column, sep)).alias(out))
