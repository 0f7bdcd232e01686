"""Column-level helpers built only from Spark's JVM-side functions."""

from reviewlens.functions.lists import (clean_tokens, raw_token_count, raw_tokens,
                                        clean_token_count, trim_space)
from reviewlens.functions.formatting import (caption_one_decimal, percent_of,
                                             whole_percent_text)
from reviewlens.functions.dates import (is_valid_review_date, review_day,
                                        review_month, review_time_key,
                                        review_year, utc_epoch_micros)

__all__ = [
    "raw_tokens", "clean_tokens", "raw_token_count", "clean_token_count",
    "trim_space", "whole_percent_text", "caption_one_decimal", "percent_of",
    "is_valid_review_date", "review_time_key", "review_day", "review_month",
    "review_year", "utc_epoch_micros",
]
