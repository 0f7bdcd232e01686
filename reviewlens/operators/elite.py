"""Elite status of users: year associations, tenure, cohorts and shares.

A user's ``elite`` column lists the years of elite status. The raw reading
counts tokens as stored (an empty string is one year, NULL removes the user)
and flags users with more than one year; the clean reading counts distinct
non-blank years, keeps every user and flags users with at least one year.
Tenure is a per-row array size, so no explode or shuffle is needed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.formatting import (caption_one_decimal, percent_of,
                                             whole_percent_text)
from reviewlens.functions.lists import (clean_token_count, clean_tokens,
                                        raw_token_count, raw_tokens)
from reviewlens.sources.schemas import COMPLIMENT_COLUMNS


def elite_year_association(users: DataFrame) -> DataFrame:
    """One row per user and raw elite-year token."""
    return users.select("name", "user_id", F.explode(raw_tokens("elite")).alias("year"))


def elite_year_association_clean(users: DataFrame) -> DataFrame:
    """Distinct (user, year) pairs of clean tokens; tokens are distinct per row
    and user ids are unique, so no shuffle is needed."""
    return users.select("name", "user_id", F.explode(clean_tokens("elite")).alias("year"))


def users_elite_exploded(users: DataFrame, out: str = "elite_year") -> DataFrame:
    """Every users column once per raw elite token, plus the token."""
    from reviewlens.functions.lists import explode_keep_all
    return explode_keep_all(users, "elite", out)


def threshold_flag(value, threshold: int):
    """1 when value is strictly above threshold, otherwise 0 (NULL included)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.when(col > threshold, 1).otherwise(0).cast("int")


def elite_tenure(users: DataFrame) -> DataFrame:
    """Raw elite years and flag (years > 1) per user with a non-NULL list."""
    years = raw_token_count("elite")
    return (users.filter(F.col("elite").isNotNull())
            .select("user_id", "name", years.alias("elite_years"))
            .withColumn("is_elite", threshold_flag("elite_years", 1)))


def elite_tenure_clean(users: DataFrame) -> DataFrame:
    """Clean elite years and flag (years > 0) for every user."""
    return (users.select("user_id", "name", clean_token_count("elite").alias("elite_years"))
            .withColumn("is_elite", threshold_flag("elite_years", 0)))


def user_flags(users: DataFrame) -> DataFrame:
    """(user_id, is_elite) under the raw reading; users with NULL elite are absent."""
    return elite_tenure(users).select("user_id", "is_elite")


def cohort_stats(tenure: DataFrame, key: str = "is_elite", value: str = "elite_years") -> DataFrame:
    """Count, mean, minimum and maximum of ``value`` per ``key`` in one pass."""
    return tenure.groupBy(key).agg(
        F.count(value).alias("n_users"),
        F.avg(value).alias("mean_years"),
        F.min(value).alias("min_years"),
        F.max(value).alias("max_years"))


def with_share(df: DataFrame, value: str, total: str = "total",
               percent: str = "percent") -> DataFrame:
    """Adds the grand total of ``value`` and each row's share of it.

    Meant for already-aggregated inputs (here at most two cohort rows): an
    unpartitioned window moves its input to one task.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.withColumn(total, F.sum(value).over(everything))
            .withColumn(percent, percent_of(value, total)))


def _summary(tenure: DataFrame) -> DataFrame:
    stats = with_share(cohort_stats(tenure), "n_users")
    return stats.select(
        F.col("is_elite").cast("int"), F.col("n_users").cast("long"),
        F.col("mean_years").cast("double"), F.col("min_years").cast("long"),
        F.col("max_years").cast("long"), F.col("total").cast("long"),
        F.col("percent").cast("double"),
        whole_percent_text("percent").alias("percent_text"))


def elite_summary(users: DataFrame) -> DataFrame:
    """Cohort size, tenure and share under the raw reading."""
    return _summary(elite_tenure(users))


def elite_summary_clean(users: DataFrame) -> DataFrame:
    """Cohort size, tenure and share under the clean reading (all users kept)."""
    return _summary(elite_tenure_clean(users))


def elite_pie_series(users: DataFrame) -> DataFrame:
    """Labelled cohort shares with one-decimal captions; each label comes from
    its own flag, never from row order."""
    shares = with_share(cohort_stats(elite_tenure(users)), "n_users")
    label = F.when(F.col("is_elite") == 1, "elite").otherwise("non-elite")
    return shares.select(label.alias("label"), F.col("percent").cast("double"),
                         caption_one_decimal("percent").alias("caption"))


def ranked_by_tenure(users: DataFrame) -> DataFrame:
    """(user_id, name, elite_years) of users with a list, the input of tenure rankings."""
    return elite_tenure(users).select("user_id", "name", "elite_years")


def users_by_tenure(users: DataFrame) -> DataFrame:
    """Every user with a list and a position by elite years, longest first.

    The global numbering is a range-partitioned sort plus a per-partition
    offset, so no single task receives all users.
    """
    from reviewlens.operators.ranking import global_row_number
    return global_row_number(ranked_by_tenure(users),
                             [F.col("elite_years").desc(), F.col("user_id").asc()],
                             "position").select("position", "user_id", "name", "elite_years")


def top_elite_users(users: DataFrame, k: int = 5) -> DataFrame:
    """The k users with the most raw elite years, ties by user_id."""
    from reviewlens.operators.categories import top_k
    return top_k(ranked_by_tenure(users), k, value="elite_years", label="user_id", extra=["name"])


# Short names of the compliment counters in the profile join.
COMPLIMENT_SHORT_NAMES = {
    "compliment_cool": "cc", "compliment_funny": "cf", "compliment_hot": "ch",
    "compliment_more": "cm", "compliment_note": "cn", "compliment_plain": "cpl",
    "compliment_photos": "cph", "compliment_profile": "cpr",
}


def user_profile_join(users: DataFrame) -> DataFrame:
    """One row per user: raw tenure and flag beside profile counters.

    Tenure derives from the same row as the counters, so this is a projection
    rather than a join; each user appears once whatever its list length.
    """
    years = raw_token_count("elite")
    flag = F.when(F.col("elite").isNotNull(), threshold_flag(years, 1))
    short = [F.col(long).alias(s) for long, s in COMPLIMENT_SHORT_NAMES.items()
             if long in COMPLIMENT_COLUMNS]
    return users.select("user_id", "name", years.alias("elite_years"), flag.alias("is_elite"),
                        "fans", "cool", "useful", "average_stars", *short)
