"""Business categories: association tables, counts and rankings.

Categories are a comma-separated list per business row. The raw reading keeps
every token as written; the clean reading trims, drops blanks and counts each
business once (see :mod:`reviewlens.functions.lists`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.lists import clean_tokens, raw_tokens, trim_space


def category_association(business: DataFrame) -> DataFrame:
    """One row per business row and raw token (a multiset)."""
    return business.select("business_id", F.explode(raw_tokens("categories")).alias("category"))


def category_association_clean(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs of clean tokens over all rows."""
    return (business
            .select("business_id", F.explode(clean_tokens("categories")).alias("category"))
            .distinct())


def category_counts(business: DataFrame) -> DataFrame:
    """Occurrences of each raw token over all business rows."""
    return (category_association(business)
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def category_counts_clean(business: DataFrame) -> DataFrame:
    """Distinct businesses per clean category.

    The distinct pairs shuffle on (business_id, category), so a category held
    by a third of all businesses is still spread over many tasks; the per
    category count that follows is combined map-side.
    """
    return (category_association_clean(business)
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def top_k(counts: DataFrame, k: int, value: str = "n", label: str = "category",
          position: str = "position", extra: list[str] | None = None) -> DataFrame:
    """The k rows with the largest ``value``, ties broken by ``label`` ascending.

    ``orderBy().limit()`` plans as a single top-k (TakeOrderedAndProject), so no
    full sort happens; positions are numbered over the k survivors only.
    ``extra`` columns ride along with each row.
    """
    order = [F.col(value).desc(), F.col(label).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position),
                        label, *(extra or []), value)
    return ranked.orderBy(position)


def top_categories(business: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent raw tokens, ties by token in code-point order."""
    return top_k(category_counts(business), k)


def top_categories_clean(business: DataFrame, k: int = 20) -> DataFrame:
    """The k clean categories held by the most distinct businesses."""
    return top_k(category_counts_clean(business), k)


def bar_series(counts: DataFrame, label: str, value: str, k: int = 10) -> DataFrame:
    """Ranked (position, label, value) rows for a top-k bar chart."""
    ranked = top_k(counts.select(F.col(label).alias("label"), F.col(value).alias("value")),
                   k, value="value", label="label")
    return ranked


def distinct_category_count(business: DataFrame) -> DataFrame:
    """Exact number of distinct raw tokens (an empty token counts)."""
    return category_association(business).agg(
        F.count_distinct("category").cast("long").alias("n_categories"))


def distinct_category_count_clean(business: DataFrame) -> DataFrame:
    """Exact number of distinct clean categories."""
    tokens = business.select(F.explode(clean_tokens("categories")).alias("category"))
    return tokens.agg(F.count_distinct("category").cast("long").alias("n_categories"))


def approx_distinct(col: str, lg_k: int):
    """Estimated distinct count from a mergeable HyperLogLog sketch with 2^lg_k
    slots (relative standard error about 1.04 / 2^(lg_k/2)); small sketches
    stay in sparse form, so a group with few values costs few bytes."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_distinct_category_count(business: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct raw tokens: one sketch per task, merged
    once, instead of shuffling every token (about 0.8% standard error)."""
    return category_association(business).agg(approx_distinct("category", lg_k).alias("n_categories"))


def approx_top_categories(business: DataFrame, k: int = 20, lg_k: int = 16) -> DataFrame:
    """Top-k clean categories by an estimated count of distinct businesses.

    Each category keeps a sketch of its business ids (about 0.4% standard
    error), merged map-side, so only (#categories x sketch) bytes are
    shuffled rather than every (business, category) pair.
    """
    tokens = business.select("business_id", F.explode(clean_tokens("categories")).alias("category"))
    counts = tokens.groupBy("category").agg(approx_distinct("business_id", lg_k).alias("n"))
    return top_k(counts, k)


def category_lookup(business: DataFrame, category: str = "Active Life") -> DataFrame:
    """Distinct businesses with a trimmed token exactly equal to ``category``."""
    matches = business.filter(
        F.array_contains(F.transform(raw_tokens("categories"), trim_space), F.lit(category)))
    return matches.agg(F.count_distinct("business_id").cast("long").alias("n")).select(
        F.lit(category).alias("category"), "n")


def business_categories(business: DataFrame) -> DataFrame:
    """Clean category pairs per business_id (union over all its rows)."""
    return category_association_clean(business)


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """Businesses carrying each unordered pair of distinct clean categories.

    Pairs are formed inside one business's sorted category set (bounded by the
    length of its list), never across businesses, then counted with a
    map-side-combined aggregation.
    """
    per_business = (category_association_clean(business)
                    .groupBy("business_id")
                    .agg(F.array_sort(F.collect_set("category")).alias("cats")))
    pairs = per_business.select(F.explode(F.flatten(F.transform(
        "cats",
        lambda a, i: F.transform(F.slice("cats", i + 2, F.size("cats")),
                                 lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))
    ))).alias("pair"))
    return (pairs.groupBy("pair.category_a", "pair.category_b")
            .agg(F.count(F.lit(1)).alias("n_businesses")))


def state_category_pairs(business: DataFrame) -> DataFrame:
    """Distinct (state, category, business_id) triples of clean tokens."""
    return (business
            .select("state", "business_id", F.explode(clean_tokens("categories")).alias("category"))
            .distinct())


def category_state_rollup(business: DataFrame) -> DataFrame:
    """Distinct businesses per (state, category), per state and overall."""
    triples = state_category_pairs(business)
    rolled = triples.rollup("state", "category").agg(
        F.count_distinct("business_id").alias("n_businesses"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)).cast("int")
    return rolled.select(level.alias("level"), "state", "category",
                         F.col("n_businesses").cast("long").alias("n_businesses"))


def top_categories_by_state(business: DataFrame, k: int = 3) -> DataFrame:
    """The k categories with most distinct businesses within each state.

    The window is partitioned by state over per-(state, category) counts, so a
    partition holds at most one row per category.
    """
    counts = (state_category_pairs(business)
              .groupBy("state", "category").agg(F.count(F.lit(1)).alias("n_businesses")))
    w = Window.partitionBy("state").orderBy(F.col("n_businesses").desc(), F.col("category").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("state", "rank", "category", "n_businesses"))
