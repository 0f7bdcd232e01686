"""What reviews say over time and by category, and the review table analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import review_month, utc_epoch_micros
from reviewlens.functions.lists import clean_tokens, raw_token_count
from reviewlens.operators.categories import business_categories
from reviewlens.operators.resampling import permutation_test, prepare_pool
from reviewlens.session import materialize

# Gains this close to the largest count as equal, and smaller ones as no change at all.
GAIN_TOLERANCE = 1e-9


def rating_shifts(review: DataFrame) -> DataFrame:
    """Per business, the month that best splits its ratings into an earlier and a later level.

    Reviews are first reduced to months, so a much-reviewed business costs no more than others.
    """
    months = (review.filter("stars is not null and date is not null")
              .groupBy("business_id", review_month("date").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")))
    business = Window.partitionBy("business_id")
    earlier = business.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    k, l = F.col("n_before"), F.col("n_after")
    splits = (months.select("business_id", "month",
                            F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
                            F.sum("n").over(business).alias("n_all"), F.sum("total").over(business).alias("all"))
              .filter("n_before is not null")
              .withColumn("n_after", F.col("n_all") - k)
              .withColumn("mean_before", F.col("before") / k)
              .withColumn("mean_after", (F.col("all") - F.col("before")) / l)
              .withColumn("gain", k * l / (k + l) * F.pow(F.col("mean_after") - F.col("mean_before"), 2)))
    row = F.struct("month", "n_before", "n_after", "mean_before", "mean_after", "gain")
    return (splits.withColumn("best", F.max("gain").over(business))
            .filter((F.col("best") > GAIN_TOLERANCE) & (F.col("gain") >= F.col("best") * (1 - GAIN_TOLERANCE)))
            .groupBy("business_id").agg(F.min(row).alias("shift")).select("business_id", "shift.*"))


def category_praise_and_complaints(review: DataFrame, business: DataFrame, top: int = 10) -> DataFrame:
    """The words that set a category's 5-star and 1-star reviews apart, ``top`` for each side.

    Words are counted per business before categories are joined, so no review text is shuffled.
    """
    low, high = F.count_if(F.col("stars") == 1), F.count_if(F.col("stars") == 5)
    used = review.filter("stars in (1, 5) and text is not null").select("business_id", "stars", "text")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    categories = business_categories(business)

    def by_category(counts: DataFrame, *keys: str) -> DataFrame:
        return (counts.join(categories, "business_id").groupBy("category", *keys)
                .agg(F.sum("low").alias("n_low"), F.sum("high").alias("n_high")))

    counts = by_category(used.select("business_id", "stars", F.explode(words).alias("word"))
                         .groupBy("business_id", "word").agg(low.alias("low"), high.alias("high")), "word")
    totals = (by_category(used.groupBy("business_id").agg(low.alias("low"), high.alias("high")))
              .filter("n_low > 0 and n_high > 0").toDF("category", "all_low", "all_high"))

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")

    # Shares are compared as fractions over a common denominator, so ties are exact.
    lead = product("n_low", "all_high") - product("n_high", "all_low")
    ranked = Window.partitionBy("category", "side").orderBy(F.desc("size"), "word")
    return (counts.join(totals, "category").withColumn("lead", lead).filter("lead != 0")
            .withColumn("side", F.when(F.col("lead") > 0, "complaint").otherwise("praise"))
            .withColumn("size", F.abs("lead"))
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)
            .select("category", "side", "rank", "word", "n_low", "n_high",
                    (F.col("size").cast("double") / product("all_low", "all_high").cast("double")).alias("difference")))


def review_facts(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """The latest version of each review with its business's listing and its author's elite status then.

    Of versions with the same date, that with the smallest stars, business and user stays.
    """
    moment = utc_epoch_micros("date")
    version = F.struct(F.coalesce(-moment, F.lit((1 << 63) - 1)).alias("age"), "stars", "business_id", "user_id",
                       F.when(moment.isNotNull(), F.to_date(F.substring("date", 1, 10))).alias("review_date"))
    latest = review.groupBy("review_id").agg(F.min(version).alias("v")).select("review_id", "v.*").drop("age")
    listed = business.groupBy("business_id").agg(
        F.avg("stars").alias("listed_rating"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(clean_tokens("categories"))))).alias("categories"))
    authors = users.select("user_id", F.coalesce(clean_tokens("elite"), F.array().cast("array<string>")).alias("years"))
    return latest.join(listed, "business_id", "left").join(authors, "user_id", "left").select(
        "review_id", "business_id", "user_id", "stars", "review_date", "listed_rating", "categories",
        F.array_contains("years", F.date_format("review_date", "yyyy")).alias("was_elite"))


def user_gaps(review: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with an elite list, how far their ratings lie from everyone else's of the same businesses.

    ``group`` is 'a' for elite users and 'b' for others; businesses that nobody else rated don't count.
    """
    own = (review.filter("stars is not null").groupBy("business_id", "user_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")))
    everyone = own.groupBy("business_id").agg(F.sum("n").alias("n_all"), F.sum("total").alias("total_all"))
    others = (F.col("total_all") - F.col("total")) / (F.col("n_all") - F.col("n"))
    gaps = (own.join(everyone, "business_id").filter("n_all > n")
            .groupBy("user_id").agg(F.avg(F.abs(F.col("total") / F.col("n") - others)).alias("value")))
    cohorts = users.filter("elite is not null").select(
        "user_id", F.when(raw_token_count("elite") > 1, "a").otherwise("b").alias("group"))
    return gaps.join(cohorts, "user_id").select("group", "user_id", "value")


def elite_trust_test(review: DataFrame, users: DataFrame, iterations: int = 1000, seed: int = 42) -> DataFrame:
    """Permutation test of whether elite users agree better with everyone else than other users do."""
    gaps = materialize(user_gaps(review, users), expensive=True)
    prepared = prepare_pool(gaps, [], "user_id", iterations)
    test = permutation_test(prepared, iterations, seed).select("n", "p_value")
    elite, value = F.col("group") == "a", F.col("value")
    sizes = gaps.agg(
        F.count_if(elite).alias("n_elite"), F.count_if(~elite).alias("n_other"),
        F.avg(F.when(elite, value)).alias("elite_gap"), F.avg(F.when(~elite, value)).alias("other_gap"))
    return sizes.join(test, F.col("n_elite") == F.col("n"), "left").select(
        "n_elite", "n_other", "elite_gap", "other_gap",
        F.abs(F.col("elite_gap") - F.col("other_gap")).alias("observed"), "p_value")
