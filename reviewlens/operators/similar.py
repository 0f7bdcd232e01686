"""Businesses that share their reviewers: people who reviewed this also reviewed.

Shared reviewers are counted for a block of businesses with a block of others at a time, and only the best of
each block go on. The busiest few users would make most of the pairs, so they are left out there: each business
notes which of them reviewed it, as the bits of a number, and what two businesses share of them follows from these.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from reviewlens.operators.reputation import numbered
from reviewlens.session import stored

# Users noted as bits; businesses fall into at most 2 to this power kinds.
BUSIEST = 8
# Businesses are compared in at least so many blocks, of at most about LARGEST reviewers each.
BLOCKS, LARGEST = 8, 4_000_000
# Pairs of businesses counted at a time.
BLOCK = 500_000
# Twice nine decimal places in whole numbers tell apart all fractions of up to a billion users.
SCALE = 1_000_000_000


def _most_alike(pairs: DataFrame, top: int) -> DataFrame:
    """The first ``top`` partners ``b`` of each ``a`` by ``n_shared / n_either``, with their ``rank``."""
    order = [F.expr(f"n_shared * {SCALE}L div n_either").desc(), F.expr(f"n_shared * {SCALE}L % n_either * {SCALE}L div n_either").desc(), F.col("b")]
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(*order))).filter(F.col("rank") <= top)


def _in_blocks(ours: pa.Table, theirs: pa.Table, top: int, least_shared: int) -> pa.Table:
    """The first ``top`` partners among ``theirs`` of each of ``ours``, from the ``users`` of both."""
    theirs = theirs.sort_by("b")
    (a, n_a, busy_a), (b, n_b, busy_b) = ([side[c].to_numpy() for c in ("b", "n", "busy")] for side in (ours, theirs))
    (users, ends), (known_by, sizes) = ((lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy())
                                        for lists in (ours["users"].combine_chunks(), theirs["users"].combine_chunks()))
    order = np.argsort(known_by, kind="stable")
    known_by, partners = known_by[order], np.repeat(np.arange(len(b)), sizes)[order]
    first = np.searchsorted(known_by, users)
    many = np.searchsorted(known_by, users, "right") - first
    ends = np.concatenate([[0], np.cumsum(ends)])
    before = np.concatenate([[0], np.cumsum(many)])

    def met(start: int, end: int) -> np.ndarray:
        """Places in ``b`` of all businesses that the users from ``start`` to ``end`` reviewed."""
        n = many[start:end]
        return partners[np.repeat(first[start:end] - before[start:end], n) + np.arange(before[start], before[end])]

    found, row = [], 0
    while row < len(a):
        # As many businesses as make about BLOCK pairs, or a single one that makes more.
        end = max(row + 1, int(np.searchsorted(before[ends], before[ends[row]] + BLOCK, "right")) - 1)
        if before[ends[end]] - before[ends[row]] > BLOCK:
            counts, user = np.zeros(len(b), np.int64), ends[row]
            while user < ends[end]:
                until = min(max(user + 1, int(np.searchsorted(before, before[user] + BLOCK, "right")) - 1), ends[end])
                counts += np.bincount(met(user, until), minlength=len(b))
                user = until
            two = np.flatnonzero(counts)
            one, shared = np.full(len(two), row), counts[two]
        else:
            owners = np.repeat(np.arange(row, end), before[ends[row + 1:end + 1]] - before[ends[row:end]])
            pairs = np.sort(owners * len(b) + met(ends[row], ends[end]))
            starts = np.flatnonzero(np.diff(pairs, prepend=-1))
            one, two = np.divmod(pairs[starts], len(b))
            shared = np.diff(starts, append=len(pairs))
        shared = shared + np.bitwise_count(busy_a[one] & busy_b[two])
        enough = (shared >= least_shared) & (a[one] != b[two])
        one, two, shared = one[enough], two[enough], shared[enough]
        either = n_a[one] + n_b[two] - shared
        # The same order as in _most_alike.
        share, rest = np.divmod(shared * SCALE, either)
        order = np.lexsort((two, -(rest * SCALE // either), -share, one))
        place = np.arange(len(order)) - np.searchsorted(one[order], one[order])
        best = order[place < top]
        found.append(pa.table({"a": a[one[best]], "b": b[two[best]], "n_shared": shared[best], "n_either": either[best]}))
        row = end
    return pa.concat_tables(found)


def alike_in_blocks(businesses: DataFrame, top: int, least_shared: int) -> DataFrame:
    """The first ``top`` partners of each business in every block of businesses.

    ``businesses`` holds ``b``, its number of reviewers ``n``, the bits ``busy`` and its other ``users``. Each
    block meets each other one in a task of its own, which counts all their shared users. So users are moved
    once for each block, and pairs of businesses only if they are among the best.
    """
    links = businesses.agg(F.sum(F.size("users"))).first()[0] or 0
    blocks = max(BLOCKS, math.ceil(links / LARGEST))
    dealt, each = F.pmod(F.xxhash64("b"), F.lit(blocks)), F.explode(F.array(*(F.lit(k).cast("long") for k in range(blocks))))
    columns = ["b", "n", "busy", "users"]
    ours = businesses.select(*columns, dealt.alias("block"), each.alias("other"))
    theirs = businesses.select(*columns, dealt.alias("other"), each.alias("block"))
    return (ours.groupBy("block", "other").cogroup(theirs.groupBy("block", "other"))
            .applyInArrow(lambda one, two: _in_blocks(one, two, top, least_shared), "a bigint, b bigint, n_shared bigint, n_either bigint"))


def _alike_by_busiest(businesses: DataFrame, top: int, least_shared: int) -> DataFrame:
    """Pairs that share enough of the busiest users, as far as they can be among the first ``top``.

    Of businesses that the same of these users reviewed, those with the fewest reviewers are most alike
    to any other. One more than ``top`` is kept, as a business may meet itself.
    """
    def first(rows: DataFrame, *kind: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*kind).orderBy("n_b", "b"))
        return rows.withColumn("place", place).filter(F.col("place") <= top + 1).drop("place")

    offered = first(businesses.select("b", F.col("n").alias("n_b"), F.col("busy").alias("theirs")), "theirs")
    offered = (offered.withColumn("busy", F.explode(F.sequence(F.lit(0), F.lit((1 << BUSIEST) - 1)).cast("array<bigint>")))
               .withColumn("n_shared", F.bit_count(F.col("busy").bitwiseAND(F.col("theirs"))).cast("long"))
               .filter(F.col("n_shared") >= least_shared))
    offered = stored(first(offered, "busy", "n_shared"), "offered-businesses")
    return (businesses.withColumnRenamed("b", "a").join(offered, "busy").filter("a != b")
            .select("a", "b", "n_shared", (F.col("n") + F.col("n_b") - F.col("n_shared")).alias("n_either")))


def similar_businesses(review: DataFrame, top: int = 10, least_shared: int = 2) -> DataFrame:
    """For every business the ``top`` others that share most of its reviewers.

    ``similarity`` is the number of users who reviewed both (``n_shared``, at least ``least_shared``) by the number
    who reviewed either. Equally similar ones are in the order of their ids. Rows without a user or business don't count.

    Columns: ``business_id``, ``rank`` from 1, ``similar_id``, ``n_shared`` and ``similarity``.
    """
    known = stored(review.select("user_id", "business_id").dropna().distinct(), "reviewers")
    # Numbers in the order of the ids, so ties can be told by them.
    ids = stored(known.select("business_id").distinct().orderBy("business_id").withColumn("b", F.monotonically_increasing_id()), "numbered-ids")
    reviewers = stored(known.join(ids, "business_id").select("user_id", "b"), "reviewers")

    busiest = [row["user_id"] for row in reviewers.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(BUSIEST).collect()]
    bits = sum((F.when(F.col("user_id") == user, 1 << k).otherwise(0) for k, user in enumerate(busiest)), F.lit(0))
    businesses = stored(reviewers.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum(bits).alias("busy")), "reviewer-counts")

    others, _ = numbered(reviewers.filter(~F.col("user_id").isin(busiest)), "user_id", "u")
    sought = stored(businesses.join(others.groupBy("b").agg(F.collect_list("u").alias("users")), "b"), "reviewer-lists")
    # A pair on both sides shares other users too, so the larger count is the whole one.
    merged = (alike_in_blocks(sought, top, least_shared).unionByName(_alike_by_busiest(businesses, top, least_shared))
              .groupBy("a", "b").agg(F.max("n_shared").alias("n_shared"), F.min("n_either").alias("n_either")))
    return (_most_alike(merged, top).join(ids.toDF("business_id", "a"), "a").join(ids.toDF("similar_id", "b"), "b")
            .select("business_id", "rank", "similar_id", "n_shared", (F.col("n_shared") / F.col("n_either")).alias("similarity")))
