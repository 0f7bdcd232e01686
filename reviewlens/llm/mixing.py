"""Mixing sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reviewlens.llm.common import stored, whole_text

# A leaf's documents are ordered by hash and cut into this many slices, so that the running
# token count of a leaf of any size is worked out in many tasks.
SLICES = 1024
# Bytes of text for one token where no token count is given.
BYTES_A_TOKEN = 4


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float,
                 weights: Mapping[tuple, float], max_epochs: float) -> DataFrame:
    """``leaves`` (levels, ``supply``) with the tokens each leaf should give, ``target``.

    The budget goes down the tree in proportion to the nodes' weights. A node can take at most
    ``max_epochs`` times the tokens below it. What a node can't take goes to its siblings; only
    what a whole family can't take goes to the siblings of its parent.
    """
    spark = leaves.sparkSession
    capacity = leaves.withColumn("capacity", F.col("supply") * max_epochs)
    targets = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        given = [(*key, float(weight)) for key, weight in weights.items() if len(key) == depth]
        if given:
            types = dict(leaves.dtypes)
            table = spark.createDataFrame(
                given, ", ".join(f"_{name} {types[name]}" for name in path) + ", weight double")
            same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in path]
            nodes = nodes.join(F.broadcast(table), same, "left").drop(*(f"_{n}" for n in path))
        else:
            nodes = nodes.withColumn("weight", F.lit(None).cast("double"))
        # siblings without a stated weight share alike
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        if parent:
            above = targets.select(*(F.col(n).alias(f"_{n}") for n in parent),
                                   F.col("target").alias("family"))
            nodes = nodes.join(above, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in parent]
                               ).drop(*(f"_{n}" for n in parent))
        else:
            nodes = nodes.withColumn("family", F.lit(float(budget)))
        # Fill siblings in the order in which they run short: one is full if its capacity is
        # under its share of what those before it left.
        filled = Window.partitionBy(*parent).orderBy(
            F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(
                F.lit(float("inf"))), *path)
        earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
        family = Window.partitionBy(*parent)
        nodes = (nodes
                 .withColumn("left", F.col("family") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)))
                 .withColumn("shares", F.sum("weight").over(family)
                             - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
                 .withColumn("full", (F.col("weight") > 0)
                             & (F.col("capacity") * F.col("shares") <= F.col("left") * F.col("weight")))
                 .withColumn("rest", F.col("family") - F.sum(
                     F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family))
                 .withColumn("open", F.sum(
                     F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family))
                 .withColumn("target", F.when(F.col("full"), F.col("capacity")).when(
                     F.col("open") > 0, F.col("rest") * F.col("weight") / F.col("open")).otherwise(0.0)))
        targets = nodes.select(*path, "target")
    return leaves.join(targets.select(*(F.col(n).alias(f"_{n}") for n in levels), "target"),
                       [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in levels]).drop(*(f"_{n}" for n in levels))


def mixture(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float] | None = None,
            budget: float | None = None, share: float = 0.8, max_epochs: float = 4.0,
            seed: int = 0, id_column: str = "doc_id", tokens_column: str = "n_tokens") -> DataFrame:
    """How often each document is used when sources are mixed to target weights.

    ``levels`` name the columns of the tree from its top, ``weights`` maps a path of level values
    to its weight among its siblings (1 where absent), and ``budget`` is the number of tokens
    wanted, by default ``share`` of those there are. Each leaf reads its documents in a seeded
    order, over again if its target exceeds its supply, and stops at the document that reaches
    the target. The columns are the id, the levels, the token count and ``copies``, 0 for a
    document that isn't used.

    Null level values form groups of their own; null or negative token counts count as 0, and
    such documents are used as often as those beside them. Rows that share an id are used alike.
    """
    rows = docs.select(
        F.col(id_column).alias("_id"), *levels,
        F.greatest(F.coalesce(F.col(tokens_column).cast("double"), F.lit(0.0)), F.lit(0.0)).alias("_tokens"))
    order = F.xxhash64(F.lit(seed), F.col("_id"))
    rows = stored(rows.withColumn("_order", order)
                  .withColumn("_slice", F.pmod(F.shiftright("_order", 40), F.lit(SLICES))), "mixing-rows")
    slices = rows.groupBy(*levels, "_slice").agg(F.sum("_tokens").alias("_held"))
    leaves = slices.groupBy(*levels).agg(F.sum("_held").alias("supply"))
    if budget is None:
        budget = share * (leaves.agg(F.sum("supply")).first()[0] or 0.0)
    targets = leaf_budgets(leaves, levels, budget, weights or {}, max_epochs)

    before = Window.partitionBy(*levels).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_held").over(before), F.lit(0.0)))
    plan = stored(starts.join(
        targets.select(*(F.col(n).alias(f"_{n}") for n in levels), "supply", "target"),
        [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in levels]).select(
        *(F.col(n).alias(f"_{n}") for n in levels), F.col("_slice").alias("_part"),
        "_start", "supply", "target"), "mixing-plan")

    # One key of text keeps null levels together and lets the join and the running sum share a shuffle.
    leaf = F.to_json(F.struct(*(F.col(n).cast("string").alias(n) for n in levels)))
    plan_leaf = F.to_json(F.struct(*(F.col(f"_{n}").cast("string").alias(n) for n in levels)))
    dealt = (rows.withColumn("_leaf", leaf)
             .join(plan.withColumn("_leaf", plan_leaf).withColumnRenamed("_part", "_slice")
                   .drop(*(f"_{n}" for n in levels)), ["_leaf", "_slice"]))
    running = Window.partitionBy("_leaf", "_slice").orderBy("_order", "_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    alike = Window.partitionBy("_leaf", "_slice", "_order", "_id")
    epochs = F.when(F.col("supply") > 0, F.floor(F.col("target") / F.col("supply"))).otherwise(0)
    reached = F.col("_start") + F.sum("_tokens").over(running) - F.sum("_tokens").over(alike)
    partial = (reached < F.col("target") - epochs * F.col("supply")).cast("int")
    return dealt.withColumn("copies", (epochs + partial).cast("int")).select(
        F.col("_id").alias(id_column), *levels, F.col("_tokens").cast("long").alias(tokens_column),
        "copies")


def document_tree(docs: DataFrame) -> DataFrame:
    """Documents with a domain (long or short form) above language and source, and a token count."""
    size = F.octet_length(whole_text("text"))
    return docs.withColumns({
        "domain": F.when(size >= 5000, "long form").otherwise("short form"),
        "n_tokens": F.ceil(size / BYTES_A_TOKEN)})


LEVELS = ("domain", "lang", "source")
# Weights among siblings; all others count 1. Long texts and English are wanted most.
WEIGHTS = {("long form",): 3.0, ("short form",): 2.0,
           **{(domain, "en"): 6.0 for domain in ("long form", "short form")}}


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table mixed to the default weights, with up to four epochs of a source."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mixture(document_tree(docs), LEVELS, WEIGHTS)
