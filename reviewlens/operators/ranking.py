"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import materialize, work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..N in ``order`` without funnelling them into one task.

    Rows are range-partitioned and sorted by ``order``, then checkpointed so the
    partition layout is fixed. Each row's position is its index inside its
    partition plus the row count of all earlier partitions; only the
    per-partition counts (one row per partition, a proven bound) are combined
    and broadcast.
    """
    work_dir(df.sparkSession)
    laid_out = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order), expensive=True)
    tagged = (laid_out
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))
