"""Column and table helpers shared by the corpus jobs."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.session import run_path

# Bytes of rows handed to a worker at once; executor and worker both hold them, for every running task.
BATCH_BYTES = 4 << 20
# Bits of a key filter: 16 MiB when full, whatever the number of keys.
FILTER_BITS = 1 << 27


def in_slices(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], rows: int = 1000) -> Callable:
    """``work`` for ``mapInArrow``, given a few rows at a time; afterwards its memory goes back.

    Workers stay for later tasks, and what one kind of work leaves behind would add to the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes of a batch for Python workers, unless the session has a bound of its own.

    Spark otherwise sends 10,000 rows at a time, which for whole texts is tens of megabytes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def mapped(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
           schema: str) -> DataFrame:
    """``df.mapInArrow`` in small batches and slices, for rows that hold whole texts."""
    small_batches(df.sparkSession)
    return df.mapInArrow(in_slices(work), schema)


def whole_text(name: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared working folder and read back.

    Later steps then read files that outlive any executor, and nothing is computed twice.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under the working folder and doesn't read any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def key_filter(keys: DataFrame, *columns: str, bits: int = FILTER_BITS) -> DataFrame:
    """A bitmap of the hashes of ``columns``, as rows of 32,768 bits; at most ``bits`` in all."""
    position = F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1
    return (keys.select(position.alias("position"))
            .groupBy(F.expr("bitmap_bucket_number(position)").alias("_bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(position))").alias("_bits")))


def may_hold(df: DataFrame, keys: DataFrame, *columns: str, bits: int = FILTER_BITS,
             flag: str = "maybe") -> DataFrame:
    """``df`` with a boolean ``flag``: false only where the key is surely not in the filter.

    The filter is broadcast: its size is bounded by ``bits``, not by the data. Beyond about
    ``bits`` keys it lets more rows pass, so an exact comparison must follow.
    """
    position = F.pmod(F.xxhash64(*columns), F.lit(bits))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_place div 8 as int) + 1, 1)")), 16, 10)
    held = F.expr("shiftright(_byte, cast(_place % 8 as int)) & 1") == 1
    return (df.withColumn("_bucket", F.floor(position / 32768) + 1)
            .withColumn("_place", position % 32768)
            .join(F.broadcast(keys), "_bucket", "left")
            .withColumn("_byte", byte.cast("int"))
            .withColumn(flag, F.coalesce(held, F.lit(False)))
            .drop("_bucket", "_place", "_bits", "_byte"))


def without(docs: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """``docs`` without the rows whose ``column`` is in ``dropped``; null is never dropped.

    Only rows that may be dropped are shuffled.
    """
    gone = stored(dropped.select(F.col(column).alias("_gone")).distinct(), "dropped")
    names = [f"`{name}`" for name in docs.columns]
    flagged = may_hold(docs, key_filter(gone, "_gone"), column, flag="_maybe")
    kept = flagged.filter("_maybe").join(gone, F.col(column) == F.col("_gone"), "left_anti")
    return kept.unionByName(flagged.filter("not _maybe")).select(*names)


def with_own_ids(docs: DataFrame, column: str, text_column: str, own: str) -> DataFrame:
    """``docs`` with a column ``own`` that tells all documents apart even where ids repeat.

    It equals the id, but for ids of several rows a hash of id and text; of rows that agree in both, one
    is left. Rows without an id stay and have no other. Only rows with repeated ids are shuffled.
    """
    repeated = stored(docs.groupBy(F.col(column).alias("_shared")).count().filter("count > 1 and _shared is not null")
                      .select("_shared"), "repeated-ids")
    flagged = may_hold(docs, key_filter(repeated, "_shared"), column, flag="_maybe")
    names = [f"`{name}`" for name in docs.columns]
    again = (flagged.filter("_maybe").join(repeated, F.col(column) == F.col("_shared"), "left")
             .withColumn(own, F.when(F.col("_shared").isNull(), F.col(column))
                         .otherwise(F.xxhash64(column, text_column))))
    several, single = again.filter("_shared is not null"), again.filter("_shared is null")
    rest = flagged.filter("not _maybe").withColumn(own, F.col(column))
    return (several.dropDuplicates([own]).select(*names, own).unionByName(single.select(*names, own))
            .unionByName(rest.select(*names, own)))
